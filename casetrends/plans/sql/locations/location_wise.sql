WITH pairs AS (
    SELECT later.*,
           earlier.confirmed AS confirmed_last_week,
           later.confirmed - earlier.confirmed AS week_change
    FROM location_daily later
    JOIN location_daily earlier USING (country, province)
    WHERE later.date = (SELECT max(date) FROM location_daily) AND earlier.date = later.date - 7
)
SELECT country, province, confirmed, deaths, recovered, active, new_cases,
       coalesce(nullif(round_even(deaths / confirmed * 100 * 100, 0) / 100, 'NaN'), 0)
           AS deaths_per_100_cases,
       coalesce(nullif(round_even(recovered / confirmed * 100 * 100, 0) / 100, 'NaN'), 0)
           AS recovered_per_100_cases,
       coalesce(nullif(round_even(deaths / recovered * 100 * 100, 0) / 100, 'NaN'), 0)
           AS deaths_per_100_recovered,
       confirmed_last_week,
       week_change,
       nullif(round_even(week_change / confirmed_last_week * 100 * 100, 0) / 100, 'NaN')
           AS week_pct_increase
FROM pairs
