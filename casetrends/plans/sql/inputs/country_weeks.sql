-- The full country report for every date that has a row exactly a week earlier.
WITH pairs AS (
    SELECT later.*,
           earlier.confirmed AS confirmed_last_week,
           later.confirmed - earlier.confirmed AS week_change
    FROM country_daily later
    JOIN country_daily earlier ON earlier.country = later.country AND earlier.date = later.date - 7
)
SELECT country, date, confirmed, deaths, recovered, active, new_cases,
       coalesce(nullif(round_even(deaths / confirmed * 100 * 100, 0) / 100, 'NaN'), 0)
           AS deaths_per_100_cases,
       coalesce(nullif(round_even(recovered / confirmed * 100 * 100, 0) / 100, 'NaN'), 0)
           AS recovered_per_100_cases,
       coalesce(nullif(round_even(deaths / recovered * 100 * 100, 0) / 100, 'NaN'), 0)
           AS deaths_per_100_recovered,
       population,
       nullif(round_even(confirmed / population * 1000000, 0), 'NaN') AS cases_per_million,
       confirmed_last_week,
       week_change,
       nullif(round_even(week_change / confirmed_last_week * 100 * 100, 0) / 100, 'NaN')
           AS week_pct_increase
FROM pairs
LEFT JOIN known_population USING (country)
