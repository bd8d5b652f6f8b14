WITH days AS (
    SELECT date,
           sum(confirmed)::BIGINT AS confirmed,
           sum(deaths)::BIGINT AS deaths,
           sum(recovered)::BIGINT AS recovered,
           sum(active)::BIGINT AS active,
           sum(new_cases)::BIGINT AS new_cases,
           count(*) FILTER (confirmed <> 0) AS n_countries
    FROM country_daily
    GROUP BY date
)
SELECT * EXCLUDE (n_countries),
       coalesce(nullif(round_even(deaths / confirmed * 100 * 100, 0) / 100, 'NaN'), 0)
           AS deaths_per_100_cases,
       coalesce(nullif(round_even(recovered / confirmed * 100 * 100, 0) / 100, 'NaN'), 0)
           AS recovered_per_100_cases,
       coalesce(nullif(round_even(deaths / recovered * 100 * 100, 0) / 100, 'NaN'), 0)
           AS deaths_per_100_recovered,
       n_countries
FROM days
