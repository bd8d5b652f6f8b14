WITH bands AS (
    SELECT try_cast(regexp_extract(median_age, '^\d{1,3}$') AS INTEGER) // 10 * 10 AS age_band,
           count(*) AS n_countries,
           sum(c.population)::BIGINT AS population,
           sum(confirmed)::BIGINT AS confirmed,
           sum(deaths)::BIGINT AS deaths
    FROM country_wise c
    LEFT JOIN country_population USING (country)
    WHERE c.population IS NOT NULL
    GROUP BY age_band
)
SELECT *,
       coalesce(nullif(round_even(deaths / confirmed * 100 * 100, 0) / 100, 'NaN'), 0)
           AS deaths_per_100_cases,
       nullif(round_even(confirmed / population * 1000000, 0), 'NaN') AS cases_per_million
FROM bands
