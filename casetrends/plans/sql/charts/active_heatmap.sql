WITH grid AS (
    SELECT country, unnest((SELECT list(DISTINCT date) FROM country_daily)) AS date
    FROM distinct_countries
)
SELECT country, date, active FROM grid LEFT JOIN country_daily USING (country, date)
