WITH starts AS (
    SELECT country, min(date) AS start_date
    FROM clean_cases
    WHERE date IS NOT NULL AND country IS NOT NULL AND confirmed > 0
    GROUP BY country
), finishes AS (
    SELECT country, max(date) + 1 AS finish_date
    FROM country_daily
    WHERE new_cases > 0
    GROUP BY country
)
SELECT *, (finish_date - start_date)::INTEGER AS days
FROM starts
LEFT JOIN finishes USING (country)
