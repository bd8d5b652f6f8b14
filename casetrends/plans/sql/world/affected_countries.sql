SELECT date, count(DISTINCT country) AS n_countries
FROM clean_cases
WHERE date IS NOT NULL AND country IS NOT NULL AND confirmed <> 0
GROUP BY date
