SELECT country, date, new_cases,
       dense_rank() OVER (ORDER BY country DESC)::INTEGER AS country_position
FROM country_daily
WHERE new_cases > 0
