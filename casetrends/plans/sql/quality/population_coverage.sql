SELECT country, last_date,
       l.population AS listed_population,
       o.population AS override_population,
       CASE WHEN last_date IS NULL THEN 'unused'
            WHEN o.population IS NOT NULL THEN 'overridden'
            WHEN l.population IS NOT NULL THEN 'matched'
            ELSE 'missing'
       END AS status
FROM (SELECT country, max(date) AS last_date FROM country_daily GROUP BY country)
FULL JOIN country_population l USING (country)
FULL JOIN population_overrides o USING (country)
