SELECT country, date,
       sum(confirmed)::BIGINT AS confirmed,
       sum(deaths)::BIGINT AS deaths,
       sum(recovered)::BIGINT AS recovered,
       sum(active)::BIGINT AS active
FROM clean_cases
WHERE date IS NOT NULL AND country IS NOT NULL
GROUP BY country, date
