SELECT date,
       coalesce(sum(confirmed), 0)::BIGINT AS confirmed,
       coalesce(sum(deaths), 0)::BIGINT AS deaths
FROM typed_cases
WHERE date IS NOT NULL
GROUP BY date
