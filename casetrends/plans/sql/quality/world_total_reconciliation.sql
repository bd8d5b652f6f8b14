SELECT date,
       CASE WHEN is_ship THEN 'ship' WHEN country IS NULL THEN 'no_country' ELSE 'country'
       END AS bucket,
       count(*) AS n_rows,
       coalesce(sum(confirmed), 0)::BIGINT AS confirmed,
       coalesce(sum(deaths), 0)::BIGINT AS deaths,
       coalesce(sum(recovered), 0)::BIGINT AS recovered
FROM typed_rows
WHERE NOT is_update
GROUP BY date, bucket
