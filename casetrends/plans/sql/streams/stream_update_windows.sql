SELECT date_trunc('hour', issued_at) AS hour_start,
       country,
       count(*) AS n_updates,
       count(*) - count(date) AS n_undated,
       count(*) FILTER (date < issued_at::DATE - 7) AS n_backdated
FROM typed_rows
WHERE is_update
GROUP BY hour_start, country
