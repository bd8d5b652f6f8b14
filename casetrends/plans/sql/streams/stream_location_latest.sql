SELECT country, province, date, update_id, confirmed, deaths, recovered, active,
       lag(date) OVER series AS previous_date,
       greatest(confirmed - lag(confirmed, 1, confirmed) OVER series, 0) AS new_cases
FROM case_table_upsert
WHERE update_id IS NOT NULL
WINDOW series AS (PARTITION BY country, province ORDER BY date)
QUALIFY lead(date) OVER series IS NULL
