SELECT country, province, date,
       count(*) AS n_rows,
       count(DISTINCT [confirmed, deaths, recovered]) AS n_variants,
       min(confirmed) AS min_confirmed,
       max(confirmed) AS max_confirmed,
       sum(confirmed)::BIGINT AS sum_confirmed
FROM clean_cases
WHERE date IS NOT NULL AND country IS NOT NULL
GROUP BY country, province, date
HAVING count(*) > 1
