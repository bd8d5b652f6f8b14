SELECT country, province,
       min(date) FILTER (confirmed > 0) AS start_date,
       max(date) FILTER (new_cases > 0) + 1 AS finish_date,
       (finish_date - start_date)::INTEGER AS days,
       first(date ORDER BY new_cases DESC, date) FILTER (new_cases > 0) AS peak_date,
       max(new_cases) AS peak_new_cases
FROM location_daily
GROUP BY country, province
HAVING max(confirmed) > 0
