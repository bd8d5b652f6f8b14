WITH days AS (
    SELECT *, confirmed > 0 AND new_cases = 0 AND row_number() OVER series > 1 AS is_quiet
    FROM location_daily
    WINDOW series AS (PARTITION BY country, province ORDER BY date)
), breaks AS (
    SELECT *, NOT (lag(is_quiet) OVER series AND lag(date) OVER series = date - 1) AS opens_run
    FROM days
    WINDOW series AS (PARTITION BY country, province ORDER BY date)
), runs AS (
    SELECT *, max(date) FILTER (opens_run) OVER series AS first_date
    FROM breaks
    WHERE is_quiet
    WINDOW series AS (PARTITION BY country, province ORDER BY date)
)
SELECT country, province, first_date,
       max(date) AS last_date,
       count(*)::INTEGER AS days,
       max(date) = (SELECT max(date) FROM location_daily) AS is_open
FROM runs
GROUP BY country, province, first_date
HAVING count(*) >= 14
