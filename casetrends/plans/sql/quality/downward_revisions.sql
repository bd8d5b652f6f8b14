SELECT country, province, date, measure,
       lag(date) OVER series AS previous_date,
       lag(value) OVER series AS previous_value,
       value,
       previous_value - value AS decrease
FROM (
    SELECT country, province, date,
           unnest(['confirmed', 'deaths', 'recovered']) AS measure,
           unnest([confirmed, deaths, recovered]) AS value
    FROM location_daily
)
WINDOW series AS (PARTITION BY country, province, measure ORDER BY date)
QUALIFY decrease > 0
