WITH totals AS (
    SELECT country, province, date,
           sum(confirmed)::BIGINT AS confirmed,
           sum(deaths)::BIGINT AS deaths,
           sum(recovered)::BIGINT AS recovered,
           sum(active)::BIGINT AS active
    FROM clean_cases
    WHERE date IS NOT NULL AND country IS NOT NULL
    GROUP BY country, province, date
)
SELECT *,
       greatest(confirmed - lag(confirmed, 1, confirmed) OVER series, 0) AS new_cases,
       deaths - lag(deaths, 1, deaths) OVER series AS new_deaths,
       recovered - lag(recovered, 1, recovered) OVER series AS new_recovered
FROM totals
WINDOW series AS (PARTITION BY country, province ORDER BY date)
