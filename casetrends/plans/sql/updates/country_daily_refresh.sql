WITH totals AS (
    SELECT country, date,
           sum(confirmed)::BIGINT AS confirmed,
           sum(deaths)::BIGINT AS deaths,
           sum(recovered)::BIGINT AS recovered,
           sum(active)::BIGINT AS active
    FROM case_table_upsert
    GROUP BY country, date
), refreshed AS (
    SELECT *,
           greatest(confirmed - lag(confirmed, 1, confirmed) OVER series, 0) AS new_cases,
           deaths - lag(deaths, 1, deaths) OVER series AS new_deaths,
           recovered - lag(recovered, 1, recovered) OVER series AS new_recovered
    FROM totals
    WINDOW series AS (PARTITION BY country ORDER BY date)
)
SELECT refreshed.*,
       CASE WHEN earlier.confirmed IS NULL THEN 'inserted'
            WHEN earlier = refreshed THEN 'unchanged'
            ELSE 'updated'
       END AS change
FROM refreshed
LEFT JOIN country_daily earlier USING (country, date)
