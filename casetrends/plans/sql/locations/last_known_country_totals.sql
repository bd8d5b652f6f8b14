WITH last_reports AS (
    SELECT *, date < max(date) OVER () AS is_stale
    FROM location_daily
    QUALIFY date = max(date) OVER (PARTITION BY country, province)
)
SELECT country,
       count(*) AS n_locations,
       count(*) FILTER (is_stale) AS n_stale,
       sum(confirmed)::BIGINT AS confirmed,
       sum(deaths)::BIGINT AS deaths,
       sum(if(is_stale, confirmed, 0))::BIGINT AS stale_confirmed,
       min(date) AS oldest_date
FROM last_reports
GROUP BY country
