SELECT week_start,
       CASE WHEN country IS NULL THEN 'world' WHEN province IS NULL THEN 'country' ELSE 'province'
       END AS level,
       country, province,
       sum(new_cases)::BIGINT AS new_cases,
       sum(new_deaths)::BIGINT AS new_deaths,
       count(DISTINCT place) AS n_locations
FROM (
    SELECT *, date_trunc('week', date)::DATE AS week_start, [country, province] AS place
    FROM location_daily
)
GROUP BY week_start, ROLLUP (country, province)
