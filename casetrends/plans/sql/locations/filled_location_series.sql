WITH days AS (
    SELECT country, province,
           unnest(generate_series(min(date), max(latest), INTERVAL 1 DAY))::DATE AS date
    FROM (SELECT *, max(date) OVER () AS latest FROM location_daily)
    GROUP BY country, province
)
SELECT days.*, known.date AS reported_on, confirmed, deaths, recovered, active
FROM days
ASOF JOIN location_daily known
    ON days.country = known.country AND days.province = known.province AND days.date >= known.date
