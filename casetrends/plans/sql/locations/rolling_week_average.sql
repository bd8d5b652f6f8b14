SELECT country, province, date,
       (count(*) OVER trailing_week)::INTEGER AS n_days,
       sum(new_cases) OVER trailing_week / 7 AS avg_new_cases,
       sum(new_deaths) OVER trailing_week / 7 AS avg_new_deaths
FROM location_daily
WINDOW trailing_week AS (
    PARTITION BY country, province ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING
)
