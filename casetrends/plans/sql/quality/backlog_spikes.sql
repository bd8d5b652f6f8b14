SELECT country, province, date, new_cases,
       median(new_cases) OVER recent AS baseline,
       (count(*) OVER recent)::INTEGER AS n_days
FROM location_daily
WINDOW recent AS (
    PARTITION BY country, province ORDER BY date
    RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY n_days >= 7 AND new_cases > 10 * greatest(baseline, 1)
