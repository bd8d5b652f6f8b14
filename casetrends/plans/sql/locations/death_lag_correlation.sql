WITH shifted AS (
    SELECT country, province, date, new_cases, unnest(range(22))::INTEGER AS lag_days
    FROM location_daily
)
SELECT s.country, lag_days,
       count(later.date) AS n_pairs,
       nullif(corr(s.new_cases, later.new_deaths), 'NaN') AS correlation
FROM shifted s
LEFT JOIN location_daily later
    ON later.country = s.country AND later.province = s.province AND later.date = s.date + lag_days
GROUP BY s.country, lag_days
