WITH points AS (
    SELECT country, province, ln(confirmed) AS y, date - (SELECT max(date) FROM location_daily) AS x
    FROM location_daily
    WHERE confirmed > 0
)
SELECT country, province,
       count(*)::INTEGER AS n_days,
       regr_slope(y, x) AS growth_rate,
       CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r_squared,
       exp(regr_intercept(y, x) + 7 * regr_slope(y, x)) AS projected
FROM points
WHERE x >= -13
GROUP BY country, province
HAVING count(*) >= 3
