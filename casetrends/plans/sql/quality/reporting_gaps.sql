SELECT country, province,
       min(date) AS first_missing,
       max(date) AS last_missing,
       count(*)::INTEGER AS days,
       max(date) = (SELECT max(date) FROM location_daily) AS is_open
FROM filled_location_series
WHERE date > reported_on
GROUP BY country, province, reported_on
