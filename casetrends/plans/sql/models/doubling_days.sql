SELECT later.country, later.province, later.date, later.confirmed,
       max(earlier.date) AS half_date,
       (later.date - half_date)::INTEGER AS days
FROM location_daily later
LEFT JOIN location_daily earlier
    ON earlier.country = later.country AND earlier.province = later.province
    AND earlier.date < later.date AND earlier.confirmed BETWEEN 1 AND later.confirmed // 2
WHERE later.confirmed > 100
GROUP BY later.country, later.province, later.date, later.confirmed
