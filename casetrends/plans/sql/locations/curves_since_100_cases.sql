WITH aligned AS (
    SELECT country, confirmed,
           min(date) FILTER (confirmed > 100) OVER (PARTITION BY country, province) AS day_zero,
           (date - day_zero)::INTEGER AS day_number
    FROM location_daily
)
SELECT country, day_number,
       count(*) AS n_locations,
       min(confirmed) AS min_confirmed,
       median(confirmed) AS median_confirmed,
       max(confirmed) AS max_confirmed
FROM aligned
WHERE day_number >= 0
GROUP BY country, day_number
