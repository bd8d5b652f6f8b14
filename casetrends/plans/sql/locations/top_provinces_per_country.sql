SELECT country,
       row_number() OVER (PARTITION BY country ORDER BY week_change DESC, province)::INTEGER
           AS rank,
       province, confirmed, week_change
FROM location_wise
QUALIFY rank <= 15
