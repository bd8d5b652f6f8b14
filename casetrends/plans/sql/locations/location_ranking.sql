SELECT row_number() OVER largest_first AS position,
       country, province, confirmed,
       (sum(confirmed) OVER largest_first)::BIGINT AS running_confirmed,
       running_confirmed / nullif(sum(confirmed) OVER (), 0) AS running_share
FROM location_daily
WHERE date = (SELECT max(date) FROM location_daily)
WINDOW largest_first AS (ORDER BY confirmed DESC, country, province)
