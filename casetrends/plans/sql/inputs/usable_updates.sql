-- The cleaned updates that name a country and a day, once each.
SELECT country, province, date, confirmed, deaths, recovered, active, update_id, issued_at
FROM clean_rows
WHERE is_update AND date IS NOT NULL AND country IS NOT NULL
