SELECT province, country, date, confirmed, deaths, recovered
FROM typed_rows
WHERE is_ship AND NOT is_update
