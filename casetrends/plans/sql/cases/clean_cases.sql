SELECT province, country, date, confirmed, deaths, recovered, active
FROM clean_rows
WHERE NOT is_update
