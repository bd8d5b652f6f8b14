-- Every version of a location and day: the loaded totals, without an issue time, and the updates.
SELECT * FROM usable_updates
UNION ALL
SELECT country, province, date, confirmed, deaths, recovered, active, NULL, NULL FROM location_daily
