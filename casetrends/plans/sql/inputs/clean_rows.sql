-- The reports and the updates after cleaning.
SELECT is_update, update_id, issued_at, lat, lon,
       coalesce(province, '') AS province,
       if(country = 'Mainland China', 'China', country) AS country,
       date,
       coalesce(confirmed, 0) AS confirmed,
       coalesce(deaths, 0) AS deaths,
       coalesce(recovered, 0) AS recovered,
       coalesce(t.confirmed - t.deaths - t.recovered, 0) AS active
FROM typed_rows t
WHERE NOT is_ship
