-- The reports and the updates with real dates, whole counts and a mark on ships.
SELECT * EXCLUDE (recovered),
       try_cast(trunc(recovered) AS BIGINT) AS recovered,
       coalesce(regexp_matches(province, 'Grand Princess|Diamond Princess')
                OR regexp_matches(country, 'Diamond Princess|MS Zaandam'), false) AS is_ship
FROM (
    SELECT *, false AS is_update FROM case_reports
    UNION ALL BY NAME
    SELECT DISTINCT *, true AS is_update FROM case_updates
)
LEFT JOIN date_spellings USING (report_date)
