SELECT file_id, line_no,
       coalesce(province, '') AS province,
       if(country = 'Mainland China', 'China', country) AS country,
       date,
       coalesce(confirmed, 0) AS confirmed,
       coalesce(deaths, 0) AS deaths,
       coalesce(recovered, 0) AS recovered,
       coalesce(t.confirmed - t.deaths - t.recovered, 0) AS active
FROM case_files_ingest t
WHERE (regexp_matches(t.province, 'Grand Princess|Diamond Princess')
       OR regexp_matches(t.country, 'Diamond Princess|MS Zaandam')) IS NOT TRUE
