SELECT *,
       row_number() OVER (
           PARTITION BY metric, level, if(level = 'province', country, '')
           ORDER BY value DESC, coalesce(province, country)
       )::INTEGER AS position
FROM (
    SELECT unnest(['confirmed', 'deaths']) AS metric, level, country, province,
           unnest([confirmed, deaths]) AS value
    FROM hierarchy_rollup
)
