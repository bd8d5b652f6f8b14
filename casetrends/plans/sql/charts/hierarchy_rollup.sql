SELECT if(province IS NULL, 'country', 'province') AS level, country, province,
       sum(confirmed)::BIGINT AS confirmed,
       sum(deaths)::BIGINT AS deaths
FROM latest_snapshot
WHERE country IS NOT NULL
GROUP BY GROUPING SETS ((country, province), (country))
