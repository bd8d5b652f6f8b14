SELECT chart, date, measure, coalesce(sum(amount), 0)::BIGINT AS value
FROM (
    SELECT date,
           unnest(['area', 'area', 'area', 'bar', 'bar']) AS chart,
           unnest(['Recovered', 'Deaths', 'Active', 'Confirmed', 'Deaths']) AS measure,
           unnest([recovered, deaths, confirmed - deaths - recovered, confirmed, deaths]) AS amount
    FROM case_files_ingest
    WHERE date IS NOT NULL
)
GROUP BY chart, date, measure
