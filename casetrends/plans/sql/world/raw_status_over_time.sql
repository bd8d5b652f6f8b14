SELECT date, case_type, coalesce(sum(amount), 0)::BIGINT AS case_count
FROM (
    SELECT date,
           unnest(['Recovered', 'Deaths', 'Active']) AS case_type,
           unnest([recovered, deaths, confirmed - deaths - recovered]) AS amount
    FROM typed_cases
    WHERE date IS NOT NULL
)
GROUP BY date, case_type
