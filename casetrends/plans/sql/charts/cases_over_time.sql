SELECT date,
       unnest(['Recovered', 'Deaths', 'Active']) AS case_type,
       unnest([recovered, deaths, active]) AS case_count
FROM daily_totals
