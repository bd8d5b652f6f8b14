SELECT epidemic, is_current,
       unnest(['confirmed', 'deaths', 'mortality']) AS metric,
       unnest([confirmed, deaths, mortality]) AS value
FROM epidemic_comparison
