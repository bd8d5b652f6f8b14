SELECT unnest(['confirmed', 'deaths', 'new_cases']) AS metric,
       country, date,
       unnest([confirmed, deaths, new_cases]) AS value
FROM country_daily
