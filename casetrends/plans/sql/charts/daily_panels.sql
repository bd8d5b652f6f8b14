SELECT unnest(['totals', 'totals', 'ratios', 'ratios', 'ratios', 'spread', 'spread']) AS panel,
       date,
       unnest(['confirmed', 'deaths', 'deaths_per_100_cases', 'recovered_per_100_cases',
               'deaths_per_100_recovered', 'new_cases', 'n_countries']) AS metric,
       unnest([confirmed, deaths, deaths_per_100_cases, recovered_per_100_cases,
               deaths_per_100_recovered, new_cases, n_countries]) AS value
FROM day_wise
