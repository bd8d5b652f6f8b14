WITH entries AS (
    SELECT country, population, confirmed,
           unnest(['confirmed', 'deaths', 'recovered', 'active', 'deaths_per_100_cases',
                   'recovered_per_100_cases', 'new_cases', 'cases_per_million', 'week_change',
                   'week_pct_increase']) AS board,
           unnest([confirmed, deaths, recovered, active, deaths_per_100_cases,
                   recovered_per_100_cases, new_cases, cases_per_million, week_change,
                   week_pct_increase]) AS value
    FROM country_wise
)
SELECT board,
       row_number() OVER (PARTITION BY board ORDER BY value DESC, country)::INTEGER AS rank,
       country, value
FROM entries
WHERE value IS NOT NULL
  AND (board <> 'cases_per_million' OR population > 1000000)
  AND (board <> 'week_pct_increase' OR confirmed > 100)
QUALIFY rank <= 15
