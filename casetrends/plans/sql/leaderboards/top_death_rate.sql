SELECT rank, country, value AS deaths_per_100_cases
FROM country_leaderboards
WHERE board = 'deaths_per_100_cases'
