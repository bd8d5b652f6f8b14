SELECT rank, country, value AS recovered_per_100_cases
FROM country_leaderboards
WHERE board = 'recovered_per_100_cases'
