SELECT rank, country, value AS cases_per_million
FROM country_leaderboards
WHERE board = 'cases_per_million'
