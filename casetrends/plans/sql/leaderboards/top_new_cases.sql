SELECT rank, country, value::BIGINT AS new_cases
FROM country_leaderboards
WHERE board = 'new_cases'
