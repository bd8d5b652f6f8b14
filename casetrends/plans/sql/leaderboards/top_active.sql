SELECT rank, country, value::BIGINT AS active
FROM country_leaderboards
WHERE board = 'active'
