SELECT rank, country, value::BIGINT AS confirmed
FROM country_leaderboards
WHERE board = 'confirmed'
