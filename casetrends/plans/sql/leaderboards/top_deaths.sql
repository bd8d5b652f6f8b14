SELECT rank, country, value::BIGINT AS deaths
FROM country_leaderboards
WHERE board = 'deaths'
