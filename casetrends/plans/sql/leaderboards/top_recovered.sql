SELECT rank, country, value::BIGINT AS recovered
FROM country_leaderboards
WHERE board = 'recovered'
