SELECT rank, country, value::BIGINT AS week_change
FROM country_leaderboards
WHERE board = 'week_change'
