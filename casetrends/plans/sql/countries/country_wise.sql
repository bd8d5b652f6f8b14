SELECT * EXCLUDE (date) FROM country_weeks WHERE date = (SELECT max(date) FROM country_daily)
