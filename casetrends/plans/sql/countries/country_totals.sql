SELECT country, confirmed, deaths, recovered, active, new_cases
FROM country_daily
QUALIFY date = max(date) OVER ()
