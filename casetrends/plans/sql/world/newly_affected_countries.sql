SELECT *, n_countries - lag(n_countries) OVER (ORDER BY date) AS new_countries
FROM affected_countries
