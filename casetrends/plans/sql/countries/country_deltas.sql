SELECT country, date,
       confirmed - lag(confirmed) OVER series AS new_cases,
       deaths - lag(deaths) OVER series AS new_deaths,
       recovered - lag(recovered) OVER series AS new_recovered
FROM country_date_totals
WINDOW series AS (PARTITION BY country ORDER BY date)
