SELECT *,
       greatest(confirmed - lag(confirmed, 1, confirmed) OVER series, 0) AS new_cases,
       deaths - lag(deaths, 1, deaths) OVER series AS new_deaths,
       recovered - lag(recovered, 1, recovered) OVER series AS new_recovered
FROM country_date_totals
WINDOW series AS (PARTITION BY country ORDER BY date)
