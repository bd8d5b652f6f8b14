SELECT row_number() OVER (ORDER BY deaths DESC, country)::INTEGER AS rank,
       country, confirmed, deaths,
       CASE WHEN confirmed > 0 THEN log10(confirmed) END AS log_confirmed,
       CASE WHEN deaths > 0 THEN log10(deaths) END AS log_deaths
FROM country_wise
QUALIFY rank <= 15
