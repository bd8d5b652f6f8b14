SELECT country, date, confirmed, deaths, new_cases, new_deaths, population,
       nullif(round_even(confirmed / population * 1000000, 0), 'NaN') AS cases_per_million
FROM country_daily
LEFT JOIN known_population USING (country)
