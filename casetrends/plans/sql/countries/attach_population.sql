SELECT *, nullif(round_even(confirmed / population * 1000000, 0), 'NaN') AS cases_per_million
FROM country_totals
LEFT JOIN known_population USING (country)
