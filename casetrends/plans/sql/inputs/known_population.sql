-- One population per country; an override wins over the list.
SELECT country, coalesce(o.population, l.population) AS population
FROM country_population l
FULL JOIN population_overrides o USING (country)
