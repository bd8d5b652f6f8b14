SELECT country, date, new_cases, new_deaths,
       (place // 4 + 1)::INTEGER AS grid_row,
       (place % 4 + 1)::INTEGER AS grid_col
FROM (SELECT *, dense_rank() OVER (ORDER BY country) - 1 AS place FROM country_deltas)
