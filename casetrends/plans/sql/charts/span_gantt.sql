SELECT country, country AS task, start_date, finish_date, days,
       row_number() OVER (ORDER BY days NULLS LAST, country)::INTEGER AS position
FROM epidemic_span
