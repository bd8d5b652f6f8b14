SELECT date,
       year(date)::INTEGER AS year,
       (date_diff('day', date_trunc('week', date_trunc('year', date)), date) // 7)::INTEGER
           AS week_column,
       (isodow(date) - 1)::INTEGER AS weekday,
       new_cases
FROM global_new_cases
