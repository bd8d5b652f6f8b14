SELECT *,
       coalesce(nullif(round_even(deaths / confirmed * 100 * 100, 0) / 100, 'NaN'), 0)
           AS deaths_per_100_cases
FROM (SELECT date, count(*) AS n_rows FROM clean_cases GROUP BY date)
JOIN daily_totals USING (date)
