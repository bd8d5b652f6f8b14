SELECT date, confirmed - lag(confirmed) OVER (ORDER BY date) AS new_cases FROM daily_totals
