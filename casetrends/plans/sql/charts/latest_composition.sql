SELECT case_type, date, case_count, case_count / nullif(sum(case_count) OVER (), 0) AS share
FROM cases_over_time
WHERE date = (SELECT max(date) FROM daily_totals)
