SELECT country, date, confirmed, deaths, deaths_per_100_cases, cases_per_million,
       confirmed_last_week, week_change, week_pct_increase
FROM country_weeks
