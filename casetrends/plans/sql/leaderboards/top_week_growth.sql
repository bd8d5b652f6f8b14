SELECT row_number() OVER (ORDER BY week_pct_increase DESC, country)::INTEGER AS rank,
       country, week_pct_increase, confirmed_last_week, confirmed
FROM country_wise
WHERE confirmed > 100
QUALIFY rank <= 15
