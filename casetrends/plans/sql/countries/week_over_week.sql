SELECT country, confirmed_last_week, week_change FROM country_wise
