SELECT * FROM clean_cases QUALIFY date = max(date) OVER ()
