SELECT * FROM ship_rows QUALIFY date = max(date) OVER ()
