SELECT *, confirmed - deaths - recovered AS active FROM exclude_ships
