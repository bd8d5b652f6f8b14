SELECT DISTINCT country FROM clean_cases WHERE date IS NOT NULL AND country IS NOT NULL
