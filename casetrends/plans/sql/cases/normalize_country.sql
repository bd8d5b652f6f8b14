SELECT * REPLACE (if(country = 'Mainland China', 'China', country) AS country) FROM with_active
