SELECT update_id, country, province, date,
       (row_number() OVER versions)::INTEGER AS version,
       issued_at AS valid_from,
       lead(issued_at) OVER versions AS valid_to,
       confirmed, deaths, recovered,
       confirmed - lag(confirmed) OVER versions AS confirmed_change
FROM usable_updates
WINDOW versions AS (PARTITION BY country, province, date ORDER BY issued_at, update_id)
