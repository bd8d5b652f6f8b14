WITH RECURSIVE cells AS (
    SELECT floor(lat * 4)::INTEGER AS cell_y, floor(lon * 4)::INTEGER AS cell_x,
           sum(active)::BIGINT AS active
    FROM clean_rows
    WHERE NOT is_update AND date = (SELECT max(date) FROM clean_cases)
      AND active > 0 AND abs(lat) <= 90 AND abs(lon) <= 180
    GROUP BY cell_y, cell_x
), links AS (
    SELECT [a.cell_y, a.cell_x] AS here, [b.cell_y, b.cell_x] AS there
    FROM cells a
    JOIN cells b ON abs(a.cell_y - b.cell_y) <= 1 AND abs(a.cell_x - b.cell_x) <= 1
), reached(origin, cell) AS (
    SELECT here, here FROM links GROUP BY here HAVING min(there) = here
    UNION
    SELECT origin, there FROM reached JOIN links ON here = cell
), labelled AS (
    SELECT cell[1] AS cell_y, cell[2] AS cell_x, min(origin) AS area FROM reached GROUP BY cell
)
SELECT cell_y, cell_x, active, area[1] AS area_y, area[2] AS area_x,
       count(*) OVER (PARTITION BY area) AS area_cells,
       (sum(active) OVER (PARTITION BY area))::BIGINT AS area_active
FROM cells
JOIN labelled USING (cell_y, cell_x)
