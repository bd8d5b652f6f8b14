SELECT metric, date, country, value,
       coalesce(sum(value) OVER below, 0)::BIGINT AS band_start,
       band_start + value AS band_end
FROM country_series
WINDOW below AS (
    PARTITION BY metric, date ORDER BY country ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
