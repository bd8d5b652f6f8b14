WITH offered AS (
    SELECT *, unnest((SELECT list(DISTINCT issued_at::DATE) FROM usable_updates)) AS vintage
    FROM case_versions
), known AS (
    SELECT *
    FROM offered
    WHERE issued_at IS NULL OR issued_at::DATE <= vintage
    QUALIFY 1 = row_number() OVER (
        PARTITION BY vintage, country, province, date
        ORDER BY issued_at DESC NULLS LAST, update_id DESC
    )
)
SELECT vintage, date,
       count(*) AS n_locations,
       sum(confirmed)::BIGINT AS confirmed,
       sum(deaths)::BIGINT AS deaths
FROM known
GROUP BY vintage, date
