SELECT * EXCLUDE (issued_at)
FROM case_versions
QUALIFY 1 = row_number() OVER (
    PARTITION BY country, province, date ORDER BY issued_at DESC NULLS LAST, update_id DESC
)
