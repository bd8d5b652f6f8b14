WITH files AS (
    SELECT file_id,
           CASE WHEN csv_text <> '' THEN nullif(min(file_id) OVER (PARTITION BY csv_text), file_id)
           END AS copy_of
    FROM case_files
)
SELECT file_id,
       coalesce(bool_or(header_ok), false) AS header_ok,
       count(*) FILTER (line_no > 1) AS n_lines,
       count(*) FILTER (accepted) AS n_accepted,
       n_lines - n_accepted AS n_rejected,
       count(*) FILTER (accepted AND date IS NULL) AS n_undated,
       count(*) FILTER (accepted AND list_count(counts) < list_count(texts)) AS n_bad_counts,
       copy_of
FROM files
LEFT JOIN case_file_lines USING (file_id)
LEFT JOIN date_spellings USING (report_date)
GROUP BY file_id, copy_of
