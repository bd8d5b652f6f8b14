-- Every date text of the reports, the updates and the case files, with the day that it names.
WITH texts AS (
    SELECT report_date FROM case_reports
    UNION SELECT report_date FROM case_updates
    UNION SELECT report_date FROM case_file_lines
), trimmed AS (
    SELECT report_date, trim(report_date, ' ') AS text FROM texts
)
SELECT report_date,
       CASE WHEN regexp_matches(text, '0000') THEN NULL
            WHEN regexp_full_match(text, '\d\d?/\d\d?/\d\d')
                THEN try_strptime(text[:-3] || '20' || text[-2:], '%m/%d/%Y')
            WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}') THEN try_strptime(text, '%m/%d/%Y')
            WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') THEN try_strptime(text, '%Y-%m-%d')
       END::DATE AS date
FROM trimmed
