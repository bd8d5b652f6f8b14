SELECT file_id, line_no, province, country, date,
       counts[1] AS confirmed, counts[2] AS deaths, counts[3] AS recovered
FROM case_file_lines
LEFT JOIN date_spellings USING (report_date)
WHERE accepted
