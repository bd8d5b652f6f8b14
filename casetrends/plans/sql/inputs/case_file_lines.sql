-- The header and the non-empty lines of every case file, with their required fields as text.
WITH files AS (
    SELECT file_id,
           regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS texts
    FROM case_files
), lines AS (
    SELECT file_id, generate_subscripts(texts, 1)::INTEGER AS line_no, unnest(texts) AS text
    FROM files
), cut AS (
    SELECT *, regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^",]*)', 1) AS pieces
    FROM lines
    WHERE line_no = 1 OR text <> ''
), split AS (
    SELECT file_id, line_no,
           CASE WHEN array_to_string(pieces, ',') = text THEN
               [nullif(if(p[1] = '"', replace(p[2:-2], '""', '"'), p), '') FOR p IN pieces]
           END AS fields
    FROM cut
), headed AS (
    SELECT *, first(fields) OVER (PARTITION BY file_id ORDER BY line_no) AS header FROM split
)
SELECT file_id, line_no,
       coalesce(list_has_all(header, ['Province/State', 'Country/Region', 'Date',
                                      'Confirmed', 'Deaths', 'Recovered']), false) AS header_ok,
       line_no > 1 AND header_ok AND coalesce(len(fields) = len(header), false) AS accepted,
       fields[list_position(header, 'Province/State')] AS province,
       fields[list_position(header, 'Country/Region')] AS country,
       fields[list_position(header, 'Date')] AS report_date,
       [fields[list_position(header, n)] FOR n IN ['Confirmed', 'Deaths', 'Recovered']] AS texts,
       [try_cast(regexp_extract(t, '^(-?\d{1,18})(\.\d+)?$', 1) AS BIGINT) FOR t IN texts] AS counts
FROM headed
