-- The records of every payload that is a JSON array of objects, with their dates.
WITH texts AS (
    SELECT payload_id, chart, if(json_text LIKE '''%''', json_text[2:-2], json_text) AS text
    FROM chart_payloads
), arrays AS (
    SELECT payload_id, chart, json_extract(if(json_valid(text), text, 'null'), '$[*]') AS records
    FROM texts
), numbered AS (
    SELECT payload_id, chart,
           generate_subscripts(records, 1)::INTEGER AS position, unnest(records) AS record
    FROM arrays
    WHERE list_bool_and([json_type(r) = 'OBJECT' FOR r IN records])
)
SELECT *,
       CASE WHEN regexp_full_match(record ->> 'Date', '\d{4}-\d\d-\d\d')
                 AND (record ->> 'Date') >= '0001'
            THEN try_cast(record ->> 'Date' AS DATE)
       END AS date
FROM numbered
