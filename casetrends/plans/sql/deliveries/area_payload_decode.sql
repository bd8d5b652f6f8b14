SELECT payload_id, position, date,
       CASE WHEN json_type(record, 'Case') = 'VARCHAR' THEN record ->> 'Case' END AS case_type,
       CASE WHEN json_type(record, 'Count') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(record ->> 'Count' AS BIGINT)
       END AS case_count
FROM payload_records
WHERE chart = 'area'
