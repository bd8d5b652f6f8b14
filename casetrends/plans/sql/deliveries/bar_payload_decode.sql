SELECT payload_id, position, date,
       CASE WHEN json_type(record, 'Confirmed') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(record ->> 'Confirmed' AS BIGINT)
       END AS confirmed,
       CASE WHEN json_type(record, 'Deaths') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(record ->> 'Deaths' AS BIGINT)
       END AS deaths
FROM payload_records
WHERE chart = 'bar'
