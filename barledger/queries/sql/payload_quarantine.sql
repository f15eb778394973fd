SELECT fetch_id, run_id, ticker,
       CASE WHEN coalesce(body, '') = '' THEN 'no_body'
            WHEN document IS NULL THEN 'not_json'
            WHEN elements IS NULL THEN 'no_values'
            ELSE 'empty_values' END AS reason,
       CASE WHEN json_type(document, '$.code') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(document ->> '$.code' AS BIGINT) END AS error_code,
       CASE WHEN json_type(document, '$.message') = 'VARCHAR'
            THEN document ->> '$.message' END AS error_message
FROM payloads WHERE coalesce(len(elements), 0) = 0
