-- Payloads once each. The body is a document if it is one valid JSON object.
SELECT *,
       CASE WHEN json_type(document, '$.values') = 'ARRAY'
            THEN json_extract(document, '$.values[*]') END AS elements
FROM (SELECT DISTINCT *,
             CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS document
      FROM json_payloads)
