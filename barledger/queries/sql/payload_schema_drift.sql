SELECT landed_at::DATE AS landed_day, field_name,
       CASE json_type(content) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                               WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'array'
                               WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
       count(*) AS bars, count(DISTINCT fetch_id) AS payloads
FROM (SELECT fetch_id, landed_at,
             unnest(json_keys(element)) AS field_name, unnest(element -> '$.*') AS content
      FROM payload_elements WHERE json_type(element) = 'OBJECT')
GROUP BY 1, 2, 3
