SELECT record_id, external_id, row_num, (ntile(10) OVER (ORDER BY record_id) - 1)::INT AS split_no,
       '{"attributes":[' || to_json(numbered) || ']}' AS payload, coalesce(external_id <> '', false) AS ok
FROM (SELECT *, row_number() OVER (ORDER BY record_id) AS row_num FROM user_records) numbered
WHERE ('core-prod', 'outbound', 'user_attributes') IN (SELECT * FROM loaded_tables)
