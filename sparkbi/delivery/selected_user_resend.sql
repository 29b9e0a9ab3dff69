SELECT u.record_id, u.external_id, u.table_partition, row_number() OVER (ORDER BY u.record_id) AS send_no,
       '{"attributes":[' || to_json(r) || '],"events":[{}],"purchases":[{}]}' AS payload
FROM user_attributes u JOIN user_records r ON r.record_id = u.record_id
WHERE u.external_id IN ('70000000000001', '70000000000002')
