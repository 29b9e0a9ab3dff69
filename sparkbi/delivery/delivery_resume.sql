SELECT record_id, external_id, table_partition,
       CASE WHEN count(call_id) = 0 THEN 'never_sent' ELSE 'failed' END AS reason,
       count(call_id) AS call_count, max(sent_at) AS last_sent_at
FROM row_calls
GROUP BY record_id, external_id, table_partition
HAVING count(*) FILTER (ok) = 0
