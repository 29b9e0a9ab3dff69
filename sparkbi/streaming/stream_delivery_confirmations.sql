SELECT record_id, external_id, table_partition, min(sent_at) AS confirmed_at
FROM row_calls
WHERE ok AND sent_at::DATE IN (table_partition, table_partition + 1)
GROUP BY ALL
