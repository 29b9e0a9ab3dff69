SELECT split_no::INT AS split_no, min(record_id) AS first_record_id, max(record_id) AS last_record_id,
       'record_id,external_id,user_id,table_partition,email,store_name,country,order_count,opted_in,'
           || 'last_order_at,row_num' AS header,
       count(record_id) AS records_received, count(*) FILTER (user_id <> '') AS keyed_records,
       CASE WHEN records_received > 0 THEN 202 ELSE 400 END AS api_status, records_received > 0 AS ok
FROM range(10) splits(split_no)
LEFT JOIN (SELECT *, ntile(10) OVER (ORDER BY record_id) - 1 AS split_no FROM user_attributes) USING (split_no)
WHERE ('core-prod', 'outbound', 'user_attributes') IN (SELECT * FROM loaded_tables)
GROUP BY split_no
