SELECT (row_num - 1) // 500 AS batch_no, count(*) AS record_count,
       string_agg(to_json(numbered), chr(10) ORDER BY row_num) AS body
FROM (SELECT user_id, store_name, order_count, last_order_at, row_number() OVER (ORDER BY record_id) AS row_num
      FROM user_records WHERE user_id <> '') numbered
GROUP BY batch_no
