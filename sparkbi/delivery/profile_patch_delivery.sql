SELECT record_id, row_num, (ntile(3) OVER (ORDER BY record_id) - 1)::INT AS split_no,
       '/' || nullif(user_id, '') || '/profile' AS request_path, to_json(numbered)::VARCHAR AS body,
       CASE WHEN request_path IS NULL THEN NULL WHEN email IS NULL THEN 400 ELSE 200 END AS api_status,
       coalesce(api_status = 200, false) AS ok
FROM (SELECT *, row_number() OVER (ORDER BY record_id) AS row_num FROM user_records) numbered
