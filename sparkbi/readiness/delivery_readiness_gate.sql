SELECT file_path, texts['project'] || '.' || texts['dataset'] || '.' || texts['table'] AS source_table,
       polled_at, coalesce(p.ready, false) AS ready,
       CASE WHEN p.ready THEN 'ETL OK: status FINALIZED'
            ELSE 'ETL FAIL: ' || coalesce(status, error, 'Unknown status or error') END AS message
FROM configs
LEFT JOIN polls p
  ON is_newest AND project = texts['project'] AND dataset = texts['dataset'] AND table_name = texts['table']
WHERE job_kind IN ('row_upsert', 'bulk_upload') AND source_table IS NOT NULL
