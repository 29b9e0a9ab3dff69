WITH jobs AS (
    SELECT *, texts['dagId'] AS dag_id FROM configs WHERE dag_id IS NOT NULL
),
deliveries AS (
    SELECT *, try_cast(json_extract_string(doc, '$.splits') AS INT) AS splits
    FROM jobs
    WHERE job_kind IN ('row_upsert', 'bulk_upload') AND texts['table'] IS NOT NULL
      AND regexp_full_match(json_extract(doc, '$.splits'), '[1-9][0-9]*')
)
SELECT file_path, dag_id, task_id, stage
FROM jobs
JOIN (VALUES ('dashboard', 'looker_files_to_gcp_bucket', 1), ('dashboard', 'looker_gcp_bucket_files_to_email', 2),
             ('workbook', 'gcp_bucket_files_to_email', 2)) fixed(job_kind, task_id, stage) USING (job_kind)
UNION
SELECT file_path, dag_id, 'tableau_files_view_' || replace(view_name, ' ', '_'), 1
FROM jobs, unnest(json_extract_string(doc, '$.viewNames[*].view_name')) listed(view_name)
WHERE job_kind = 'workbook' AND view_name IS NOT NULL
UNION
SELECT file_path, dag_id, 'sensor_' || texts['table'], 1 FROM deliveries
UNION
SELECT file_path, dag_id, 'split_' || i, (2 + CASE job_kind WHEN 'bulk_upload' THEN i ELSE 0 END)::INT
FROM deliveries, unnest(range(splits)) numbers(i)
