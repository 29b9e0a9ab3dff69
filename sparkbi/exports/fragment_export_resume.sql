SELECT path, partner_key,
       CASE WHEN object_name IS NULL THEN 'missing' WHEN size_bytes = 0 THEN 'empty'
            WHEN updated_at < last_loaded_at THEN 'stale' END AS reason,
       row_count
FROM (SELECT * FROM fragments QUALIFY count(*) OVER (PARTITION BY path) = 1)
LEFT JOIN bucket_objects ON bucket_name = 'partner-drop' AND object_name = path
WHERE reason IS NOT NULL
