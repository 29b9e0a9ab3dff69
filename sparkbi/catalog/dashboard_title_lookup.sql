SELECT file_path, texts['lookerName'] AS wanted_title, min(item_id) AS dashboard_id,
       arg_min(item_name, item_id) AS dashboard_title, count(item_id) AS match_count
FROM configs LEFT JOIN report_catalog ON kind = 'dashboard' AND lower(item_name) = lower(texts['lookerName'])
WHERE job_kind = 'dashboard' AND wanted_title IS NOT NULL
GROUP BY ALL
