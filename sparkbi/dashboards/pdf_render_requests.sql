SELECT j.file_path, dashboard_id,
       coalesce(string_agg(replace(url_encode(field) || '=' || url_encode(allowed), '%20', '+'),
                           '&' ORDER BY place), '') AS dashboard_filters,
       item_name || coalesce(string_agg(' - ' || allowed, '' ORDER BY place), '') || '.pdf' AS file_name,
       1260 AS width, 5499 AS height
FROM dashboard_jobs j
JOIN report_catalog ON item_id = dashboard_id
LEFT JOIN job_filters f ON f.file_path = j.file_path AND filter_name = 'pdfFilter'
WHERE texts['filesFormat'] IN ('PDF', 'PDF_and_CSV') AND json_type(doc, '$.pdfFilter') = 'OBJECT'
GROUP BY j.file_path, dashboard_id, item_name
