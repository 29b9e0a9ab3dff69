WITH entries AS (
    SELECT file_path, texts, e.key::INT AS entry_no, json_extract_string(e.value, '$.view_name') AS view_name
    FROM configs, json_each(doc, '$.viewNames') e
    WHERE job_kind = 'workbook' AND json_type(doc, '$.viewNames') = 'ARRAY'
      AND json_extract_string(e.value, '$.view_format') IN ('PDF', 'PDF_and_CSV')
),
view_ids AS (
    SELECT workbook_name, item_name, max(item_id) AS view_id
    FROM report_catalog
    JOIN (SELECT item_name AS workbook_name, min(item_id) AS workbook_id FROM report_catalog
          WHERE kind = 'workbook' GROUP BY item_name HAVING count(*) = 1) ON parent_id = workbook_id
    WHERE kind = 'view'
    GROUP BY ALL
)
SELECT file_path, entry_no, view_name, view_id,
       CASE WHEN view_id IS NULL THEN 'not_found' ELSE 'requested' END AS status,
       CASE WHEN view_id IS NOT NULL THEN view_name || '.pdf' END AS file_name,
       texts['bucketFolder'] || '/' || file_name AS path
FROM entries
LEFT JOIN view_ids ON workbook_name = texts['workbookName'] AND item_name = view_name
