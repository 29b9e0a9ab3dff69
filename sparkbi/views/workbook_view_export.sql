WITH entries AS (
    SELECT file_path, texts, e.key::INT AS entry_no, json_extract_string(e.value, '$.view_name') AS view_name
    FROM configs, json_each(doc, '$.viewNames') e
    WHERE job_kind = 'workbook' AND json_type(doc, '$.viewNames') = 'ARRAY'
      AND json_extract_string(e.value, '$.view_format') IN ('CSV', 'PDF_and_CSV')
),
view_ids AS (
    SELECT workbook_name, item_name, max(item_id) AS view_id
    FROM report_catalog
    JOIN (SELECT item_name AS workbook_name, min(item_id) AS workbook_id FROM report_catalog
          WHERE kind = 'workbook' GROUP BY item_name HAVING count(*) = 1) ON parent_id = workbook_id
    WHERE kind = 'view'
    GROUP BY ALL
),
contents AS (
    SELECT view_id, count(*) AS lines, count(measure_names) AS measure_lines,
           count(DISTINCT (country, report_date, branch, measure_names)) AS cells,
           count(DISTINCT (country, report_date, branch)) AS wide_rows
    FROM view_measures
    GROUP BY view_id
)
SELECT file_path, entry_no, view_name, view_id,
       CASE WHEN view_id IS NULL THEN 'not_found' WHEN lines IS NULL THEN 'empty' WHEN measure_lines = 0 THEN 'plain'
            WHEN cells < lines THEN 'duplicate' ELSE 'pivoted' END AS status,
       CASE WHEN status IN ('plain', 'pivoted') THEN texts['bucketFolder'] || '/' || view_name || '.csv' END AS path,
       CASE status WHEN 'plain' THEN lines WHEN 'pivoted' THEN wide_rows END AS row_count
FROM entries
LEFT JOIN view_ids ON workbook_name = texts['workbookName'] AND item_name = view_name
LEFT JOIN contents USING (view_id)
