SELECT workbook_name, item_name AS view_name, workbook_id, max(item_id) AS view_id, workbook_matches,
       count(*) AS view_matches
FROM report_catalog
JOIN (SELECT item_name AS workbook_name, max(item_id) AS workbook_id, count(*) AS workbook_matches
      FROM report_catalog WHERE kind = 'workbook' GROUP BY ALL) ON parent_id = workbook_id
WHERE kind = 'view'
GROUP BY ALL
