SELECT lower(trim(json_extract_string(entry, '$'), ' ')) AS recipient,
       list_sort(list(DISTINCT file_path)) AS job_files, count(*) AS entry_count
FROM configs, unnest(json_extract(doc, '$.emails[*]')) listed(entry)
WHERE job_kind IN ('dashboard', 'workbook') AND json_type(entry) = 'VARCHAR' AND recipient <> ''
GROUP BY ALL
