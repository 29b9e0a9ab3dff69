SELECT sheet_url, target_name, count(*) AS required_count,
       list_sort(coalesce(list(project || '.' || dataset || '.' || table_name) FILTER (blocks), [])) AS waiting_for,
       NOT bool_or(blocks) AS ready
FROM needs
GROUP BY ALL
