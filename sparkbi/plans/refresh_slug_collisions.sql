SELECT sheet_url, slug, list_sort(list(DISTINCT target_name)) AS target_names, count(*) AS row_count
FROM dependencies
GROUP BY ALL
HAVING count(DISTINCT target_name) > 1
