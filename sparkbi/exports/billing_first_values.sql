SELECT billing_info_id, first(folder_name ORDER BY line_id) AS folder_name,
       first(anonymized_file_name ORDER BY line_id) AS anonymized_file_name,
       count(DISTINCT folder_name) AS folder_count, count(DISTINCT anonymized_file_name) AS name_count,
       count(*) AS row_count
FROM settlement_lines
GROUP BY billing_info_id
