WITH accounts AS (
    SELECT billing_info_id,
           'exports/billing/' || coalesce(first(folder_name ORDER BY line_id), 'None') || '/'
               || coalesce(first(anonymized_file_name ORDER BY line_id), 'None') || '.csv' AS path
    FROM settlement_lines
    WHERE billing_info_id IN (1001, 1002, 1017)
    GROUP BY billing_info_id
)
SELECT path, l.* EXCLUDE (folder_name, anonymized_file_name)
FROM settlement_lines l
JOIN (SELECT * FROM accounts QUALIFY count(*) OVER (PARTITION BY path) = 1) USING (billing_info_id)
