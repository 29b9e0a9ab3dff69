SELECT partner_key, week_file, send_file_name, path, row_count,
       CASE WHEN count(*) OVER (PARTITION BY path) > 1 THEN 'collision' ELSE 'written' END AS status
FROM fragments
WHERE ('core-prod', 'outbound', 'settlement_lines') IN (SELECT * FROM loaded_tables)
