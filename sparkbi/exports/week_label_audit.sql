SELECT partner_key, week_file, strftime(date_trunc('week', loaded_at) - INTERVAL 1 DAY, '%Y-%m-%d') AS expected_week,
       count(*) AS row_count, min(line_id) AS first_line_id
FROM settlement_lines
WHERE week_file IS DISTINCT FROM expected_week
GROUP BY ALL
