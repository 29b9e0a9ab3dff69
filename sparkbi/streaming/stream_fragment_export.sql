SELECT partner_key, week_file, count(DISTINCT line_id) AS row_count, min(line_id) AS first_line_id,
       max(line_id) AS last_line_id
FROM settlement_lines
GROUP BY ALL
