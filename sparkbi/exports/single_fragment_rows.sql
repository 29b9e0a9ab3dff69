SELECT * EXCLUDE (partner_key, week_file, send_file_name)
FROM settlement_lines
WHERE partner_key = 'chain-001'
