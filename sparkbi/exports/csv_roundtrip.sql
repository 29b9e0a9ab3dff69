SELECT * FROM settlement_lines
