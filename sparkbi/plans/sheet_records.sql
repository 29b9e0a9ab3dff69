SELECT sheet_url, row_no, string_split(sheet_url, '/')[6] AS sheet_id, * EXCLUDE (sheet_url, row_no)
FROM sheet_cells
