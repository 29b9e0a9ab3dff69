SELECT l.file_name, other_file, l.line_no, l.line_text,
       'diff_' || string_split(other_file, '_2022')[1] || '.csv' AS diff_file
FROM (SELECT original_file AS file_name, rerun_file AS other_file FROM report_pairs
      UNION ALL
      SELECT rerun_file, original_file FROM report_pairs)
JOIN report_lines l USING (file_name)
WHERE NOT EXISTS (SELECT 1 FROM report_lines o WHERE o.file_name = other_file AND o.line_text = l.line_text)
