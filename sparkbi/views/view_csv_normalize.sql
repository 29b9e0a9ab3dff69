WITH kept AS (
    SELECT r.file_name, r.line_no, r.fields, h.fields AS names,
           list_position(h.fields, 'Measure Names') AS name_at, list_position(h.fields, 'Measure Values') AS value_at
    FROM csv_records r JOIN csv_records h USING (folder, file_name)
    WHERE folder = 'views' AND h.line_no = 0 AND r.line_no <> 0
      AND len(r.fields) = len(h.fields) AND list_unique(h.fields) = len(h.fields)
),
long_lines AS (
    SELECT file_name, line_no, fields[name_at] AS measure, fields[value_at] AS printed,
           list_filter(names, lambda n, i: i NOT IN (name_at, value_at)) AS dimension_names,
           list_filter(fields, lambda f, i: i NOT IN (name_at, value_at)) AS dimensions
    FROM kept
    WHERE name_at IS NOT NULL AND value_at IS NOT NULL
),
layouts AS (
    SELECT file_name, dimension_names, list(measure ORDER BY first_line) AS measures
    FROM (SELECT file_name, dimension_names, measure, min(line_no) AS first_line FROM long_lines GROUP BY ALL)
    WHERE file_name NOT IN (SELECT file_name FROM long_lines
                            GROUP BY file_name, dimensions, measure HAVING count(*) > 1)
    GROUP BY ALL
)
SELECT file_name, dimension_names || measures AS header,
       dimensions || [coalesce(printed[list_position(present, m)], '') FOR m IN measures] AS cells
FROM (SELECT file_name, dimensions, list(measure ORDER BY line_no) AS present, list(printed ORDER BY line_no) AS printed
      FROM long_lines GROUP BY ALL)
JOIN layouts USING (file_name)
UNION ALL
SELECT file_name, [''] || names, [(row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1)::VARCHAR] || fields
FROM kept
WHERE value_at IS NULL
