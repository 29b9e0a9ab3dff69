WITH header_fields AS (
    SELECT file_name, len(fields) AS width, unnest(fields) AS column_name, unnest(range(len(fields)))::INT AS column_no
    FROM csv_records
    WHERE folder = 'views' AND line_no = 0
),
cells AS (
    SELECT h.file_name, column_no, column_name, r.fields[column_no + 1] AS cell, nullif(cell, '') AS filled
    FROM header_fields h
    LEFT JOIN csv_records r
      ON r.folder = 'views' AND r.line_no <> 0 AND r.file_name = h.file_name AND len(r.fields) = width
)
SELECT file_name, column_no, column_name,
       CASE WHEN count(filled) = 0 THEN 'empty'
            WHEN bool_and(lower(filled) IN ('true', 'false')) THEN 'boolean'
            WHEN bool_and(regexp_full_match(filled, '[+-]?[0-9]+'))
                 AND count(try_cast(filled AS BIGINT)) = count(filled) THEN 'bigint'
            WHEN bool_and(regexp_full_match(filled, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(filled) AS filled_count, count(*) FILTER (cell = '') AS empty_count
FROM cells
GROUP BY file_name, column_no, column_name
