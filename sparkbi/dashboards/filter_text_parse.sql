WITH written AS (
    SELECT file_path, f.key AS filter_name,
           CASE f.type
               WHEN 'OBJECT' THEN f.value::VARCHAR
               -- Single-quoted strings are requoted token by token.
               WHEN 'VARCHAR' THEN array_to_string(
                   [CASE WHEN len(t) > 1 AND t[1] = ''''
                         THEN concat('"', array_to_string([CASE c WHEN '\''' THEN '''' WHEN '"' THEN '\"' ELSE c END
                                                           FOR c IN regexp_extract_all(t[2:-2], '\\.|.')], ''), '"')
                         ELSE t END
                    FOR t IN regexp_extract_all(json_extract_string(f.value, '$'),
                                                '(?s)"(\\.|[^"\\])*"|''(\\.|[^''\\])*''|.')], '')
           END AS text
    FROM configs, json_each(doc) f
    WHERE job_kind = 'dashboard' AND f.key IN ('csvFilter', 'pdfFilter') AND f.type <> 'NULL'
),
maps AS (
    SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS entries
    FROM written
)
SELECT file_path, filter_name,
       (row_number() OVER (PARTITION BY file_path, filter_name ORDER BY e.id) - 1)::INT AS entry_no,
       e.key AS filter_key, json_extract_string(e.value, '$') AS filter_value,
       [trim(piece, ' ') FOR piece IN string_split(filter_value, ',')] AS choices, true AS readable
FROM maps, json_each(entries) e
WHERE e.type = 'VARCHAR' AND e.key <> 'none'
UNION ALL
SELECT file_path, filter_name, 0, NULL, NULL, NULL, false FROM maps WHERE entries IS NULL
