SELECT path, coalesce(lines, 0) AS row_count, size_bytes,
       CASE WHEN size_bytes IS NULL THEN 'missing' WHEN lines IS NULL THEN 'orphan'
            WHEN size_bytes = 0 THEN 'empty' ELSE 'present' END AS status
FROM (SELECT path, sum(row_count)::BIGINT AS lines FROM fragments GROUP BY path)
FULL JOIN (
    SELECT object_name AS path, size_bytes
    FROM bucket_objects
    WHERE bucket_name = 'partner-drop'
      AND starts_with(object_name, 'exports/weekly/') AND NOT ends_with(object_name, '/')
) USING (path)
