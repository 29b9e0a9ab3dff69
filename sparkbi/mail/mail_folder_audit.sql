SELECT file_path, count(object_name) AS listed_count, count(*) FILTER (NOT is_own) AS foreign_count,
       count(*) FILTER (is_own) - count(DISTINCT string_split(object_name, '/')[-1]) FILTER (is_own) AS clash_count,
       count(*) FILTER (is_own AND updated_at < TIMESTAMP '2022-09-18 00:00:00') AS stale_count
FROM (
    SELECT *, starts_with(object_name, folder || '/') AS is_own
    FROM mail_jobs
    LEFT JOIN bucket_objects
      ON bucket_name = bucket AND starts_with(object_name, folder) AND NOT ends_with(object_name, '/')
)
GROUP BY file_path
