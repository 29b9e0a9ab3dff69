SELECT file_path, unnest(range(len(emails)))::INT AS entry_no, unnest(emails) AS recipient, subject,
       file_count, total_bytes
FROM (
    SELECT file_path, emails, subject, count(object_name) AS file_count,
           coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
    FROM mail_jobs
    LEFT JOIN bucket_objects
      ON bucket_name = bucket AND starts_with(object_name, folder || '/') AND NOT ends_with(object_name, '/')
    GROUP BY ALL
)
