SELECT file_path, object_name, string_split(object_name, '/')[-1] AS file_name,
       CASE WHEN ends_with(file_name, '.csv') THEN 'CSV_files.zip' ELSE file_name END AS attachment, size_bytes,
       coalesce(array_to_string(emails, ', '), '') AS recipients, subject
FROM mail_jobs JOIN bucket_objects ON bucket_name = bucket AND starts_with(object_name, folder || '/')
WHERE regexp_extract(ltrim(file_name, '.'), '\.[^.]*$') IN ('.csv', '.pdf', '.zip')
