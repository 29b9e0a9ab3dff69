WITH segments AS (
    SELECT file_path, texts['bucketFolder'] AS bucket_folder, coalesce(array_to_string(emails, ', '), '') AS recipients,
           coalesce((SELECT list({'field': field, 'choices': [trim(p, ' ') FOR p IN string_split(allowed, ',')]})
                     FROM job_filters f
                     WHERE f.file_path = c.file_path AND filter_name = 'csvFilter' AND allowed <> ''), []) AS conditions
    FROM configs c
    WHERE job_kind = 'dashboard' AND json_type(doc, '$.csvFilter') = 'OBJECT'
)
SELECT file_path, bucket_folder, recipients, coalesce(sum(line_count), 0)::BIGINT AS row_count,
       count(DISTINCT texts['partner_key']) AS partner_count
FROM segments
LEFT JOIN line_groups ON len([c FOR c IN conditions IF list_contains(c.choices, texts[c.field]) IS NOT TRUE]) = 0
GROUP BY ALL
