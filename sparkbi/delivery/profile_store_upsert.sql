SELECT external_id, * EXCLUDE (external_id), min(table_partition) OVER (PARTITION BY external_id) AS first_partition,
       count(*) OVER (PARTITION BY external_id) AS upsert_count
FROM user_attributes
WHERE external_id <> ''
QUALIFY row_number() OVER (PARTITION BY external_id ORDER BY table_partition DESC, record_id DESC) = 1
