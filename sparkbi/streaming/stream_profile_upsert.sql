SELECT user_id, * EXCLUDE (user_id)
FROM user_attributes
WHERE user_id <> ''
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY table_partition DESC, record_id DESC) = 1
