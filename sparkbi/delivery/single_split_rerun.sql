SELECT *, row_number() OVER (ORDER BY record_id) AS row_num
FROM user_attributes
QUALIFY ntile(10) OVER (ORDER BY record_id) - 1 = 3
