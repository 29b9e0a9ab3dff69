WITH first_records AS (
    SELECT file_name, fields[1] AS order_id, arg_min(fields, line_no) AS fields
    FROM csv_records
    WHERE folder = 'compare' AND line_no > 0 AND len(fields) = 6 AND fields[1] <> ''
    GROUP BY 1, 2
)
SELECT *
FROM (
    SELECT original_file, rerun_file, o.order_id,
           unnest(['order_id', 'business_partner', 'order_date', 'amount', 'currency', 'reason']) AS column_name,
           unnest(o.fields) AS original_value, unnest(r.fields) AS rerun_value
    FROM report_pairs
    JOIN first_records o ON o.file_name = original_file
    JOIN first_records r ON r.file_name = rerun_file AND r.order_id = o.order_id
)
WHERE original_value <> rerun_value
