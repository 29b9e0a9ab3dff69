WITH checked AS (
    SELECT file_name, line_no, [nullif(f, '') FOR f IN fields] AS v,
           CASE WHEN fields IS NULL OR len(fields) <> 6 THEN 'shape'
                WHEN v[1] IS NOT NULL AND (NOT regexp_full_match(v[1], '-?[0-9]+') OR try_cast(v[1] AS BIGINT) IS NULL)
                THEN 'order_id'
                WHEN v[2] IS NOT NULL AND (NOT regexp_full_match(v[2], '-?[0-9]+') OR try_cast(v[2] AS BIGINT) IS NULL)
                THEN 'business_partner'
                WHEN v[3] IS DISTINCT FROM try_cast(v[3] AS DATE)::VARCHAR OR length(v[3]) <> 10 THEN 'order_date'
                WHEN NOT regexp_full_match(v[4], '-?[0-9]+(\.[0-9]+)?') THEN 'amount' END AS error
    FROM csv_records
    WHERE folder = 'compare' AND line_no > 0
)
SELECT file_name, line_no, v[1]::BIGINT AS order_id, v[2]::BIGINT AS business_partner, v[3]::DATE AS order_date,
       v[4]::DOUBLE AS amount, v[5] AS currency, v[6] AS reason, error
FROM (SELECT * REPLACE (CASE WHEN error IS NULL THEN v END AS v) FROM checked)
