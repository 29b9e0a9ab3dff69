SELECT view_id, measure_names AS measure_name,
       (row_number() OVER (PARTITION BY view_id ORDER BY min(line_id)))::INT AS column_no,
       min(line_id) AS first_line_id, count(*) AS line_count
FROM view_measures
WHERE measure_names IS NOT NULL
GROUP BY view_id, measure_names
