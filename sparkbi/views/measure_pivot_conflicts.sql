SELECT view_id, country, report_date, branch, measure_names, count(*) AS line_count,
       count(DISTINCT measure_values) + bool_or(measure_values IS NULL)::INT AS value_count,
       min(line_id) AS first_line_id
FROM view_measures
WHERE measure_names IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
