SELECT view_id, row_number() OVER (PARTITION BY view_id ORDER BY line_id) - 1 AS row_index,
       country, report_date, branch, measure_names, measure_values
FROM view_measures
