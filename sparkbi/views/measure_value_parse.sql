SELECT line_id, measure_values, number AS parsed_value,
       CASE WHEN bare IS NULL THEN 'missing' WHEN number IS NULL THEN 'bad' ELSE 'ok' END AS outcome
FROM measure_numbers
