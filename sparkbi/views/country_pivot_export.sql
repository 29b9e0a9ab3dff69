WITH kept AS (
    SELECT * FROM view_measures WHERE country IN ('Valdoria', 'Costa Añil') AND measure_names IS NOT NULL
),
layouts AS (
    SELECT view_id, list(measure_names ORDER BY first_line) AS measures
    FROM (SELECT view_id, measure_names, min(line_id) AS first_line FROM kept GROUP BY ALL)
    WHERE view_id NOT IN (SELECT view_id FROM kept
                          GROUP BY view_id, country, report_date, branch, measure_names HAVING count(*) > 1)
    GROUP BY view_id
)
SELECT view_id, country, report_date, branch, measures AS measure_names,
       [printed[list_position(present, m)] FOR m IN measures] AS measure_values
FROM (SELECT view_id, country, report_date, branch, list(measure_names ORDER BY line_id) AS present,
             list(measure_values ORDER BY line_id) AS printed
      FROM kept GROUP BY ALL)
JOIN layouts USING (view_id)
