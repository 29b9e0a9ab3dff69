WITH kept AS (
    SELECT r.file_name, r.fields, h.fields AS names,
           list_position(h.fields, 'Measure Names') AS name_at, list_position(h.fields, 'Measure Values') AS value_at
    FROM csv_records r JOIN csv_records h USING (folder, file_name)
    WHERE folder = 'views' AND h.line_no = 0 AND r.line_no <> 0 AND len(h.fields) > 2
      AND len(r.fields) = len(h.fields) AND list_unique(h.fields) = len(h.fields)
),
long_lines AS (
    SELECT file_name, fields[name_at] AS measure_name,
           fields[list_position(names, 'Country')] AS by_country, fields[list_position(names, 'Date')] AS by_date,
           list_filter(fields, lambda f, i: i NOT IN (name_at, value_at)) AS dimension_values,
           nullif(trim(regexp_replace(fields[value_at], '[,$%]', '', 'g'), ' '), '') AS bare,
           CASE WHEN regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(try_cast(bare AS DOUBLE)) THEN try_cast(bare AS DOUBLE) END AS number
    FROM kept
    WHERE name_at IS NOT NULL AND value_at IS NOT NULL
)
SELECT file_name,
       dense_rank() OVER (PARTITION BY file_name ORDER BY by_country, by_date, dimension_values) - 1 AS row_no,
       dimension_values, (dense_rank() OVER (PARTITION BY file_name ORDER BY measure_name) - 1)::INT AS measure_no,
       measure_name, avg(number) AS mean_value
FROM long_lines
WHERE file_name NOT IN (SELECT file_name FROM long_lines WHERE bare IS NOT NULL AND number IS NULL)
  AND number IS NOT NULL AND measure_name <> '' AND NOT list_contains(dimension_values, '')
GROUP BY file_name, by_country, by_date, dimension_values, measure_name
