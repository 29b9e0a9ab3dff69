WITH suffixes AS (
    SELECT file_path, string_agg(' - ' || allowed, '' ORDER BY place) AS suffix
    FROM job_filters
    WHERE filter_name = 'csvFilter'
    GROUP BY file_path
),
active_filters AS (
    SELECT file_path, tile_id,
           list({'field': field, 'choices': [trim(p, ' ') FOR p IN string_split(effective_value, ',')]}) AS active
    FROM tile_filters
    WHERE effective_value <> ''
    GROUP BY file_path, tile_id
),
queries AS (
    SELECT file_path, tile_id, dimension, concat(title, suffix, '.csv') AS file_name, coalesce(active, []) AS conditions
    FROM job_tiles LEFT JOIN suffixes USING (file_path) LEFT JOIN active_filters USING (file_path, tile_id)
    WHERE wants_csv
)
SELECT file_path, tile_id, texts[dimension] AS dimension_value, file_name, sum(line_count)::BIGINT AS line_count,
       sum(amount) AS amount
FROM queries
JOIN line_groups ON len([c FOR c IN conditions IF list_contains(c.choices, texts[c.field]) IS NOT TRUE]) = 0
GROUP BY ALL
