SELECT kind, item_name, max(item_id) AS item_id, count(*) AS match_count, arg_max(page, item_id)::INT AS page_no,
       max(item_id) FILTER (page = 1) AS first_page_id
FROM (
    SELECT *, (row_number() OVER (PARTITION BY kind ORDER BY item_id) - 1) // page_size + 1 AS page
    FROM report_catalog
    JOIN (VALUES ('datasource', 500), ('project', 100), ('workbook', 300)) sizes(kind, page_size) USING (kind)
)
GROUP BY kind, item_name
