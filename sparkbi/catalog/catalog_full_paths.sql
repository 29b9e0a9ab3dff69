WITH RECURSIVE walks AS (
    SELECT item_id, item_id AS top_id, parent_id AS next_id, item_name AS path, [item_id] AS visited
    FROM report_catalog
    UNION ALL
    SELECT w.item_id, p.item_id, p.parent_id, p.item_name || '/' || w.path, list_append(w.visited, p.item_id)
    FROM walks w JOIN report_catalog p ON p.item_id = w.next_id
    WHERE NOT list_contains(w.visited, p.item_id)
)
SELECT item_id, kind,
       CASE WHEN next_id IS NULL THEN 'rooted'
            WHEN list_contains(visited, next_id) THEN 'cycle' ELSE 'orphan' END AS state,
       CASE WHEN next_id IS NULL THEN top_id END AS root_id,
       CASE WHEN next_id IS NULL THEN (len(visited) - 1)::INT END AS depth,
       CASE WHEN next_id IS NULL THEN path END AS path
FROM walks JOIN report_catalog USING (item_id)
QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY item_id)
