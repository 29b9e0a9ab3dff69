WITH states AS (
    SELECT *, dense_rank() OVER (ORDER BY table_partition) AS snapshot_no
    FROM user_attributes
    WHERE external_id <> ''
    QUALIFY record_id = max(record_id) OVER (PARTITION BY table_partition, external_id)
),
compared AS (
    SELECT coalesce(n.snapshot_no, b.snapshot_no + 1) AS snapshot_no,
           coalesce(n.external_id, b.external_id) AS external_id, n.record_id,
           CASE WHEN b.record_id IS NULL THEN 'added' WHEN n.record_id IS NULL THEN 'removed' ELSE 'changed' END
               AS change_kind,
           list_where(['email', 'store_name', 'country', 'order_count', 'opted_in', 'last_order_at'],
                      [n.email IS DISTINCT FROM b.email, n.store_name IS DISTINCT FROM b.store_name,
                       n.country IS DISTINCT FROM b.country, n.order_count IS DISTINCT FROM b.order_count,
                       n.opted_in IS DISTINCT FROM b.opted_in, n.last_order_at IS DISTINCT FROM b.last_order_at])
               AS differing
    FROM states n FULL JOIN states b ON n.external_id = b.external_id AND n.snapshot_no = b.snapshot_no + 1
)
SELECT table_partition, external_id, change_kind,
       CASE WHEN change_kind = 'changed' THEN differing ELSE [] END AS changed_columns, record_id
FROM compared JOIN (SELECT DISTINCT snapshot_no, table_partition FROM states) USING (snapshot_no)
WHERE change_kind <> 'changed' OR len(differing) > 0
