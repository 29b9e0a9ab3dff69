SELECT table_partition, external_id,
       CASE WHEN splits IS NULL THEN 'missed' WHEN is_due IS NULL THEN 'unexpected' WHEN splits > 1 THEN 'doubled' END
           AS problem,
       coalesce(splits, 0) AS split_count
FROM (SELECT DISTINCT table_partition, external_id, true AS is_due FROM user_attributes WHERE external_id <> '')
FULL JOIN (SELECT table_partition, user_key AS external_id, count(DISTINCT split_no) AS splits
           FROM delivery_log WHERE service = 'track' AND user_key <> '' GROUP BY ALL)
  USING (table_partition, external_id)
WHERE problem IS NOT NULL
