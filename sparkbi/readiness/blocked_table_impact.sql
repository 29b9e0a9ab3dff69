SELECT project, dataset, table_name, count(*) AS blocked_count,
       count(*) FILTER (blockers = 1) AS sole_blocker_count, max(last_ready_at) AS last_ready_at
FROM (SELECT *, count(*) OVER (PARTITION BY sheet_url, target_name) AS blockers FROM needs WHERE blocks)
LEFT JOIN (SELECT project, dataset, table_name, max(polled_at) AS last_ready_at FROM polls WHERE ready GROUP BY ALL)
  USING (project, dataset, table_name)
GROUP BY ALL
