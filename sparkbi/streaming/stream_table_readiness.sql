SELECT project, dataset, table_name, poll_id, polled_at, status, ready,
       count(*) OVER (PARTITION BY project, dataset, table_name) AS poll_count
FROM polls
QUALIFY is_newest
