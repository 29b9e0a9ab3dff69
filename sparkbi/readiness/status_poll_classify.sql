SELECT poll_id, status, error,
       CASE WHEN ready THEN 'ready' WHEN status IS NOT NULL THEN 'not_ready'
            WHEN error IS NOT NULL THEN 'error' ELSE 'unknown' END AS verdict
FROM polls
