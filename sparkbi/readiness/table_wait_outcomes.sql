SELECT project, dataset, table_name, poll_day, first_poll_at, ready_at,
       count(*) FILTER (ready_at IS NULL OR polled_at < ready_at) AS failed_polls,
       CASE WHEN ready_at IS NULL THEN 'never'
            WHEN ready_at <= first_poll_at + INTERVAL 10800 SECOND THEN 'in_time' ELSE 'late' END AS outcome
FROM (
    SELECT *, polled_at::DATE AS poll_day, min(polled_at) OVER same_day AS first_poll_at,
           min(CASE WHEN ready THEN polled_at END) OVER same_day AS ready_at
    FROM polls
    WINDOW same_day AS (PARTITION BY project, dataset, table_name, polled_at::DATE)
)
GROUP BY project, dataset, table_name, poll_day, first_poll_at, ready_at
