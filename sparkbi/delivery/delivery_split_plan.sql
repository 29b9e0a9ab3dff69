SELECT service, table_partition, count(*) AS splits_used, sum(split_ms)::BIGINT AS total_ms,
       max(split_ms)::BIGINT AS slowest_split_ms, slowest_split_ms <= 3600000 AS fits,
       greatest((total_ms + 3599999) // 3600000, 1) AS splits_needed
FROM (
    SELECT service, table_partition, split_no, sum(coalesce(latency_ms, slowest_answer, 0)) AS split_ms
    FROM (SELECT *, max(latency_ms) OVER (PARTITION BY service, table_partition) AS slowest_answer FROM calls)
    GROUP BY ALL
)
GROUP BY service, table_partition
