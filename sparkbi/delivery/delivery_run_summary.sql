SELECT service, table_partition, count(*) AS call_count, count(DISTINCT unit) FILTER (ok) AS delivered_count,
       count(DISTINCT unit) - delivered_count AS failed_count,
       strftime(max(sent_at) - INTERVAL 3 HOUR, '%Y-%m-%d %H:%M:%S') AS finished_local
FROM (SELECT *, [CASE WHEN service = 'import' THEN split_no::VARCHAR ELSE user_key END] AS unit FROM calls)
GROUP BY service, table_partition
