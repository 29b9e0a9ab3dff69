SELECT service, time_bucket(INTERVAL 10 MINUTE, sent_at) AS window_start, count(*) AS call_count,
       count(*) FILTER (NOT ok) AS failed_count, count(*) FILTER (body IS NULL) AS unanswered_count
FROM calls
GROUP BY ALL
