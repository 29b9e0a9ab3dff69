SELECT record_id, external_id, least(failures + 1, 4)::INT AS attempts, failures < 4 AS ok
FROM (SELECT record_id, external_id, count(*) FILTER (NOT ok) AS failures FROM row_calls GROUP BY ALL)
