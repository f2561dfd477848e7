WITH sides AS (
    SELECT cluster_id, topic, date_trunc('hour', ts) AS window_start,
           coalesce(sum(msg_count) FILTER (client_type = 'PRODUCER'), 0)::BIGINT AS expected,
           coalesce(sum(msg_count) FILTER (client_type = 'CONSUMER'), 0)::BIGINT AS actual
    FROM monitoring_log WHERE client_type IN ('PRODUCER', 'CONSUMER') GROUP BY ALL
)
SELECT *, expected - actual AS missing,
       CASE sign(missing) WHEN 0 THEN 'complete' WHEN 1 THEN 'under' ELSE 'over' END AS status
FROM sides
