SELECT 'raw' AS tier, record_id, ts, cluster_id, client_type, topic, 1::BIGINT AS records, msg_count
FROM monitoring_log WHERE ts >= TIMESTAMPTZ '2025-03-14 00:00:00+00'
UNION ALL
SELECT 'hourly', NULL, date_trunc('hour', ts), cluster_id, client_type, topic,
       count(*), sum(coalesce(msg_count, 0))::BIGINT
FROM monitoring_log WHERE ts < TIMESTAMPTZ '2025-03-14 00:00:00+00' GROUP BY ALL
