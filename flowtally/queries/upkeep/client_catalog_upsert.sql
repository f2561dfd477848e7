SELECT cluster_id, client_type, topic, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS records,
       sum(coalesce(msg_count, 0))::BIGINT AS messages, last(client_id ORDER BY ts, record_id) AS last_client_id
FROM (SELECT DISTINCT * FROM monitoring_log) GROUP BY ALL
