WITH choices AS (
    SELECT DISTINCT * FROM selections WHERE client_role IN ('source', 'sink')
), activity AS (
    SELECT * FROM choices
    LEFT JOIN (SELECT * FROM monitoring_log WHERE msg_count > 0) USING (cluster_id, client_type, topic)
), sinks AS (
    SELECT monitor, cluster_id, client_type, topic, max(ts) AS last_sink_ts
    FROM activity WHERE client_role = 'sink' GROUP BY ALL
), inflow AS (
    SELECT monitor, ts, msg_count FROM activity WHERE client_role = 'source' AND ts IS NOT NULL
)
SELECT monitor, cluster_id, client_type, topic, max(ts) AS last_source_ts, last_sink_ts,
       (sum(msg_count) FILTER (last_sink_ts IS NULL OR ts > last_sink_ts))::BIGINT AS messages_since
FROM sinks JOIN inflow USING (monitor)
GROUP BY monitor, cluster_id, client_type, topic, last_sink_ts
HAVING last_sink_ts IS NULL OR last_sink_ts < max(ts) - INTERVAL 1 HOUR
