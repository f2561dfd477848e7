WITH instances AS (
    SELECT cluster_id, client_type, topic, client_id, group_id, min(ts) AS first_ts, max(ts) AS last_ts,
           count(DISTINCT session_id) AS sessions, sum(coalesce(msg_count, 0))::BIGINT AS messages
    FROM monitoring_log GROUP BY ALL
)
SELECT *, messages / nullif(sum(messages) OVER (PARTITION BY cluster_id, client_type, topic), 0) AS client_share
FROM instances
