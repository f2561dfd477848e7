WITH gaps AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY cluster_id, client_type, topic ORDER BY ts)
                            + INTERVAL 30 MINUTE, true) AS starts_spell
    FROM monitoring_log
), spells AS (
    SELECT *, count(*) FILTER (starts_spell) OVER (PARTITION BY cluster_id, client_type, topic ORDER BY ts) AS spell
    FROM gaps
)
SELECT cluster_id, client_type, topic, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) AS records, sum(coalesce(msg_count, 0))::BIGINT AS messages
FROM spells GROUP BY cluster_id, client_type, topic, spell
