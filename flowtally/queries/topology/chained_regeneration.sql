WITH RECURSIVE choices AS (
    SELECT DISTINCT * FROM selections WHERE client_role IN ('source', 'sink')
), rules AS (
    SELECT * FROM topic_mappings
    WHERE from_topic <> '' AND to_topic <> ''
    QUALIFY rule_id = max(rule_id) OVER (PARTITION BY monitor, from_topic)
), routes AS (
    SELECT c.*, coalesce(r.to_topic, c.topic) AS mapped_topic,
           if(client_role = 'source', 'PRODUCER', 'CONSUMER') AS copy_type
    FROM choices c LEFT JOIN rules r ON r.monitor = c.monitor AND r.from_topic = c.topic
), records AS (
    SELECT cluster_id, client_type, topic, []::VARCHAR[] AS trail,
           count(*) AS times, sum(coalesce(msg_count, 0)) AS total
    FROM monitoring_log GROUP BY cluster_id, client_type, topic
    UNION ALL
    SELECT monitor, copy_type, mapped_topic, list_append(trail, monitor), times, total
    FROM records JOIN routes USING (cluster_id, client_type, topic) WHERE NOT list_contains(trail, monitor)
)
SELECT cluster_id AS monitor, len(trail)::INT AS generation, client_type, topic,
       sum(times)::BIGINT AS copies, sum(total)::BIGINT AS messages
FROM records WHERE generation > 0 GROUP BY ALL
