WITH choices AS (
    SELECT DISTINCT * FROM selections WHERE client_role IN ('source', 'sink')
), rules AS (
    SELECT * FROM topic_mappings
    WHERE from_topic <> '' AND to_topic <> ''
    QUALIFY rule_id = max(rule_id) OVER (PARTITION BY monitor, from_topic)
), routes AS (
    SELECT c.*, coalesce(r.to_topic, c.topic) AS mapped_topic
    FROM choices c LEFT JOIN rules r ON r.monitor = c.monitor AND r.from_topic = c.topic
), matches AS (
    SELECT monitor, mapped_topic, client_role, msg_count, topic AS original
    FROM monitoring_log JOIN routes USING (cluster_id, client_type, topic)
)
SELECT monitor, mapped_topic AS topic, min(client_role) AS only_role,
       sum(coalesce(msg_count, 0))::BIGINT AS messages,
       string_agg(DISTINCT original, ',' ORDER BY original) AS original_topics
FROM matches GROUP BY ALL HAVING count(DISTINCT client_role) = 1
