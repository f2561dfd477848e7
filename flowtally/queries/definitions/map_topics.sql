WITH choices AS (
    SELECT DISTINCT * FROM selections WHERE client_role IN ('source', 'sink')
), rules AS (
    SELECT * FROM topic_mappings
    WHERE from_topic <> '' AND to_topic <> ''
    QUALIFY rule_id = max(rule_id) OVER (PARTITION BY monitor, from_topic)
), matched AS (
    SELECT monitor, topic, count(*) AS records
    FROM monitoring_log
    JOIN (SELECT DISTINCT * EXCLUDE (client_role) FROM choices) USING (cluster_id, client_type, topic)
    GROUP BY ALL
)
SELECT m.monitor, topic, coalesce(to_topic, topic) AS mapped_topic, rule_id, records
FROM matched m LEFT JOIN rules r ON r.monitor = m.monitor AND r.from_topic = m.topic
