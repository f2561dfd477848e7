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
    SELECT *,
           if(client_role = 'source', coalesce(msg_count, 0), 0) AS sent,
           if(client_role = 'sink', coalesce(msg_count, 0), 0) AS received
    FROM monitoring_log JOIN routes USING (cluster_id, client_type, topic)
), days AS (
    SELECT monitor, mapped_topic AS topic, ts::DATE AS day,
           sum(sent)::BIGINT AS expected, sum(received)::BIGINT AS actual
    FROM matches GROUP BY ALL
), sides AS (
    SELECT 'day' AS grain, * FROM days
    UNION ALL
    SELECT 'topic', monitor, topic, NULL, sum(expected)::BIGINT, sum(actual)::BIGINT FROM days GROUP BY ALL
    UNION ALL
    SELECT 'monitor', monitor, NULL, NULL, sum(expected)::BIGINT, sum(actual)::BIGINT FROM days GROUP BY ALL
    UNION ALL
    SELECT 'all', NULL, NULL, NULL, sum(expected)::BIGINT, sum(actual)::BIGINT FROM days HAVING count(*) > 0
)
SELECT *, expected - actual AS missing,
       CASE sign(missing) WHEN 0 THEN 'complete' WHEN 1 THEN 'under' ELSE 'over' END AS status
FROM sides
