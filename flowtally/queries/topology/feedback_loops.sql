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
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY monitor, client_role, cluster_id, client_type, topic) AS id FROM routes
), feeds AS (
    SELECT a.id AS feeder, b.id AS fed FROM numbered a
    JOIN numbered b ON b.cluster_id = a.monitor AND b.client_type = a.copy_type AND b.topic = a.mapped_topic
), reached(id, current_id, steps) USING KEY (id, current_id) AS (
    SELECT feeder, fed, 1 FROM feeds
    UNION ALL
    SELECT DISTINCT r.id, fed, r.steps + 1
    FROM reached r JOIN feeds ON feeder = r.current_id
    ANTI JOIN recurring.reached known ON known.id = r.id AND known.current_id = fed
)
SELECT monitor, client_role, cluster_id, client_type, topic, steps AS loop_length
FROM numbered JOIN reached USING (id) WHERE current_id = id
