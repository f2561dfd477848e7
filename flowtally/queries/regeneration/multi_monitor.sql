WITH choices AS (
    SELECT DISTINCT * FROM selections WHERE client_role IN ('source', 'sink')
), rules AS (
    SELECT * FROM topic_mappings
    WHERE from_topic <> '' AND to_topic <> ''
    QUALIFY rule_id = max(rule_id) OVER (PARTITION BY monitor, from_topic)
), routes AS (
    SELECT c.*, coalesce(r.to_topic, c.topic) AS mapped_topic
    FROM choices c LEFT JOIN rules r ON r.monitor = c.monitor AND r.from_topic = c.topic
)
SELECT record_id, ts, record_key, monitor AS cluster_id, monitor AS cluster_name,
       if(client_role = 'source', 'PRODUCER', 'CONSUMER') AS client_type, mapped_topic AS topic,
       if(client_role = 'source', l.client_id, monitor) AS client_id,
       if(client_role = 'source', l.group_id, monitor) AS group_id,
       concat_ws(':', monitor, client_role, record_id) AS session_id, msg_count, arrived_at
FROM monitoring_log l JOIN routes USING (cluster_id, client_type, topic)
