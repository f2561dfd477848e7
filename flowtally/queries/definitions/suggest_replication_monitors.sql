WITH volumes AS (
    SELECT cluster_id, client_type, topic, sum(coalesce(msg_count, 0))::BIGINT AS messages
    FROM monitoring_log GROUP BY ALL
), producers AS (
    SELECT * FROM volumes WHERE client_type = 'PRODUCER' AND cluster_id <> '' AND topic <> ''
)
SELECT a.cluster_id AS source_cluster, a.topic AS source_topic, b.cluster_id AS sink_cluster, b.topic AS sink_topic,
       b.topic || '=' || a.topic AS mapping, a.messages AS expected, b.messages AS actual,
       EXISTS (
           SELECT 1 FROM selections s JOIN selections k USING (monitor)
           WHERE s.client_role = 'source' AND s.client_type = 'PRODUCER'
             AND k.client_role = 'sink' AND k.client_type = 'PRODUCER'
             AND s.cluster_id = a.cluster_id AND s.topic = a.topic
             AND k.cluster_id = b.cluster_id AND k.topic = b.topic
       ) AS is_monitored
FROM producers a JOIN producers b ON b.topic = a.topic || '.replica' AND a.cluster_id <> b.cluster_id
