WITH choices AS (
    SELECT DISTINCT * FROM selections WHERE client_role IN ('source', 'sink')
), volumes AS (
    SELECT cluster_id, client_type, topic, sum(coalesce(msg_count, 0))::BIGINT AS messages
    FROM monitoring_log GROUP BY ALL
)
SELECT cluster_id, client_type, topic,
       count(DISTINCT monitor) FILTER (client_role = 'source') AS source_monitors,
       count(DISTINCT monitor) FILTER (client_role = 'sink') AS sink_monitors,
       coalesce(max(v.messages), 0) AS messages,
       CASE WHEN count(monitor) = 0 THEN 'unwatched' WHEN count(v.messages) = 0 THEN 'stale' ELSE 'watched' END
           AS coverage
FROM volumes v FULL JOIN choices USING (cluster_id, client_type, topic) GROUP BY ALL
