WITH clients AS (
    SELECT cluster_id, client_type, topic, count(*) AS records, sum(coalesce(msg_count, 0))::BIGINT AS messages
    FROM monitoring_log GROUP BY ALL
), stale AS (
    SELECT DISTINCT * FROM selections ANTI JOIN clients USING (cluster_id, client_type, topic)
    WHERE client_role IN ('source', 'sink')
), spellings AS (
    SELECT *, [lower(trim(piece, E' \t\n\r' || chr(160))) FOR piece IN [cluster_id, client_type, topic]] AS plain
    FROM (FROM clients UNION ALL BY NAME FROM stale)
)
SELECT s.monitor, s.client_role, s.cluster_id, s.client_type, s.topic,
       c.cluster_id AS meant_cluster, c.client_type AS meant_type, c.topic AS meant_topic, c.messages,
       count(*) OVER choice AS lookalikes
FROM spellings s JOIN spellings c ON c.plain = s.plain AND s.records IS NULL AND c.records IS NOT NULL
WINDOW choice AS (PARTITION BY s.monitor, s.client_role, s.cluster_id, s.client_type, s.topic)
QUALIFY row_number() OVER (choice ORDER BY c.records DESC, c.cluster_id, c.client_type, c.topic) = 1
