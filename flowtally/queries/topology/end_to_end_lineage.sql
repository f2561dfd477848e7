WITH RECURSIVE picks AS (
    SELECT DISTINCT monitor, client_role, [cluster_id, client_type, topic] AS client FROM selections
), links AS (
    SELECT DISTINCT a.client AS source, b.client AS sink FROM picks a JOIN picks b USING (monitor)
    WHERE a.client_role = 'source' AND b.client_role = 'sink' AND a.client <> b.client
), reached(origin, client, hops) USING KEY (origin, client) AS (
    SELECT source, sink, 1 FROM links a WHERE NOT EXISTS (SELECT 1 FROM links b WHERE b.sink = a.source)
    UNION ALL
    SELECT DISTINCT r.origin, sink, r.hops + 1
    FROM reached r JOIN links ON source = r.client
    ANTI JOIN recurring.reached known ON known.origin = r.origin AND known.client = sink
), volumes AS (
    SELECT [cluster_id, client_type, topic] AS client, sum(msg_count)::BIGINT AS total FROM monitoring_log GROUP BY ALL
)
SELECT origin[1] AS origin_cluster, origin[2] AS origin_type, origin[3] AS origin_topic,
       r.client[1] AS cluster_id, r.client[2] AS client_type, r.client[3] AS topic, hops,
       coalesce(a.total, 0) AS origin_messages, coalesce(b.total, 0) AS messages
FROM reached r LEFT JOIN volumes a ON a.client = r.origin LEFT JOIN volumes b ON b.client = r.client
