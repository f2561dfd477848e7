WITH choices AS (
    SELECT DISTINCT * FROM selections WHERE client_role IN ('source', 'sink')
), kept AS (
    SELECT * FROM choices SEMI JOIN monitoring_log USING (cluster_id, client_type, topic)
), sizes AS (
    SELECT monitor, count(*) FILTER (client_role = 'source') AS source_clients,
           count(*) FILTER (client_role = 'sink') AS sink_clients
    FROM (SELECT DISTINCT monitor FROM selections) LEFT JOIN kept USING (monitor) GROUP BY ALL
), verdicts AS (
    SELECT monitor,
           CASE WHEN source_clients = 0 THEN 'no_source'
                WHEN sink_clients = 0 THEN 'no_sink'
                WHEN monitor IN (SELECT monitor FROM topic_mappings WHERE from_topic <> '' AND to_topic = '')
                    THEN 'bad_mapping'
                WHEN monitor IN (SELECT cluster_id FROM kept) THEN 'name_clash'
                ELSE 'launched' END AS verdict,
           source_clients, sink_clients
    FROM sizes
), matches AS (
    SELECT *,
           if(client_role = 'source', coalesce(msg_count, 0), 0) AS sent,
           if(client_role = 'sink', coalesce(msg_count, 0), 0) AS received
    FROM monitoring_log JOIN kept USING (cluster_id, client_type, topic)
)
SELECT v.*, count(record_id) AS copies,
       coalesce(sum(sent), 0)::BIGINT AS expected, coalesce(sum(received), 0)::BIGINT AS actual
FROM verdicts v LEFT JOIN matches m ON m.monitor = v.monitor AND verdict = 'launched' GROUP BY ALL
