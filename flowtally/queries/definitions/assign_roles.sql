WITH choices AS (
    SELECT DISTINCT * FROM selections WHERE client_role IN ('source', 'sink')
)
SELECT monitor, cluster_id, client_type, topic,
       bool_or(client_role = 'source') AS is_source, bool_or(client_role = 'sink') AS is_sink
FROM choices SEMI JOIN monitoring_log USING (cluster_id, client_type, topic) GROUP BY ALL
