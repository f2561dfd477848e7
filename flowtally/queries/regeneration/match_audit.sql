WITH choices AS (
    SELECT DISTINCT * FROM selections WHERE client_role IN ('source', 'sink')
)
SELECT monitor, client_role, record_id, cluster_id || ':' || client_type || ':' || topic AS original_client,
       if(client_role = 'sink', msg_count, NULL) AS sink_count
FROM monitoring_log JOIN choices USING (cluster_id, client_type, topic)
