WITH labelled AS (
    SELECT cluster_id, client_type,
           [label FOR label IN if(client_type = 'CONSUMER', [cluster_name, client_id, group_id], [cluster_name])
            IF label IS NOT NULL] AS labels
    FROM monitoring_log WHERE cluster_id <> ''
), retired AS (
    SELECT cluster_id FROM labelled
    GROUP BY ALL
    HAVING bool_and(client_type IN ('PRODUCER', 'CONSUMER') AND list_has_all([cluster_id], labels))
       AND max(len(labels)) = 3
    EXCEPT SELECT monitor FROM selections
    EXCEPT SELECT monitor FROM monitor_specs
)
SELECT if(cluster_id IN (FROM retired), 'archive', 'log') AS store, cluster_id, client_type, topic,
       count(*) AS records, sum(coalesce(msg_count, 0))::BIGINT AS messages
FROM monitoring_log GROUP BY cluster_id, client_type, topic
