SELECT DISTINCT cluster_id, client_type, topic,
       concat_ws(':', nullif(cluster_id, ''), nullif(client_type, ''), topic) AS client_key
FROM monitoring_log
