SELECT time_bucket(INTERVAL 15 SECOND, ts) AS window_start, cluster_id, client_type, topic, client_id, group_id,
       count(*) AS msg_count
FROM client_traffic GROUP BY ALL
