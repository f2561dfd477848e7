SELECT time_bucket(INTERVAL 15 SECOND, ts) AS window_start, cluster_id, client_type, topic, client_id, group_id,
       count(*) AS msg_count
FROM client_traffic
WHERE seen_at < window_start + INTERVAL 15 SECOND + INTERVAL 10 MINUTE
GROUP BY ALL
