WITH choices AS (
    SELECT DISTINCT * FROM selections WHERE client_role IN ('source', 'sink')
), matches AS (
    SELECT *,
           if(client_role = 'source', coalesce(msg_count, 0), 0) AS sent,
           if(client_role = 'sink', coalesce(msg_count, 0), 0) AS received
    FROM monitoring_log JOIN choices USING (cluster_id, client_type, topic)
), windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start FROM matches
)
SELECT monitor, window_start, sum(sent)::BIGINT AS expected, sum(received)::BIGINT AS actual,
       sum(received) / nullif(sum(sent), 0) AS delivery_rate
FROM windowed GROUP BY ALL
