WITH choices AS (
    SELECT DISTINCT * FROM selections WHERE client_role IN ('source', 'sink')
), matches AS (
    SELECT *,
           if(client_role = 'source', coalesce(msg_count, 0), 0) AS sent,
           if(client_role = 'sink', coalesce(msg_count, 0), 0) AS received
    FROM monitoring_log JOIN choices USING (cluster_id, client_type, topic)
), hours AS (
    SELECT monitor, date_trunc('hour', ts) AS window_start,
           sum(sent)::BIGINT AS expected, sum(received)::BIGINT AS actual
    FROM matches WHERE arrived_at < window_start + INTERVAL 70 MINUTE GROUP BY ALL
)
SELECT *, expected - actual AS missing, if(actual = 0, 'outage', 'loss') AS severity
FROM hours WHERE 100 * missing > expected
