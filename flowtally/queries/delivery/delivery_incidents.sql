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
    FROM matches GROUP BY ALL
), runs AS (
    SELECT *, max(window_start) OVER (PARTITION BY monitor) AS last_hour,
           row_number() OVER (PARTITION BY monitor ORDER BY window_start)
           - row_number() OVER (PARTITION BY monitor, expected > actual ORDER BY window_start) AS run
    FROM hours
)
SELECT monitor, min(window_start) AS started_at, max(window_start) + INTERVAL 1 HOUR AS ended_at,
       count(*) AS under_hours, sum(expected - actual)::BIGINT AS missing,
       bool_or(window_start = last_hour) AS is_open
FROM runs WHERE expected > actual GROUP BY monitor, run
