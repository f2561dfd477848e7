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
), calendar AS (
    SELECT monitor, unnest(generate_series(min(window_start), max(window_start), INTERVAL 1 HOUR)) AS window_start
    FROM hours GROUP BY monitor
), filled AS (
    SELECT monitor, window_start, coalesce(expected, 0) AS expected, coalesce(actual, 0) AS actual
    FROM calendar LEFT JOIN hours USING (monitor, window_start)
)
SELECT *, (sum(expected - actual) OVER (PARTITION BY monitor ORDER BY window_start))::BIGINT AS backlog,
       sum(actual) OVER last_day / nullif(sum(expected) OVER last_day, 0) AS rate_24h
FROM filled WINDOW last_day AS (PARTITION BY monitor ORDER BY window_start ROWS 23 PRECEDING)
