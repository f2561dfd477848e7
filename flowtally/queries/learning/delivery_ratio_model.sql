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
), models AS (
    SELECT monitor, sum(expected::HUGEINT * actual) / sum(expected::HUGEINT * expected) AS ratio
    FROM hours WHERE window_start::DATE < DATE '2025-03-14' AND expected <> 0 GROUP BY ALL
), days AS (
    SELECT monitor, ts::DATE AS day, sum(sent)::BIGINT AS expected, sum(received)::BIGINT AS actual
    FROM matches WHERE day >= DATE '2025-03-14' GROUP BY ALL
)
SELECT monitor, day, ratio, expected, actual, ratio * expected AS predicted,
       actual / nullif(predicted, 0) AS attainment
FROM days JOIN models USING (monitor)
