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
), cards AS (
    SELECT monitor,
           count(*) FILTER (expected = actual) AS complete_hours,
           count(*) FILTER (expected > actual) AS under_hours,
           count(*) FILTER (expected < actual) AS over_hours,
           sum(greatest(expected - actual, 0))::BIGINT AS shortfall,
           sum(actual) / nullif(sum(expected), 0) AS delivery_rate
    FROM (SELECT DISTINCT monitor FROM selections) LEFT JOIN hours USING (monitor) GROUP BY ALL
)
SELECT *, rank() OVER (ORDER BY shortfall DESC) AS worst_rank FROM cards
