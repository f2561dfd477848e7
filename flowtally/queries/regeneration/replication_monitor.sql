WITH choices(client_role, cluster_id, client_type, topic) AS (
    VALUES ('source', 'alder', 'PRODUCER', 'checkout.orders'),
           ('sink', 'birch', 'PRODUCER', 'checkout.orders.replica')
), matches AS (
    SELECT *,
           if(client_role = 'source', coalesce(msg_count, 0), 0) AS sent,
           if(client_role = 'sink', coalesce(msg_count, 0), 0) AS received
    FROM monitoring_log JOIN choices USING (cluster_id, client_type, topic)
), sides AS (
    SELECT 'replication' AS monitor, 'checkout.orders' AS topic, date_trunc('day', ts) AS window_start,
           sum(sent)::BIGINT AS expected, sum(received)::BIGINT AS actual
    FROM matches GROUP BY window_start
)
SELECT *, expected - actual AS missing,
       CASE sign(missing) WHEN 0 THEN 'complete' WHEN 1 THEN 'under' ELSE 'over' END AS status
FROM sides
