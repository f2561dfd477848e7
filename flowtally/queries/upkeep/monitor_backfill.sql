WITH choices(monitor, client_role, cluster_id, client_type, topic) AS (
    VALUES ('replication', 'source', 'alder', 'PRODUCER', 'checkout.orders'),
           ('replication', 'sink', 'birch', 'PRODUCER', 'checkout.orders.replica'),
           ('split', 'source', 'alder', 'CONSUMER', 'sensor.readings'),
           ('split', 'sink', 'alder', 'PRODUCER', 'sensor.readings.a'),
           ('split', 'sink', 'alder', 'PRODUCER', 'sensor.readings.b')
), matches AS (
    SELECT *,
           if(client_role = 'source', coalesce(msg_count, 0), 0) AS sent,
           if(client_role = 'sink', coalesce(msg_count, 0), 0) AS received
    FROM monitoring_log JOIN choices USING (cluster_id, client_type, topic)
)
SELECT monitor, ts::DATE AS day, count(*) AS copies, sum(sent)::BIGINT AS expected, sum(received)::BIGINT AS actual
FROM matches WHERE topic <> 'sensor.readings.b' OR day >= DATE '2025-03-08' GROUP BY ALL
