WITH routes(client_role, cluster_id, client_type, topic, mapped_topic) AS (
    VALUES ('source', 'alder', 'CONSUMER', 'sensor.readings', 'readings'),
           ('source', 'alder', 'PRODUCER', 'checkout.orders', 'checkout.orders'),
           ('sink', 'alder', 'PRODUCER', 'sensor.readings.a', 'sensor.readings'),
           ('sink', 'alder', 'PRODUCER', 'checkout.orders', 'checkout.orders')
)
SELECT record_id, ts, record_key, 'm' AS cluster_id, 'm' AS cluster_name,
       if(client_role = 'source', 'PRODUCER', 'CONSUMER') AS client_type, mapped_topic AS topic,
       if(client_role = 'source', l.client_id, 'm') AS client_id,
       if(client_role = 'source', l.group_id, 'm') AS group_id,
       concat_ws(':', 'm', client_role, record_id) AS session_id, msg_count, arrived_at
FROM monitoring_log l JOIN routes USING (cluster_id, client_type, topic)
