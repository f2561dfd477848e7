WITH routes(client_role, cluster_id, client_type, topic, mapped_topic) AS (
    VALUES ('source', 'alder', 'CONSUMER', 'sensor.readings', 'readings'),
           ('source', 'alder', 'PRODUCER', 'checkout.orders', 'checkout.orders'),
           ('sink', 'alder', 'PRODUCER', 'sensor.readings.a', 'sensor.readings'),
           ('sink', 'alder', 'PRODUCER', 'checkout.orders', 'checkout.orders')
)
SELECT record_id, client_role, l.session_id AS original_session,
       concat_ws(':', 'm', client_role, record_id) AS session_id
FROM monitoring_log l JOIN routes USING (cluster_id, client_type, topic)
