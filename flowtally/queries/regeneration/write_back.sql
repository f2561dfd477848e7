WITH grown AS (
    SELECT cluster_id, client_type, topic, msg_count FROM monitoring_log
    UNION ALL
    SELECT 'split', if(client_type = 'CONSUMER', 'PRODUCER', 'CONSUMER'), 'sensor.readings', msg_count
    FROM monitoring_log
    WHERE cluster_id = 'alder' AND (client_type, topic) IN (
        ('CONSUMER', 'sensor.readings'), ('PRODUCER', 'sensor.readings.a'), ('PRODUCER', 'sensor.readings.b'))
)
SELECT cluster_id, client_type, topic, count(*) AS records, sum(coalesce(msg_count, 0))::BIGINT AS messages
FROM grown GROUP BY ALL
