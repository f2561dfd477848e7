WITH sinks AS (
    SELECT * FROM monitoring_log
    WHERE cluster_id = 'alder' AND client_type = 'PRODUCER' AND topic IN ('sensor.readings.a', 'checkout.orders')
)
SELECT * REPLACE ('m' AS cluster_id, 'm' AS cluster_name, 'CONSUMER' AS client_type,
                  if(topic = 'sensor.readings.a', 'sensor.readings', topic) AS topic,
                  'm' AS client_id, 'm' AS group_id, 'm:sink:' || record_id AS session_id)
FROM sinks
