WITH sources AS (
    SELECT * FROM monitoring_log
    WHERE cluster_id = 'alder'
      AND (client_type, topic) IN (('CONSUMER', 'sensor.readings'), ('PRODUCER', 'checkout.orders'))
)
SELECT * REPLACE ('m' AS cluster_id, 'm' AS cluster_name, 'PRODUCER' AS client_type,
                  if(topic = 'sensor.readings', 'readings', topic) AS topic, 'm:source:' || record_id AS session_id)
FROM sources
