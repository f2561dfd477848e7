SELECT * FROM monitoring_log
WHERE cluster_id = 'alder'
  AND (client_type, topic) IN (('CONSUMER', 'sensor.readings'), ('PRODUCER', 'checkout.orders'))
