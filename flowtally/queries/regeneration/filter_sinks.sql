SELECT * FROM monitoring_log
WHERE cluster_id = 'alder' AND client_type = 'PRODUCER' AND topic IN ('sensor.readings.a', 'checkout.orders')
