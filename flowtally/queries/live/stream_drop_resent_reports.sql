SELECT * FROM monitoring_log
QUALIFY row_number() OVER (
    PARTITION BY ts, record_key, cluster_id, cluster_name, client_type, topic,
                 client_id, group_id, session_id, msg_count
    ORDER BY record_id
) = 1
