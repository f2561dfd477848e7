SELECT topic, partition_no, log_offset, ts, msg_key, payload FROM monitoring_envelopes WHERE topic = '_monitoring'
