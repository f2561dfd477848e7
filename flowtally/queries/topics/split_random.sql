SELECT partition_no, log_offset, ts,
       if(('0x' || left(md5(concat_ws(':', 0, partition_no, log_offset)), 8))::BIGINT / 2 ** 32 > 0.5,
          'sensor.readings.a', 'sensor.readings.b') AS route
FROM topic_messages WHERE topic = 'sensor.readings'
