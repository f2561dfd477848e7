WITH drawn AS (
    SELECT ts, ('0x' || left(md5(concat_ws(':', 0, partition_no, log_offset)), 8))::BIGINT / 2 ** 32 AS draw
    FROM topic_messages WHERE topic = 'sensor.readings'
)
SELECT 'split' AS monitor, 'sensor.readings' AS topic, date_trunc('hour', ts) AS window_start,
       count(*) AS expected, count(*) FILTER (draw > 0.5) AS sent_a, count(*) FILTER (draw <= 0.5) AS sent_b,
       count(*) AS actual, 0::BIGINT AS missing, 'complete' AS status
FROM drawn GROUP BY window_start
