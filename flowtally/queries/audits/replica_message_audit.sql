WITH sides AS (
    SELECT DISTINCT *, 1 AS is_origin FROM topic_messages
    WHERE topic || '.replica' IN (SELECT topic FROM replica_messages)
    UNION ALL
    SELECT DISTINCT * REPLACE (regexp_replace(r.topic, '\.replica$', '') AS topic), 0 FROM replica_messages r
    WHERE ends_with(r.topic, '.replica')
), messages AS (
    SELECT topic, partition_no, ts, msg_key, payload, sum(is_origin) AS a, sum(1 - is_origin) AS b
    FROM sides GROUP BY ALL
)
SELECT topic, date_trunc('hour', ts) AS window_start, sum(a)::BIGINT AS sent, sum(b)::BIGINT AS replicated,
       sum(greatest(a - b, 0))::BIGINT AS lost, sum(if(a > 0, greatest(b - a, 0), 0))::BIGINT AS doubled,
       sum(if(a = 0, b, 0))::BIGINT AS unknown
FROM messages GROUP BY ALL
