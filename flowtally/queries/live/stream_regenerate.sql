WITH texts AS MATERIALIZED (
    SELECT *, decode(payload, 'replace') AS text, try_cast(text AS JSON) AS doc
    FROM monitoring_envelopes WHERE topic = '_monitoring'
), checked AS (
    SELECT *,
           CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
                WHEN encode(text) <> payload THEN 'not_utf8'
                WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
                WHEN json_type(doc, '$.msg_count') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
                  OR try_cast(doc ->> 'msg_count' AS HUGEINT) > 9223372036854775807
                  OR NOT list_has_all(['NULL', 'VARCHAR'], json_type(doc, [
                         '$.cluster_id', '$.cluster_name', '$.client_type', '$.topic',
                         '$.client_id', '$.group_id', '$.session_id'])) THEN 'bad_field'
           END AS reason
    FROM texts
), records AS (
    SELECT partition_no, log_offset, ts, msg_key,
           coalesce(doc ->> 'cluster_id', '') AS cluster_id, doc ->> 'cluster_name' AS cluster_name,
           coalesce(doc ->> 'client_type', '') AS client_type, coalesce(doc ->> 'topic', '') AS topic,
           doc ->> 'client_id' AS client_id, doc ->> 'group_id' AS group_id, doc ->> 'session_id' AS session_id,
           try_cast(doc ->> 'msg_count' AS BIGINT) AS msg_count, doc ->> 'note' AS note
    FROM checked WHERE reason IS NULL
), routes(client_role, cluster_id, client_type, topic, mapped_topic) AS (
    VALUES ('source', 'alder', 'PRODUCER', 'checkout.orders', 'checkout.orders'),
           ('source', 'alder', 'CONSUMER', 'sensor.readings', 'readings'),
           ('sink', 'birch', 'PRODUCER', 'checkout.orders.replica', 'checkout.orders'),
           ('sink', 'alder', 'CONSUMER', 'sensor.readings', 'readings')
)
SELECT msg_key, ts, 'watch' AS cluster_id, 'watch' AS cluster_name,
       if(client_role = 'source', 'PRODUCER', 'CONSUMER') AS client_type, mapped_topic AS topic,
       if(client_role = 'source', l.client_id, 'watch') AS client_id,
       if(client_role = 'source', l.group_id, 'watch') AS group_id,
       concat_ws(':', 'watch', client_role, partition_no, log_offset) AS session_id, msg_count, note
FROM records l JOIN routes USING (cluster_id, client_type, topic)
