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
), choices AS (
    SELECT DISTINCT * FROM selections WHERE client_role IN ('source', 'sink')
), rules AS (
    SELECT * FROM topic_mappings
    WHERE from_topic <> '' AND to_topic <> ''
    QUALIFY rule_id = max(rule_id) OVER (PARTITION BY monitor, from_topic)
), routes AS (
    SELECT c.*, coalesce(r.to_topic, c.topic) AS mapped_topic,
           if(client_role = 'source', 'PRODUCER', 'CONSUMER') AS copy_type
    FROM choices c LEFT JOIN rules r ON r.monitor = c.monitor AND r.from_topic = c.topic
)
SELECT monitor, copy_type AS client_type, mapped_topic AS topic,
       count(*) AS copies, sum(coalesce(msg_count, 0))::BIGINT AS messages
FROM records JOIN routes USING (cluster_id, client_type, topic) GROUP BY ALL
