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
)
SELECT xor(partition_no * (1::BIGINT << 44), log_offset) AS record_id, ts,
       coalesce(try(decode(msg_key)), '0x' || hex(msg_key)) AS record_key,
       coalesce(doc ->> 'cluster_id', '') AS cluster_id, doc ->> 'cluster_name' AS cluster_name,
       coalesce(doc ->> 'client_type', '') AS client_type, coalesce(doc ->> 'topic', '') AS topic,
       doc ->> 'client_id' AS client_id, doc ->> 'group_id' AS group_id, doc ->> 'session_id' AS session_id,
       try_cast(doc ->> 'msg_count' AS BIGINT) AS msg_count
FROM checked WHERE reason IS NULL
