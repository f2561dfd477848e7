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
    SELECT partition_no, log_offset, ts, coalesce(doc ->> 'cluster_id', '') AS cluster_id,
           coalesce(doc ->> 'client_type', '') AS client_type, coalesce(doc ->> 'topic', '') AS topic,
           try_cast(doc ->> 'msg_count' AS BIGINT) AS msg_count
    FROM checked WHERE reason IS NULL
), choices AS (
    SELECT DISTINCT * FROM selections WHERE client_role IN ('source', 'sink')
)
SELECT monitor, client_role, partition_no, log_offset, ts,
       concat_ws(':', cluster_id, client_type, topic) AS original_client,
       CASE client_role WHEN 'sink' THEN msg_count END AS sink_count,
       concat_ws(':', monitor, client_role, partition_no, log_offset) AS copy_session
FROM records JOIN choices USING (cluster_id, client_type, topic)
