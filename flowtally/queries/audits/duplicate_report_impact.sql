WITH choices AS (
    SELECT DISTINCT * FROM selections WHERE client_role IN ('source', 'sink')
), numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no,
           row_number() OVER (PARTITION BY ts, record_key, cluster_id, cluster_name, client_type, topic,
                                           client_id, group_id, session_id, msg_count) AS copy_no
    FROM monitoring_log
), matches AS (
    SELECT *,
           if(client_role = 'source', coalesce(msg_count, 0), 0) AS sent,
           if(client_role = 'sink', coalesce(msg_count, 0), 0) AS received
    FROM numbered JOIN choices USING (cluster_id, client_type, topic)
), days AS (
    SELECT monitor, ts::DATE AS day, count(DISTINCT row_no) FILTER (copy_no > 1) AS surplus_rows,
           sum(sent - received)::BIGINT AS raw_missing,
           (sum(sent - received) FILTER (copy_no = 1))::BIGINT AS clean_missing
    FROM matches GROUP BY ALL
)
SELECT *, sign(raw_missing) <> sign(clean_missing) AS verdict_changed FROM days WHERE surplus_rows > 0
