WITH choices AS (
    SELECT DISTINCT * FROM selections WHERE client_role IN ('source', 'sink')
), matches AS (
    SELECT *,
           if(client_role = 'source', coalesce(msg_count, 0), 0) AS sent,
           if(client_role = 'sink', coalesce(msg_count, 0), 0) AS received
    FROM monitoring_log JOIN choices USING (cluster_id, client_type, topic)
), levels AS (
    SELECT DISTINCT monitor, ts, (sum(sent - received) OVER (PARTITION BY monitor ORDER BY ts))::BIGINT AS backlog
    FROM matches
), peaks AS (
    SELECT monitor, max(backlog) AS peak_backlog, first(ts ORDER BY backlog DESC, ts) AS peak_ts
    FROM levels GROUP BY ALL
)
SELECT monitor, peak_backlog, peak_ts, min(ts) FILTER (ts >= peak_ts AND backlog <= 0) AS caught_up_ts,
       arg_max(backlog, ts) AS final_backlog
FROM peaks JOIN levels USING (monitor) GROUP BY ALL
