WITH choices AS (
    SELECT DISTINCT * FROM selections WHERE client_role IN ('source', 'sink')
), matches AS (
    SELECT *,
           if(client_role = 'source', coalesce(msg_count, 0), 0) AS sent,
           if(client_role = 'sink', coalesce(msg_count, 0), 0) AS received
    FROM monitoring_log JOIN choices USING (cluster_id, client_type, topic)
), timed AS (
    SELECT *, date_trunc('hour', ts) AS window_start, arrived_at >= window_start + INTERVAL 70 MINUTE AS is_late
    FROM matches
), hours AS (
    SELECT monitor, window_start, count(*) FILTER (is_late) AS late_matches,
           sum(if(is_late, 0, sent - received))::BIGINT AS first_missing,
           sum(sent - received)::BIGINT AS final_missing
    FROM timed GROUP BY ALL
)
SELECT *,
       CASE sign(first_missing) WHEN 0 THEN 'complete' WHEN 1 THEN 'under' ELSE 'over' END AS first_status,
       CASE sign(final_missing) WHEN 0 THEN 'complete' WHEN 1 THEN 'under' ELSE 'over' END AS final_status
FROM hours WHERE late_matches > 0
