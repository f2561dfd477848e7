WITH steps AS (
    SELECT *, lag(session_id) OVER sender AS previous_session, lag(ts) OVER sender AS previous_ts
    FROM (SELECT DISTINCT * FROM monitoring_log WHERE client_id <> '' AND session_id <> '')
    WINDOW sender AS (PARTITION BY cluster_id, client_type, topic, client_id ORDER BY ts, record_id)
)
SELECT cluster_id, client_type, topic, client_id, ts::DATE AS day, count(*) AS restarts,
       max(epoch_us(ts) - epoch_us(previous_ts)) // 1000 AS longest_pause_ms
FROM steps WHERE session_id <> previous_session GROUP BY ALL
