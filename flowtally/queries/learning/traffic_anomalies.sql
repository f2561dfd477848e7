WITH sizes AS (
    SELECT DISTINCT *, ln(msg_count) AS size, isodow(ts) >= 6 AS is_weekend,
           ts::DATE < DATE '2025-03-14' AS is_training
    FROM monitoring_log WHERE msg_count > 0
), models AS (
    SELECT cluster_id, client_type, topic, is_weekend,
           avg(size) AS usual, greatest(stddev_samp(size), 0.1) AS deviation
    FROM sizes WHERE is_training GROUP BY ALL HAVING count(*) >= 10
), scores AS (
    SELECT cluster_id, client_type, topic, date_trunc('hour', ts) AS window_start,
           count(*) AS records, avg((size - usual) / deviation) AS score
    FROM sizes JOIN models USING (cluster_id, client_type, topic, is_weekend) WHERE NOT is_training GROUP BY ALL
)
SELECT *, CASE WHEN score > 3 THEN 'surge' WHEN score < -3 THEN 'slump' ELSE 'normal' END AS verdict FROM scores
