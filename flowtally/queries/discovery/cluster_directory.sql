WITH names AS (
    SELECT cluster_id,
           last(cluster_name ORDER BY ts, record_id) FILTER (cluster_name <> '') AS current_name,
           count(DISTINCT nullif(cluster_name, '')) AS names_used, max(ts) AS last_ts
    FROM monitoring_log GROUP BY ALL
), topics AS (
    SELECT cluster_id, topic,
           bool_or(client_type = 'PRODUCER') AS is_produced, bool_or(client_type = 'CONSUMER') AS is_consumed
    FROM monitoring_log GROUP BY ALL
)
SELECT cluster_id, current_name AS cluster_name, names_used, count(*) AS topics,
       count(*) FILTER (is_produced AND NOT is_consumed) AS unconsumed_topics,
       count(*) FILTER (is_consumed AND NOT is_produced) AS unproduced_topics, last_ts
FROM names JOIN topics USING (cluster_id) GROUP BY ALL
