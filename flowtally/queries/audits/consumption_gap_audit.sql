WITH produced AS (
    SELECT DISTINCT cluster_id, topic, partition_no, log_offset, true AS is_produced
    FROM client_traffic WHERE client_type = 'PRODUCER'
), reads AS (
    SELECT cluster_id, topic, coalesce(group_id, '') AS group_id, partition_no, log_offset,
           count(DISTINCT seen_at) AS times
    FROM client_traffic WHERE client_type = 'CONSUMER' GROUP BY ALL
), progress AS (
    SELECT cluster_id, topic, group_id, partition_no, max(log_offset) AS highest FROM reads GROUP BY ALL
), owed AS (
    SELECT * FROM produced JOIN (SELECT DISTINCT cluster_id, topic, group_id FROM reads) USING (cluster_id, topic)
), fates AS (
    SELECT * FROM owed FULL JOIN reads USING (cluster_id, topic, group_id, partition_no, log_offset)
)
SELECT cluster_id, topic, group_id, count(is_produced) AS produced,
       count(*) FILTER (is_produced AND times > 0) AS delivered,
       count(*) FILTER (times IS NULL AND log_offset < highest) AS skipped,
       count(*) FILTER (times IS NULL AND (highest IS NULL OR log_offset > highest)) AS pending,
       count(*) FILTER (is_produced IS NULL) AS unmetered,
       count(*) FILTER (times > 1) AS reread
FROM fates LEFT JOIN progress USING (cluster_id, topic, group_id, partition_no) GROUP BY ALL
