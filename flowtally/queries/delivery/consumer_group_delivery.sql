WITH consumer_groups AS (
    SELECT DISTINCT cluster_id, topic, coalesce(group_id, '') AS group_id
    FROM monitoring_log WHERE client_type = 'CONSUMER'
), sides AS (
    SELECT cluster_id, topic, g.group_id, ts::DATE AS day,
           coalesce(sum(msg_count) FILTER (client_type = 'PRODUCER'), 0)::BIGINT AS expected,
           coalesce(sum(msg_count) FILTER (client_type = 'CONSUMER'), 0)::BIGINT AS actual
    FROM consumer_groups g JOIN monitoring_log l USING (cluster_id, topic)
    WHERE client_type = 'PRODUCER' OR (client_type = 'CONSUMER' AND coalesce(l.group_id, '') = g.group_id)
    GROUP BY ALL
)
SELECT *, expected - actual AS missing,
       CASE sign(missing) WHEN 0 THEN 'complete' WHEN 1 THEN 'under' ELSE 'over' END AS status
FROM sides
