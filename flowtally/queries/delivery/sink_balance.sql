WITH sinks AS (
    SELECT *, count(*) OVER (PARTITION BY monitor) AS branches
    FROM (SELECT DISTINCT monitor, cluster_id, client_type, topic FROM selections WHERE client_role = 'sink')
    QUALIFY branches >= 2
), delivered AS (
    SELECT monitor, ts::DATE AS day, cluster_id, client_type, topic, sum(coalesce(msg_count, 0)) AS handled
    FROM monitoring_log JOIN sinks USING (cluster_id, client_type, topic) GROUP BY ALL
), days AS (
    SELECT monitor, day, sum(handled) AS total FROM delivered GROUP BY ALL
)
SELECT monitor, day, cluster_id, client_type, topic, coalesce(handled, 0)::BIGINT AS messages,
       messages / nullif(total, 0) AS share, coalesce(handled, 0) * 2 * branches < total AS is_starved
FROM sinks JOIN days USING (monitor) LEFT JOIN delivered USING (monitor, day, cluster_id, client_type, topic)
