WITH RECURSIVE choices AS (
    SELECT DISTINCT * FROM selections WHERE client_role IN ('source', 'sink')
), matches AS (
    SELECT *,
           if(client_role = 'source', coalesce(msg_count, 0), 0) AS sent,
           if(client_role = 'sink', coalesce(msg_count, 0), 0) AS received
    FROM monitoring_log JOIN choices USING (cluster_id, client_type, topic)
), feeds AS (
    SELECT DISTINCT a.monitor AS above, b.monitor AS below
    FROM choices a JOIN choices b USING (cluster_id, client_type, topic)
    WHERE a.client_role = 'sink' AND b.client_role = 'source'
), chains AS (
    SELECT * FROM feeds
    UNION
    SELECT c.above, f.below FROM chains c JOIN feeds f ON f.above = c.below
), failures AS (
    SELECT monitor, ts::DATE AS day, sum(sent - received)::BIGINT AS missing
    FROM matches GROUP BY ALL HAVING missing > 0
), counted AS (
    SELECT *,
           (SELECT count(*) FROM chains JOIN failures u ON u.monitor = above
            WHERE below = f.monitor AND above <> below AND u.day = f.day) AS failing_upstream
    FROM failures f
)
SELECT *, failing_upstream = 0 AS is_root_cause,
       (SELECT count(*) FROM chains WHERE above = monitor AND above <> below) AS downstream_monitors
FROM counted
