WITH RECURSIVE touches AS (
    SELECT DISTINCT a.monitor, b.monitor AS other
    FROM selections a JOIN selections b USING (cluster_id, client_type, topic)
), connected AS (
    SELECT * FROM touches
    UNION
    SELECT c.monitor, t.other FROM connected c JOIN touches t ON t.monitor = c.other
), members AS (
    SELECT monitor, min(other) AS group_name FROM connected GROUP BY ALL
), sizes AS (
    SELECT group_name, count(DISTINCT monitor) AS group_monitors,
           count(DISTINCT (cluster_id, client_type, topic)) AS group_clients
    FROM members JOIN selections USING (monitor) GROUP BY ALL
)
SELECT * FROM members JOIN sizes USING (group_name)
