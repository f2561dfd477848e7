WITH active AS (
    SELECT cluster_id, client_type, topic, list(DISTINCT ts::DATE) AS days FROM monitoring_log GROUP BY ALL
), candidates AS (
    SELECT *, unnest(list_distinct(days || [d + 1 FOR d IN days])) AS day FROM active
)
SELECT cluster_id, day,
       count(*) FILTER (day IN days) AS active_clients,
       count(*) FILTER (day = list_min(days)) AS new_clients,
       count(*) FILTER (day IN days AND day > list_min(days) AND (day - 1) NOT IN days) AS returned_clients,
       count(*) FILTER (day NOT IN days) AS gone_clients
FROM candidates WHERE day <= (SELECT max(ts)::DATE FROM monitoring_log) GROUP BY ALL
