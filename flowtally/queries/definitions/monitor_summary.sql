WITH choices AS (
    SELECT DISTINCT * FROM selections WHERE client_role IN ('source', 'sink')
), lists AS (
    SELECT monitor, client_role, string_agg(key, ',' ORDER BY key) AS keys
    FROM (SELECT *, concat_ws(':', nullif(cluster_id, ''), nullif(client_type, ''), topic) AS key
          FROM choices SEMI JOIN monitoring_log USING (cluster_id, client_type, topic))
    GROUP BY ALL
)
SELECT monitor,
       coalesce((SELECT keys FROM lists l WHERE l.monitor = m.monitor AND client_role = 'source'), '') AS sources,
       coalesce((SELECT keys FROM lists l WHERE l.monitor = m.monitor AND client_role = 'sink'), '') AS sinks,
       coalesce((SELECT string_agg(from_topic || '=' || to_topic, ',' ORDER BY rule_id)
                 FROM topic_mappings r WHERE r.monitor = m.monitor AND from_topic <> ''), '') AS mappings
FROM (SELECT DISTINCT monitor FROM selections) m
