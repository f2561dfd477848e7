WITH rules AS (
    SELECT * FROM topic_mappings
    WHERE from_topic <> '' AND to_topic <> ''
    QUALIFY rule_id = max(rule_id) OVER (PARTITION BY monitor, from_topic)
), topics AS (
    SELECT c.monitor, client_role, topic, coalesce(r.to_topic, topic) AS mapped_topic,
           sum(coalesce(msg_count, 0))::BIGINT AS messages
    FROM monitoring_log JOIN (SELECT DISTINCT * FROM selections) c USING (cluster_id, client_type, topic)
    LEFT JOIN rules r ON r.monitor = c.monitor AND r.from_topic = topic
    GROUP BY ALL
), sources AS (
    SELECT * FROM topics WHERE client_role = 'source'
), strays AS (
    SELECT *,
           (SELECT first(s.mapped_topic ORDER BY length(s.topic) DESC, s.topic DESC) FROM sources s
            WHERE s.monitor = t.monitor AND s.mapped_topic <> ''
              AND (starts_with(t.topic, s.topic || '.') OR ends_with(t.topic, '.' || s.topic))) AS by_name,
           (SELECT min(s.mapped_topic) FROM sources s WHERE s.monitor = t.monitor
            HAVING count(DISTINCT s.mapped_topic) = 1) AS only_source
    FROM topics t ANTI JOIN sources USING (monitor, mapped_topic)
    WHERE client_role = 'sink' AND topic <> ''
)
SELECT monitor, topic AS from_topic, coalesce(by_name, only_source) AS to_topic,
       if(by_name IS NULL, 'only_source', 'name') AS basis, messages
FROM strays WHERE to_topic <> ''
