WITH RECURSIVE rules AS (
    SELECT * FROM topic_mappings
    WHERE from_topic <> '' AND to_topic <> ''
    QUALIFY rule_id = max(rule_id) OVER (PARTITION BY monitor, from_topic)
), walks AS (
    SELECT rule_id, monitor, [from_topic] AS path, false AS is_circular FROM rules
    UNION ALL
    SELECT w.rule_id, w.monitor, list_append(path, to_topic), list_contains(path, to_topic)
    FROM walks w JOIN rules r ON r.monitor = w.monitor AND from_topic = path[-1]
    WHERE to_topic <> from_topic AND NOT w.is_circular
)
SELECT r.monitor, from_topic, to_topic, if(is_circular, NULL, path[-1]) AS final_topic,
       if(is_circular, NULL, len(path) - 1)::INT AS hops, is_circular
FROM rules r JOIN walks USING (rule_id)
QUALIFY len(path) = max(len(path)) OVER (PARTITION BY rule_id)
