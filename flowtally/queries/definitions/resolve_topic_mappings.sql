WITH typed_rules AS (
    SELECT spec_id, monitor, generate_subscripts(list, 1)::INT AS rule_pos, unnest(list) AS text
    FROM (SELECT *, string_split(mappings, ',') AS list FROM monitor_specs)
), rules AS (
    SELECT *, split_part(text, '=', 1) AS from_topic, split_part(text, '=', 2) AS to_topic
    FROM typed_rules WHERE from_topic <> ''
)
SELECT spec_id, monitor, from_topic, to_topic, rule_pos, count(*) OVER same_topic - 1 AS overridden
FROM rules WHERE to_topic <> ''
WINDOW same_topic AS (PARTITION BY spec_id, from_topic)
QUALIFY rule_pos = max(rule_pos) OVER same_topic
