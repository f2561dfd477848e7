WITH keys AS (
    SELECT spec_id, 'source' AS kind, unnest(string_split(sources, ',')) AS key FROM monitor_specs
    UNION ALL
    SELECT spec_id, 'sink', unnest(string_split(sinks, ',')) FROM monitor_specs
), rules AS (
    SELECT spec_id, split_part(rule, '=', 1) AS from_topic, split_part(rule, '=', 2) AS to_topic, place
    FROM (SELECT spec_id, unnest(list) AS rule, generate_subscripts(list, 1) AS place
          FROM (SELECT spec_id, string_split(mappings, ',') AS list FROM monitor_specs))
), entries AS (
    SELECT spec_id, kind, if(len(string_split(key, ':')) = 2, ':' || key, key) AS entry
    FROM keys WHERE len(string_split(key, ':')) IN (2, 3)
    UNION
    SELECT spec_id, 'mapping', from_topic || '=' || arg_max(to_topic, place)
    FROM rules WHERE from_topic <> '' AND to_topic <> '' GROUP BY spec_id, from_topic
), relaunches AS (
    SELECT *, lag(spec_id) OVER (PARTITION BY monitor ORDER BY submitted_at, spec_id) AS previous_id
    FROM monitor_specs QUALIFY previous_id IS NOT NULL
), afterwards AS (
    SELECT r.spec_id, monitor, submitted_at, kind, entry FROM relaunches r JOIN entries e ON e.spec_id = r.spec_id
), previously AS (
    SELECT r.spec_id, monitor, submitted_at, kind, entry FROM relaunches r JOIN entries e ON e.spec_id = r.previous_id
)
SELECT *, 'added' AS change FROM (FROM afterwards EXCEPT FROM previously)
UNION ALL
SELECT *, 'removed' FROM (FROM previously EXCEPT FROM afterwards)
