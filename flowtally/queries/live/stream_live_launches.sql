WITH lists AS (
    SELECT spec_id, monitor, 'source' AS client_role, string_split(sources, ',') AS keys FROM monitor_specs
    UNION ALL
    SELECT spec_id, monitor, 'sink', string_split(sinks, ',') FROM monitor_specs
), entries AS (
    SELECT * EXCLUDE (keys), generate_subscripts(keys, 1)::INT AS entry_pos, unnest(keys) AS client_key FROM lists
), parsed AS (
    SELECT * EXCLUDE (pieces),
           CASE len(pieces) WHEN 3 THEN pieces[1] WHEN 2 THEN '' END AS cluster_id,
           CASE len(pieces) WHEN 3 THEN pieces[2] WHEN 2 THEN pieces[1] END AS client_type,
           CASE len(pieces) WHEN 3 THEN pieces[3] WHEN 2 THEN pieces[2] END AS topic,
           len(pieces) IN (2, 3) AS is_valid
    FROM (SELECT *, string_split(client_key, ':') AS pieces FROM entries WHERE client_key <> '')
), typed_rules AS (
    SELECT spec_id, monitor, generate_subscripts(list, 1)::INT AS rule_pos, unnest(list) AS text
    FROM (SELECT *, string_split(mappings, ',') AS list FROM monitor_specs)
), rules AS (
    SELECT *, split_part(text, '=', 1) AS from_topic, split_part(text, '=', 2) AS to_topic
    FROM typed_rules WHERE from_topic <> ''
), accepted AS (
    SELECT spec_id FROM parsed
    GROUP BY ALL HAVING count(DISTINCT client_role) = 2 AND bool_and(is_valid AND cluster_id <> monitor)
    EXCEPT
    SELECT spec_id FROM rules WHERE to_topic = ''
), periods AS (
    SELECT spec_id, submitted_at, row_number() OVER launches = 1 AS is_first, lead(submitted_at) OVER launches AS until
    FROM monitor_specs JOIN accepted USING (spec_id)
    WINDOW launches AS (PARTITION BY monitor ORDER BY submitted_at, spec_id)
), choices AS (
    SELECT DISTINCT spec_id, monitor, client_role, cluster_id, client_type, topic FROM parsed
), targets AS (
    SELECT spec_id, from_topic AS topic, arg_max(to_topic, rule_pos) AS target FROM rules GROUP BY ALL
), matches AS (
    SELECT * FROM monitoring_log JOIN choices USING (cluster_id, client_type, topic) JOIN periods USING (spec_id)
    WHERE (is_first OR arrived_at >= submitted_at) AND (until IS NULL OR arrived_at < until)
)
SELECT spec_id, monitor, coalesce(target, m.topic) AS topic,
       count(*) AS copies, count(*) FILTER (arrived_at < submitted_at) AS replayed,
       coalesce(sum(msg_count) FILTER (client_role = 'source'), 0)::BIGINT AS expected,
       coalesce(sum(msg_count) FILTER (client_role = 'sink'), 0)::BIGINT AS actual
FROM matches m LEFT JOIN targets USING (spec_id, topic) GROUP BY ALL
