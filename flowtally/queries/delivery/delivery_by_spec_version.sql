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
), choices AS (
    SELECT DISTINCT spec_id, client_role, cluster_id, client_type, topic FROM parsed WHERE is_valid
), matches AS (
    SELECT *,
           if(client_role = 'source', coalesce(msg_count, 0), 0) AS sent,
           if(client_role = 'sink', coalesce(msg_count, 0), 0) AS received
    FROM monitoring_log JOIN choices USING (cluster_id, client_type, topic)
), periods AS (
    SELECT spec_id, monitor, submitted_at,
           lead(submitted_at, 1, 'infinity') OVER (PARTITION BY monitor ORDER BY submitted_at, spec_id) AS ended_at
    FROM monitor_specs
)
SELECT p.spec_id, monitor, coalesce(sum(sent), 0)::BIGINT AS expected, coalesce(sum(received), 0)::BIGINT AS actual,
       coalesce(sum(sent - received), 0)::BIGINT AS missing
FROM periods p LEFT JOIN matches m ON m.spec_id = p.spec_id AND ts >= submitted_at AND ts < ended_at GROUP BY ALL
