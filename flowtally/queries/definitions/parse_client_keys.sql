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
)
SELECT * FROM parsed
