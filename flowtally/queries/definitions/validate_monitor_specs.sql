WITH lists AS (
    SELECT spec_id, monitor,
           regexp_extract_all(coalesce(sources, ''), '[^,]+') AS source_keys,
           regexp_extract_all(coalesce(sinks, ''), '[^,]+') AS sink_keys,
           regexp_extract_all(coalesce(mappings, ''), '[^,]+') AS rules
    FROM monitor_specs
), faults AS (
    SELECT spec_id, monitor, len(source_keys) = 0 AS no_source, len(sink_keys) = 0 AS no_sink,
           len([k FOR k IN keys IF len(k) NOT IN (2, 3)]) AS bad_keys,
           len([r FOR r IN rules IF regexp_matches(r, '^[^=]+(=?$|==)')]) AS bad_rules,
           len([k FOR k IN keys IF len(k) = 3 AND k[1] = monitor]) > 0 AS selects_itself
    FROM (SELECT *, [string_split(k, ':') FOR k IN source_keys || sink_keys] AS keys FROM lists)
)
SELECT *, NOT (no_source OR no_sink OR selects_itself) AND bad_keys + bad_rules = 0 AS is_valid FROM faults
