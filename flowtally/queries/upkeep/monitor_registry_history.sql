WITH changes AS (
    SELECT * FROM monitor_specs
    QUALIFY [sources, sinks, mappings] IS DISTINCT FROM
            lag([sources, sinks, mappings]) OVER (PARTITION BY monitor ORDER BY submitted_at, spec_id)
)
SELECT monitor, (row_number() OVER in_order)::INT AS version, spec_id, sources, sinks, mappings,
       submitted_at AS valid_from, lead(submitted_at) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW in_order AS (PARTITION BY monitor ORDER BY submitted_at, spec_id)
