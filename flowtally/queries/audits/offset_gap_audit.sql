WITH offsets AS (
    SELECT topic, partition_no, log_offset, count(*) AS times,
           coalesce(lead(log_offset) OVER (PARTITION BY topic, partition_no ORDER BY log_offset) - log_offset - 1, 0)
               AS gap
    FROM monitoring_envelopes GROUP BY topic, partition_no, log_offset
)
SELECT topic, partition_no, min(log_offset) AS first_offset, max(log_offset) AS last_offset, count(*) AS positions,
       sum(times - 1)::BIGINT AS repeated_rows, count(*) FILTER (gap > 0) AS gaps,
       sum(gap)::BIGINT AS missing_offsets, max(gap) AS largest_gap,
       (first(log_offset ORDER BY gap DESC, log_offset) FILTER (gap > 0)) + 1 AS largest_gap_start
FROM offsets GROUP BY ALL
