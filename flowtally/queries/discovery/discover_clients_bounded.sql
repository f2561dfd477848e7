WITH records AS (
    SELECT *, row_number() OVER (ORDER BY ts, record_id) AS place,
           row_number() OVER (PARTITION BY cluster_id, client_type, topic ORDER BY ts, record_id) = 1 AS is_new
    FROM (SELECT DISTINCT record_id, ts, cluster_id, client_type, topic FROM monitoring_log)
), clocks AS (
    SELECT *, unnest([30, 1800]) AS idle_s, unnest([120, 7200]) AS limit_s,
           epoch_us(ts) - max(epoch_us(ts)) FILTER (is_new) OVER (ORDER BY place) AS idle_us,
           epoch_us(ts) - min(epoch_us(ts)) OVER () AS elapsed_us
    FROM records
), stops AS (
    SELECT *, min(place) FILTER (idle_us > idle_s * 1e6 OR elapsed_us > limit_s * 1e6)
                  OVER (PARTITION BY idle_s) AS stop_place
    FROM clocks
)
SELECT idle_s, limit_s, cluster_id, client_type, topic, ts AS first_ts, record_id AS first_record_id
FROM stops WHERE is_new AND (stop_place IS NULL OR place <= stop_place)
