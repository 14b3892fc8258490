WITH marked AS (
    SELECT
        *,
        ingest_id = min(ingest_id) OVER (PARTITION BY device_id, seq) AS is_first,
        seq < max(seq) OVER (PARTITION BY device_id ORDER BY ingest_id) AS is_late,
        seq - lag(seq) OVER (PARTITION BY device_id ORDER BY seq) > 1 AS follows_gap,
        [v_out, i_load, v_ripple_pkpk, temp_heatsink] AS sensors
    FROM telemetry
)
SELECT
    device_id,
    bool_or(devices.device_id IS NOT NULL) AS is_registered,
    count(ingest_id) AS n_rows,
    count(*) FILTER (is_first) AS n_samples,
    count(*) FILTER (is_first AND is_late) AS n_late,
    count(*) FILTER (follows_gap) AS n_gaps,
    count(*) FILTER (is_first AND list_count(sensors) < 4) AS n_missing,
    count(*) FILTER (is_first AND list_bool_or([NOT isfinite(x) FOR x IN sensors])) AS n_non_finite,
    count(*) FILTER (is_first AND sampled_at IS NULL) AS n_no_clock,
    max(received_at) AS last_received_at
FROM marked FULL JOIN devices USING (device_id)
GROUP BY ALL
