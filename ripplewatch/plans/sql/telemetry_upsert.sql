WITH history AS (
    SELECT
        device_id, seq,
        count(*) AS n_deliveries,
        max(received_at) AS last_received_at,
        count(DISTINCT (v_out, i_load, v_ripple_pkpk, temp_heatsink)) > 1 AS has_conflict
    FROM deliveries
    GROUP BY ALL
)
SELECT device_id, seq, * EXCLUDE (device_id, seq, received_on)
FROM samples JOIN history USING (device_id, seq)
