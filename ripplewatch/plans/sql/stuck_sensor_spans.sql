WITH readings AS (
    UNPIVOT (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY seq) AS place FROM samples)
    ON v_out, i_load, v_ripple_pkpk, temp_heatsink INTO NAME sensor VALUE reading
), islands AS (
    SELECT
        *,
        place - row_number() OVER (PARTITION BY device_id, sensor, reading ORDER BY seq) AS island
    FROM readings
)
SELECT
    device_id, sensor, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS n_samples,
    reading AS stuck_value
FROM islands
GROUP BY device_id, sensor, reading, island
HAVING count(*) >= 10
