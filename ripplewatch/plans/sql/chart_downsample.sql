WITH placed AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY device_id ORDER BY seq) - 1 AS place,
        count(*) OVER (PARTITION BY device_id) AS n
    FROM chart_series
)
SELECT
    device_id, (200 * place // n)::INT AS bucket_no,
    min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS n_samples,
    min(v_out) AS v_out_min, max(v_out) AS v_out_max,
    min(i_load) AS i_load_min, max(i_load) AS i_load_max,
    min(ripple_mv) AS ripple_mv_min, max(ripple_mv) AS ripple_mv_max,
    min(temp_heatsink) AS temp_min, max(temp_heatsink) AS temp_max
FROM placed
GROUP BY ALL
