WITH restarts AS (
    SELECT
        *,
        elapsed_s <= lag(elapsed_s IGNORE NULLS) OVER (PARTITION BY device_id ORDER BY seq) AS starts
    FROM samples
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY device_id ORDER BY seq) AS run_no
    FROM restarts
)
SELECT
    device_id, run_no, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS n_samples,
    max(elapsed_s) - min(elapsed_s) AS duration_s,
    avg(v_ripple_pkpk) AS mean_ripple,
    max(temp_heatsink) AS max_temp
FROM numbered
GROUP BY ALL
