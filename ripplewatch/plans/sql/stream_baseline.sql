SELECT
    device_id, sensor,
    count(*) AS n_values,
    avg(reading) AS mean_value,
    list_stddev_pop(list(reading)) AS std_value,
    max(seq) AS last_seq
FROM (
    UNPIVOT live_verdicts
    ON v_out, i_load, v_ripple_pkpk, temp_heatsink INTO NAME sensor VALUE reading
)
WHERE status = 'Healthy'
GROUP BY ALL
