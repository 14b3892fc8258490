SELECT
    device_id,
    date_trunc('second', sampled_at) AS window_start,
    count(*) AS n_samples,
    avg(v_out) AS mean_v_out,
    avg(i_load) AS mean_i_load,
    avg(v_ripple_pkpk) AS mean_ripple,
    max(temp_heatsink) AS max_temp,
    count(*) FILTER (temp_heatsink > 85) AS n_overtemp
FROM samples
WHERE sampled_at IS NOT NULL
GROUP BY ALL
