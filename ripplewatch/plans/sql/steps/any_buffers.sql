-- Every sample with the statistics of its buffer.
SELECT
    *,
    row_number() OVER along AS place,
    count(*) OVER buffer::INT AS n_buffered,
    avg(v_out) OVER buffer AS v_out_mean,
    list_stddev_samp(list(v_out) OVER buffer) AS v_out_std,
    avg(v_ripple_pkpk) OVER buffer AS v_ripple_pkpk_mean,
    avg(temp_heatsink) OVER buffer AS temp_heatsink_mean
FROM any_series
WINDOW along AS (PARTITION BY unit ORDER BY seq), buffer AS (along ROWS 19 PRECEDING)
