WITH ripples AS (SELECT life_id, cycle_id AS x, v_ripple_pkpk_mean AS y FROM cycle_features)
SELECT
    life_id,
    count(y) AS n_cycles,
    CASE WHEN n_cycles > 1 THEN if(min(y) = max(y), 0, regr_slope(y, x)) END AS slope,
    avg(y) - slope * regr_avgx(y, x) AS intercept,
    CASE WHEN min(y) < max(y) THEN corr(y, x) ^ 2 END AS r2,
    CASE WHEN slope > 0 AND intercept > 0 THEN 3 * intercept / slope END AS projected_failure_cycle
FROM ripples
GROUP BY life_id
