SELECT
    life_id,
    max(cycle_id) AS cycle_id,
    count(*) AS n_complete_cycles,
    arg_max(rul_prediction, cycle_id) AS rul_prediction
FROM cycle_estimates JOIN cycle_buffers USING (unit, seq)
WHERE n_samples >= 10
GROUP BY life_id
