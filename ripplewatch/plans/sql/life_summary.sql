SELECT
    life_id,
    max(cycle_id) AS last_cycle,
    count(DISTINCT cycle_id) AS n_cycles,
    count(*) AS n_samples,
    count(DISTINCT cycle_id) FILTER (cycle_features.n_samples < 10) AS n_short_cycles,
    min(logged_at) AS started_at,
    max(logged_at) AS ended_at,
    arg_max(esr_internal_truth, seq) AS final_esr
FROM aged_samples JOIN cycle_features USING (life_id, cycle_id)
GROUP BY life_id
