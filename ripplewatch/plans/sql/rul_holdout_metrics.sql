SELECT
    count(DISTINCT life_id) AS n_lives,
    count(*) AS n_cycles,
    avg(abs(error)) AS mae,
    if(min(rul) = max(rul), (mae = 0)::DOUBLE, 1 - sum(error ^ 2) / regr_sxx(rul, rul)) AS r2
FROM cycle_errors JOIN life_split USING (life_id)
WHERE split = 'holdout'
