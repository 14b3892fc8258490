WITH failed AS (
    SELECT life_id, last_cycle + 1 AS lifetime, rul_limit::INTEGER AS rul_limit
    FROM life_summary, range(101) AS limits(rul_limit)
    WHERE last_cycle >= 0 AND (final_esr IS NULL OR final_esr >= 0.18)
), predicted AS (
    SELECT life_id, cycle_id, rul, round_even(rul_prediction * 10, 0) / 10 AS prediction
    FROM cycle_estimates JOIN cycle_buffers USING (unit, seq)
), outcomes AS (
    SELECT rul_limit, failed.life_id, lifetime, arg_min(rul, cycle_id) AS waste
    FROM failed
    LEFT JOIN predicted
        ON predicted.life_id = failed.life_id AND prediction <= rul_limit AND rul > 0
    GROUP BY ALL
)
SELECT
    rul_limit, count(*) AS n_lives, count(waste) AS n_replaced, n_lives - n_replaced AS n_failed,
    coalesce(sum(waste), 0)::BIGINT AS wasted_cycles,
    sum(lifetime)::BIGINT - wasted_cycles AS served_cycles,
    1000 * n_failed / nullif(served_cycles, 0) AS failures_per_1000
FROM outcomes
GROUP BY rul_limit
