-- The stretches of red verdicts in a set of series.
WITH marked AS (
    SELECT
        *,
        count(*) FILTER (color != 'red') OVER (PARTITION BY device_id ORDER BY seq) AS episode,
        seq = max(seq) OVER (PARTITION BY device_id) AS is_newest
    FROM any_verdicts
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY device_id, episode, fault_type) AS n_of_type
    FROM marked
    WHERE color = 'red'
)
SELECT
    device_id, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS n_samples,
    first(fault_type ORDER BY n_of_type DESC, fault_type) AS main_fault_type,
    min(anomaly_score) AS worst_score,
    arg_max(rul_prediction, seq) AS last_rul,
    bool_or(is_newest) AS is_open
FROM counted
GROUP BY device_id, episode
