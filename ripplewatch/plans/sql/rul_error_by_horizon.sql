SELECT
    rul // 10 * 10 AS horizon_from,
    count(*) AS n_cycles,
    count(DISTINCT life_id) AS n_lives,
    avg(abs(error)) AS mae,
    avg(error) AS bias,
    max(error) AS max_error
FROM cycle_errors
GROUP BY ALL
