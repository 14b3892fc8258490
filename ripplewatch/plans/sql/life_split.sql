SELECT
    life_id,
    min(logged_at) AS first_seen,
    row_number() OVER (ORDER BY min(logged_at), life_id) - 1 AS life_no,
    if(life_no < floor(0.8 * count(*) OVER ()), 'train', 'holdout') AS split,
    count(DISTINCT cycle_id) AS n_cycles
FROM life_samples
GROUP BY life_id
