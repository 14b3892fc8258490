WITH RECURSIVE clipping AS (
    SELECT feature_name, count(*) AS n_rows, 0 AS n_rounds, list(value) AS kept
    FROM healthy_values
    GROUP BY ALL
    UNION ALL
    SELECT feature_name, n_rows, n_rounds + 1, inliers
    FROM (
        SELECT *, [x FOR x IN kept IF abs(x - mean) <= 3 * std] AS inliers
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS std FROM clipping)
    )
    WHERE n_rounds < 50 AND std > 0 AND len(inliers) < len(kept)
)
SELECT
    feature_name, n_rows, len(kept) AS n_kept, n_rounds,
    list_avg(kept) AS feature_mean,
    coalesce(nullif(list_stddev_pop(kept), 0), 1) AS feature_scale
FROM clipping
QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY feature_name)
