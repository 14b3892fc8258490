SELECT
    count(*) AS n_rows,
    quantile_cont(raw_score, 0.01) AS new_offset,
    count(*) FILTER (anomaly_score < 0) AS n_flagged_now,
    count(*) FILTER (
        raw_score < (SELECT quantile_cont(raw_score, 0.01) FROM healthy_scores)
    ) AS n_flagged_new
FROM healthy_scores
