SELECT
    fault_label,
    count(*) AS n_rows,
    count(*) FILTER (anomaly_score < 0) AS n_flagged,
    n_flagged / n_rows AS label_rate,
    sum(n_flagged) OVER () / sum(n_rows) OVER () AS overall_rate
FROM faulty_scores JOIN faulty_frames USING (unit, seq)
WHERE fault_label IS NOT NULL
GROUP BY fault_label
