SELECT
    fault_label, fault_type,
    count(*) AS n_rows,
    n_rows / sum(n_rows) OVER (PARTITION BY fault_label) AS label_share,
    avg(confidence) AS mean_confidence
FROM faulty_diagnoses JOIN faulty_frames USING (unit, seq)
WHERE fault_label IS NOT NULL
GROUP BY fault_label, fault_type
