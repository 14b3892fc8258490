WITH wins AS (
    SELECT
        fault_label,
        (
            SELECT avg((sign(healthy.raw_score - faulty.raw_score) + 1) / 2)
            FROM healthy_scores AS healthy
        ) AS share
    FROM faulty_scores AS faulty JOIN faulty_frames USING (unit, seq)
    WHERE fault_label IS NOT NULL
)
SELECT
    fault_label,
    count(*) AS n_rows,
    (SELECT count(*) FROM healthy_scores) AS n_reference,
    avg(share) AS auc
FROM wins
GROUP BY fault_label
