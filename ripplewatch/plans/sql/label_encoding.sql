SELECT
    fault_label,
    (row_number() OVER (ORDER BY fault_label) - 1)::INT AS class_index,
    count(*) AS n_rows,
    count(DISTINCT unit) AS n_runs,
    count(*) / sum(count(*)) OVER () AS row_share
FROM faulty_frames
WHERE fault_label IS NOT NULL
GROUP BY fault_label
