WITH counts AS (
    SELECT
        class_name,
        sum(if(fault_label = fault_type, n_rows, 0)) AS n_correct,
        sum(if(fault_type = class_name, n_rows, 0)) AS n_predicted,
        sum(if(fault_label = class_name, n_rows, 0)) AS n
    FROM (
        SELECT *, unnest(list_distinct([fault_label, fault_type])) AS class_name
        FROM confusion_matrix
    )
    GROUP BY ALL
), classes AS (
    SELECT
        *,
        if(n_predicted = 0, 0, n_correct / n_predicted) AS p,
        if(n = 0, 0, n_correct / n) AS r,
        if(p + r = 0, 0, 2 * p * r / (p + r)) AS f
    FROM counts
), report (row_type, class_name, precision_score, recall_score, f1_score, support) AS (
    SELECT 'class', class_name, p, r, f, n FROM classes
    UNION ALL
    SELECT 'macro avg', '', avg(p), avg(r), avg(f), sum(n) FROM classes
    UNION ALL
    SELECT 'weighted avg', '', wavg(p, n), wavg(r, n), wavg(f, n), sum(n) FROM classes
    UNION ALL
    SELECT 'accuracy', '', sum(n_correct) / sum(n) AS share, share, share, sum(n) FROM classes
)
SELECT * REPLACE (support::BIGINT AS support) FROM report WHERE support IS NOT NULL
