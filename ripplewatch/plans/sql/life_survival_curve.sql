WITH ages AS (
    SELECT
        last_cycle + 1 AS lifetime,
        (sum(count(*)) OVER (ORDER BY last_cycle DESC))::BIGINT AS n_at_risk,
        count(*) FILTER (final_esr IS NULL OR final_esr >= 0.18) AS n_failed,
        count(*) FILTER (final_esr < 0.18) AS n_censored
    FROM life_summary
    WHERE last_cycle >= 0
    GROUP BY last_cycle
), curve AS (
    SELECT
        *,
        product(1 - n_failed / n_at_risk) OVER (ORDER BY lifetime) AS survival,
        sum(n_failed / nullif(n_at_risk * (n_at_risk - n_failed), 0)) OVER (ORDER BY lifetime) AS doubt
    FROM ages
)
SELECT * EXCLUDE (doubt), if(survival > 0, survival * sqrt(doubt), NULL) AS survival_error FROM curve
