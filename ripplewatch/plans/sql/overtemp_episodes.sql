WITH marked AS (
    SELECT
        *,
        count(*) FILTER (temp_heatsink <= 85) OVER (PARTITION BY device_id ORDER BY seq) AS episode,
        seq = max(seq) OVER (PARTITION BY device_id) AS is_newest
    FROM samples
    WHERE temp_heatsink IS NOT NULL
)
SELECT
    device_id, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS n_samples,
    max(temp_heatsink) AS peak_temp,
    first(seq ORDER BY temp_heatsink DESC, seq) AS peak_seq,
    bool_or(is_newest) AS is_open
FROM marked
WHERE temp_heatsink > 85
GROUP BY device_id, episode
