-- Every delivery with what the stream knew of its device when it arrived.
SELECT
    *,
    max(seq) OVER (
        PARTITION BY device_id ORDER BY ingest_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS highest_seq_before,
    coalesce(seq <= highest_seq_before, false) AS is_stale
FROM deliveries
