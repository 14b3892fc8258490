-- The first delivery of every fleet sample.
SELECT *, received_at::DATE AS received_on
FROM deliveries
QUALIFY row_number() OVER (PARTITION BY device_id, seq ORDER BY ingest_id) = 1
