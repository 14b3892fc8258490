WITH dated AS (
    SELECT
        device_id, seq,
        max(received_on) OVER (PARTITION BY device_id ORDER BY seq ROWS 9 PRECEDING) AS ready_on
    FROM samples
)
SELECT * FROM dated JOIN feature_table USING (device_id, seq)
