SELECT
    device_id, seq,
    place // 10 AS cycle_id,
    (place % 10)::INT AS slot_no,
    count(*) OVER (PARTITION BY device_id, place // 10)::INT AS burst_size
FROM (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY seq) - 1 AS place FROM samples)
