WITH typed AS (
    SELECT
        *,
        max(received_at) OVER () AS final_clock,
        CASE WHEN sampled_at IS NULL THEN 'no_clock'
            WHEN sampled_at < max(received_at) OVER (ORDER BY ingest_id) - INTERVAL 1 HOUR
                THEN 'late'
            ELSE 'session' END AS row_type
    FROM telemetry
), gaps AS (
    SELECT
        *,
        row_type = 'session' AND sampled_at - INTERVAL 30 SECOND
            > lag(sampled_at) OVER (PARTITION BY device_id, row_type ORDER BY sampled_at) AS starts
    FROM typed
), numbered AS (
    SELECT
        *,
        count(*) FILTER (starts) OVER (PARTITION BY device_id, row_type ORDER BY sampled_at)
            AS session_no
    FROM gaps
)
SELECT
    min(ingest_id) AS first_ingest_id, device_id, row_type,
    min(sampled_at) AS started_at, max(sampled_at) AS ended_at, count(*) AS n_rows,
    row_type = 'session' AND ended_at >= max(final_clock) - INTERVAL 3630 SECOND AS is_open
FROM numbered
GROUP BY device_id, row_type, session_no
