WITH RECURSIVE scores AS MATERIALIZED (
    SELECT
        device_id, seq,
        row_number() OVER (PARTITION BY device_id ORDER BY seq) AS place,
        (v_ripple_pkpk - feature_mean) / feature_scale AS z
    FROM samples JOIN model_scaler ON feature_name = 'v_ripple_pkpk'
    WHERE v_ripple_pkpk IS NOT NULL
), sums AS (
    SELECT device_id, seq, place, greatest(0, z - 2) AS s, seq AS since FROM scores WHERE place = 1
    UNION ALL
    SELECT next.device_id, next.seq, next.place, greatest(0, s + z - 2), if(s > 0, since, next.seq)
    FROM sums JOIN scores AS next ON next.device_id = sums.device_id AND next.place = sums.place + 1
)
SELECT
    device_id,
    count(*) AS n_samples,
    min(since) FILTER (s > 50) AS onset_seq,
    min(seq) FILTER (s > 50) AS alarm_seq,
    max(s) AS max_sum,
    arg_max(s, seq) AS final_sum
FROM sums
GROUP BY ALL
