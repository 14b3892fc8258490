WITH framed AS (
    SELECT
        device_id, seq,
        list(i_load) OVER around AS i,
        list(v_out) OVER around AS v,
        max(seq) OVER around - min(seq) OVER around AS reach
    FROM samples
    WINDOW around AS (PARTITION BY device_id ORDER BY seq ROWS BETWEEN 10 PRECEDING AND 9 FOLLOWING)
)
SELECT
    device_id, seq,
    CASE WHEN list_min(i[11:]) - list_max(i[:10]) > 1 THEN 'up'
        WHEN list_min(i[:10]) - list_max(i[11:]) > 1 THEN 'down' END AS direction,
    list_avg(i[:10]) AS i_before, list_avg(i[11:]) AS i_after,
    list_avg(v[:10]) AS v_before, list_avg(v[11:]) AS v_after,
    (v_before - v_after) / (i_after - i_before) AS output_ohms
FROM framed
WHERE reach = 19 AND list_count(i) = 20 AND list_count(v) = 20 AND direction IS NOT NULL
