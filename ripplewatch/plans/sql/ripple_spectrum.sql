WITH framed AS (
    SELECT device_id, run_no, list(v_ripple_pkpk * 1000) OVER frame AS ripples
    FROM samples JOIN run_summary USING (device_id)
    WHERE seq BETWEEN first_seq AND last_seq
    WINDOW frame AS (
        PARTITION BY device_id, run_no ORDER BY seq RANGE BETWEEN 49 PRECEDING AND CURRENT ROW
    )
    QUALIFY count(v_ripple_pkpk) OVER frame = 50
), means AS (
    SELECT *, if(list_min(ripples) = list_max(ripples), ripples[1], list_avg(ripples)) AS mean
    FROM framed
), lines AS (
    SELECT
        device_id, run_no, k,
        list_sum([(x - mean) * cos(2 * pi() * (j - 1) * k / 50) FOR x, j IN ripples]) AS re,
        list_sum([(x - mean) * sin(2 * pi() * (j - 1) * k / 50) FOR x, j IN ripples]) AS im
    FROM means, range(1, 26) AS frequencies(k)
), bands AS (
    SELECT
        device_id, run_no, (ceil(k / 5) * 10)::INTEGER AS band_to_hz, count(*) // 5 AS n_frames,
        5 * avg(if(k = 25, 1, 2) * (re * re + im * im) / 2500) AS band_power
    FROM lines
    GROUP BY ALL
)
SELECT
    *, band_power / nullif(sum(band_power) OVER (PARTITION BY device_id, run_no), 0) AS power_share
FROM bands
