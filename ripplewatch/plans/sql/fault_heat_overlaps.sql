WITH spells AS (
    SELECT
        device_id, first_seq, peak_temp, site,
        min(sampled_at) AS started_at, max(sampled_at) AS ended_at
    FROM overtemp_episodes JOIN samples USING (device_id) LEFT JOIN devices USING (device_id)
    WHERE seq BETWEEN first_seq AND last_seq AND temp_heatsink IS NOT NULL
    GROUP BY ALL
), pairs AS (
    SELECT
        episode.*, spell.device_id AS hot_device, peak_temp,
        epoch_us(greatest(spell.started_at, episode.started_at)) AS shared_from,
        epoch_us(least(spell.ended_at, episode.ended_at)) AS shared_to
    FROM timed_episodes AS episode
    LEFT JOIN spells AS spell
        ON (spell.device_id = episode.device_id OR spell.site = episode.site)
        AND spell.started_at <= episode.ended_at AND episode.started_at <= spell.ended_at
), swept AS (
    SELECT
        *,
        max(shared_to) OVER (
            PARTITION BY device_id, first_seq ORDER BY shared_from
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS counted_to
    FROM pairs
)
SELECT
    device_id, first_seq, main_fault_type, site, started_at, ended_at,
    count(hot_device) AS n_spells,
    count(*) FILTER (hot_device = device_id) AS n_own_spells,
    count(DISTINCT hot_device) FILTER (hot_device != device_id) AS n_hot_neighbors,
    max(peak_temp) AS peak_temp,
    sum(if(hot_device IS NULL, 0, greatest(shared_to - greatest(shared_from, counted_to), 0))) / 1e6
        AS overlap_s
FROM swept
GROUP BY ALL
