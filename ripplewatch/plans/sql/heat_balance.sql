WITH centred AS (
    SELECT
        device_id, received_on, total_loss, heat_capacity,
        (temp_heatsink - ambient) / thermal_resistance AS shed,
        seq - round_even(elapsed_s / 0.01::DOUBLE, 0) AS run,
        elapsed_s - avg(elapsed_s) OVER same_run AS x,
        temp_heatsink - avg(temp_heatsink) OVER same_run AS y
    FROM designed_samples JOIN power_loss USING (device_id, seq)
    WHERE total_loss IS NOT NULL AND elapsed_s IS NOT NULL AND abs(temp_heatsink) < 1000
    WINDOW same_run AS (PARTITION BY device_id, received_on, run)
), fits AS (
    SELECT
        device_id, received_on, heat_capacity,
        count(*) AS n_samples, avg(total_loss) AS loss_w, avg(shed) AS shed_w,
        sum(x * x) AS sxx,
        sum(x * y) / sxx AS slope,
        n_samples - count(DISTINCT run) - 1 AS freedom,
        greatest((sum(y * y) - slope * sum(x * y)) / freedom, 1e-4) AS noise
    FROM centred
    GROUP BY device_id, received_on, heat_capacity
)
SELECT
    device_id, received_on, n_samples, loss_w, shed_w,
    heat_capacity * slope AS stored_w,
    shed_w + stored_w - loss_w AS unexplained_w,
    heat_capacity * sqrt(noise / sxx) AS uncertainty_w,
    unexplained_w > 2 + 3 * uncertainty_w AS is_overheating
FROM fits
WHERE freedom > 0 AND sxx > 0
