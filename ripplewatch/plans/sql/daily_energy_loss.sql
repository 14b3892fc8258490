SELECT
    site, received_on,
    count(DISTINCT device_id) AS n_devices,
    count(*) AS n_samples,
    0.01 * sum(v_out * i_load) AS output_joules,
    0.01 * sum(total_loss) AS loss_joules,
    output_joules / nullif(output_joules + loss_joules, 0) AS efficiency
FROM designed_samples JOIN power_loss USING (device_id, seq)
WHERE v_out * i_load + total_loss IS NOT NULL
GROUP BY site, received_on
