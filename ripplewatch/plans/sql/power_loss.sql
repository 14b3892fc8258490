SELECT
    device_id, seq,
    duty * i_load ^ 2 * rds AS fet_loss,
    i_load ^ 2 * dcr AS inductor_loss,
    0.5 * v_in * i_load * 20e-9 * frequency AS switching_loss,
    fet_loss + inductor_loss + switching_loss AS total_loss
FROM designed_samples
