SELECT
    life_id,
    count(*) FILTER (status != 'Buffering') AS n_scored,
    count(*) FILTER (status = 'Fault Detected') AS n_fault,
    arg_min(cycle_id, seq) FILTER (fault_type = 'Capacitor_Degradation') AS warning_cycle,
    arg_min(rul, seq) FILTER (fault_type = 'Capacitor_Degradation') AS lead_cycles,
    avg(abs(rul_prediction - rul)) AS live_mae
FROM life_verdicts
GROUP BY ALL
