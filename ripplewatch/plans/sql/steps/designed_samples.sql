-- Fleet samples with their site and design values, defaults filled in.
WITH usable AS (
    SELECT
        device_id, site,
        if(isfinite(t_ambient) AND t_ambient != 0, t_ambient, NULL) AS t_ambient,
        CASE WHEN COLUMNS('^[lcrf]_.*') > 0 AND isfinite(COLUMNS('^[lcrf]_.*'))
            THEN COLUMNS('^[lcrf]_.*') END AS '\0'
    FROM devices
)
SELECT
    samples.*,
    coalesce(site, 'unknown') AS site,
    coalesce(duty_cycle, 12 / nullif(v_in, 0)) AS duty,
    coalesce(l_inductance, 100e-6) AS inductance,
    coalesce(c_capacitance, 470e-6) AS capacitance,
    coalesce(r_l_dcr, 0.05) AS dcr,
    coalesce(r_c_esr_nominal, 0.05) AS esr,
    coalesce(r_ds_on_nominal, 0.02) AS rds,
    coalesce(f_sw, 100e3) AS frequency,
    coalesce(r_thermal, 5) AS thermal_resistance,
    coalesce(c_thermal, 10) AS heat_capacity,
    coalesce(t_ambient, 25) AS ambient
FROM samples LEFT JOIN usable USING (device_id)
