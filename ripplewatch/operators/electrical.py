"""Expected behavior of a nominal buck converter, compared with the measured values.

Each transform adds columns to cleaned samples. A result is null when an input is missing, a divisor
is zero or the value is not finite.
"""

from pyspark.sql import DataFrame

from ripplewatch.functions.columns import derive
from ripplewatch.functions.numeric import (
    double,
    finite_or_null,
    positive_or_default,
    safe_divide,
)
from ripplewatch.operators.joins import lookup_join
from ripplewatch.schema import DESIGN_DEFAULTS

UNKNOWN_SITE = "unknown"

TARGET_OUTPUT_V = 12.0
SWITCHING_TIME_S = 20e-9
SAMPLE_PERIOD_S = 0.01
HEAVY_LOAD_A = 3.0

# Fault rule thresholds: wear as a multiple of the nominal value, and the heatsink temperature.
ESR_RATIO_LIMIT = 1.5
CAPACITANCE_RATIO_LIMIT = 0.8
RDS_RATIO_LIMIT = 1.3
TEMP_LIMIT_C = 85.0
END_OF_LIFE_RATIO = 4.0

# Labels assigned by the fault rule.
CAPACITOR_FAULT = "Capacitor_Degradation"
MOSFET_FAULT = "MOSFET_Degradation"
OVERHEAT = "Overheat"
NO_FAULT = "Healthy"


def with_device_attributes(samples: DataFrame, devices: DataFrame) -> DataFrame:
    """Left join ``devices``, filling in defaults for unknown devices and missing or invalid values."""
    fallbacks = {
        name: positive_or_default(name, default)
        for name, default in DESIGN_DEFAULTS.items()
    }
    # Negative ambient temperatures are valid. Zero means unset, as elsewhere in the device registry.
    default_ambient = double(DESIGN_DEFAULTS["t_ambient"])
    fallbacks["t_ambient"] = (
        f"coalesce(nullif({finite_or_null('t_ambient')}, 0), {default_ambient})"
    )
    fallbacks["site"] = f"coalesce(site, '{UNKNOWN_SITE}')"
    joined = lookup_join(samples, devices, ["device_id"], spread_by=["seq"], how="left")
    fill_exprs = {
        name: fallbacks[name] for name in devices.columns if name in fallbacks
    }
    return derive(joined, **fill_exprs)


def _with_duty(samples: DataFrame) -> DataFrame:
    """Add ``duty``. Most devices log no duty cycle, so fall back to target output over ``v_in``."""
    return derive(
        samples,
        duty=f"coalesce(duty_cycle, {safe_divide(double(TARGET_OUTPUT_V), 'v_in')})",
    )


def _with_design_output(samples: DataFrame) -> DataFrame:
    voltage_drop = "i_load * (duty * r_ds_on_nominal + r_l_dcr)"
    return derive(
        _with_duty(samples), v_expected=finite_or_null(f"v_in * duty - {voltage_drop}")
    )


def with_expected_voltage(samples: DataFrame) -> DataFrame:
    """Add ``duty``, the expected output after resistive drops, and the measured/expected ratio."""
    return derive(
        _with_design_output(samples), v_out_ratio=safe_divide("v_out", "v_expected")
    )


def with_expected_ripple(samples: DataFrame) -> DataFrame:
    """Add the inductor ripple current, the expected ripple voltage and the measured/expected ratio."""
    ripple_current = safe_divide("(v_in - v_expected) * duty", "l_inductance * f_sw")
    df = derive(_with_design_output(samples), ripple_current=ripple_current)
    df = derive(df, ripple_current="IF(ripple_current < 0, 0D, ripple_current)")
    capacitive_term = "try_divide(ripple_current, 8 * c_capacitance * f_sw)"
    df = derive(
        df,
        ripple_expected=finite_or_null(
            f"ripple_current * r_c_esr_nominal + {capacitive_term}"
        ),
    )
    return derive(df, ripple_ratio=safe_divide("v_ripple_pkpk", "ripple_expected"))


def with_estimated_esr(samples: DataFrame) -> DataFrame:
    """Add the capacitor's equivalent series resistance (ESR), estimated from the measured ripple."""
    impedance = "try_divide(v_ripple_pkpk, ripple_current)"
    capacitive_term = "try_divide(1D, 8 * c_capacitance * f_sw)"
    return derive(
        with_expected_ripple(samples), esr_estimate=f"{impedance} - {capacitive_term}"
    )


def with_estimated_rds(samples: DataFrame, min_load: float = HEAVY_LOAD_A) -> DataFrame:
    """Add the MOSFET on-resistance, estimated from the measured voltage droop.

    The estimate is null below ``min_load``, where sensor noise dominates the droop.
    """
    resistance = "try_divide(v_in * duty - v_out, i_load) - r_l_dcr"
    is_usable = f"i_load >= {double(min_load)} AND duty > 0"
    return derive(
        _with_duty(samples),
        rds_estimate=f"IF({is_usable}, ({resistance}) / duty, NULL)",
    )


def wear_state_sql(esr_ratio: str) -> str:
    """Return SQL that classifies a capacitor's condition by the ratio of its ESR to nominal."""
    return (
        f"CASE WHEN {esr_ratio} >= {double(END_OF_LIFE_RATIO)} THEN 'failed'"
        f" WHEN {esr_ratio} > {double(ESR_RATIO_LIMIT)} THEN 'degraded' ELSE 'healthy' END"
    )


def with_losses(samples: DataFrame) -> DataFrame:
    """Add the conduction, inductor and switching losses in watts, and their total."""
    df = derive(
        _with_duty(samples),
        fet_loss=finite_or_null("duty * (i_load * i_load) * r_ds_on_nominal"),
        inductor_loss=finite_or_null("i_load * i_load * r_l_dcr"),
        switching_loss=finite_or_null(
            f"0.5D * v_in * i_load * {double(SWITCHING_TIME_S)} * f_sw"
        ),
    )
    return derive(
        df, total_loss=finite_or_null("fet_loss + inductor_loss + switching_loss")
    )


def with_wear(
    samples: DataFrame,
    esr_ratio: str = "1",
    capacitance_ratio: str = "1",
    rds_ratio: str = "1",
) -> DataFrame:
    """Scale the design values by the given ratios, so the transforms above model a degraded unit."""
    return derive(
        samples,
        r_c_esr_nominal=f"r_c_esr_nominal * ({esr_ratio})",
        c_capacitance=f"c_capacitance * ({capacitance_ratio})",
        r_ds_on_nominal=f"r_ds_on_nominal * ({rds_ratio})",
    )


def with_rule_label(samples: DataFrame, capacitance_ratio: str = "1") -> DataFrame:
    """Add the measured wear ratios and the ground-truth ``fault_label`` of the first matching rule.

    A component without a probe reading is treated as nominal. The fleet does not log capacitance,
    so callers that have such a column can pass its ratio as a SQL expression.
    """
    df = derive(
        samples,
        esr_ratio="coalesce(esr_internal_truth / r_c_esr_nominal, 1D)",
        rds_ratio="coalesce(r_ds_internal_truth / r_ds_on_nominal, 1D)",
    )
    label_expr = f"""CASE
        WHEN esr_ratio > {double(ESR_RATIO_LIMIT)}
          OR ({capacitance_ratio}) < {double(CAPACITANCE_RATIO_LIMIT)} THEN '{CAPACITOR_FAULT}'
        WHEN rds_ratio > {double(RDS_RATIO_LIMIT)} THEN '{MOSFET_FAULT}'
        WHEN temp_heatsink > {double(TEMP_LIMIT_C)} THEN '{OVERHEAT}'
        ELSE '{NO_FAULT}' END"""
    return derive(df, fault_label=label_expr)
