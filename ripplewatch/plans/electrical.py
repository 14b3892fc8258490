"""Jobs that compare measurements with converter designs: labels, expected values, losses, wear."""

from pyspark.sql import DataFrame, SparkSession

from ripplewatch.functions.columns import derive, aliased_columns
from ripplewatch.functions.numeric import double, finite_or_null
from ripplewatch.operators.deliveries import SAMPLE_KEYS
from ripplewatch.operators.electrical import (
    RDS_RATIO_LIMIT,
    SAMPLE_PERIOD_S,
    wear_state_sql,
    with_estimated_esr,
    with_estimated_rds,
    with_expected_ripple,
    with_expected_voltage,
    with_losses,
    with_device_attributes,
    with_rule_label,
)
from ripplewatch.operators.load_steps import SIDE_SAMPLES, detect_load_steps
from ripplewatch.operators.ordering import exact_quantile
from ripplewatch.operators.thermal import compute_heat_budgets
from ripplewatch.plans.inputs import (
    NOMINAL_RESISTANCES,
    load_fleet_samples,
    load_fleet_series,
    register,
)
from ripplewatch.schema import GROUND_TRUTH_COLUMNS

_OPERATING_POINT_COLUMNS = ("v_in", "i_load", "duty_cycle")
_CIRCUIT_COLUMNS = (
    "l_inductance",
    "c_capacitance",
    "r_l_dcr",
    *NOMINAL_RESISTANCES,
    "f_sw",
)


def _load_samples_with_design(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    samples = load_fleet_samples(spark, data_dir, *columns)
    return with_device_attributes(
        samples, register(spark, data_dir, "site", *_CIRCUIT_COLUMNS)
    )


def rule_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sample a ground-truth label from probed wear and measured temperature."""
    labelled = with_rule_label(
        _load_samples_with_design(
            spark, data_dir, "temp_heatsink", *GROUND_TRUTH_COLUMNS
        )
    )
    return labelled.select(*SAMPLE_KEYS, "esr_ratio", "rds_ratio", "fault_label")


def expected_voltage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each output voltage with the expected value for a new converter of that design."""
    samples = with_expected_voltage(
        _load_samples_with_design(spark, data_dir, *_OPERATING_POINT_COLUMNS, "v_out")
    )
    return samples.select(*SAMPLE_KEYS, "duty", "v_expected", "v_out_ratio")


def expected_ripple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ripple reading with the expected value for a new capacitor of that design."""
    samples = with_expected_ripple(
        _load_samples_with_design(
            spark, data_dir, *_OPERATING_POINT_COLUMNS, "v_ripple_pkpk"
        )
    )
    return samples.select(
        *SAMPLE_KEYS, "ripple_current", "ripple_expected", "ripple_ratio"
    )


def power_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each sample's design loss into MOSFET conduction, inductor and switching loss."""
    samples = with_losses(
        _load_samples_with_design(spark, data_dir, *_OPERATING_POINT_COLUMNS)
    )
    return samples.select(
        *SAMPLE_KEYS, "fet_loss", "inductor_loss", "switching_loss", "total_loss"
    )


def daily_energy_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute output energy, energy loss and efficiency per site and day."""
    samples = with_losses(
        _load_samples_with_design(
            spark, data_dir, *_OPERATING_POINT_COLUMNS, "v_out", "received_at"
        )
    )
    samples = derive(
        samples,
        p_out=finite_or_null("v_out * i_load"),
        received_on="to_date(received_at)",
    )
    aggs = aliased_columns(
        n_devices="count(DISTINCT device_id)",
        n_samples="count(*)",
        output_joules=f"{double(SAMPLE_PERIOD_S)} * sum(p_out)",
        loss_joules=f"{double(SAMPLE_PERIOD_S)} * sum(total_loss)",
    )
    valid_samples = samples.where("p_out IS NOT NULL AND total_loss IS NOT NULL")
    return derive(
        valid_samples.groupBy("site", "received_on").agg(*aggs),
        efficiency="try_divide(output_joules, output_joules + loss_joules)",
    )


def capacitor_wear_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each capacitor's daily wear from ripple, without requiring probe measurements.

    The daily estimate is the exact median, which is robust to spikes.
    """
    columns = (*_OPERATING_POINT_COLUMNS, "v_ripple_pkpk", "received_at")
    samples = with_estimated_esr(_load_samples_with_design(spark, data_dir, *columns))
    return derive(
        _aggregate_daily_wear(samples, "esr", "r_c_esr_nominal"),
        wear_state=wear_state_sql("esr_ratio"),
    )


def mosfet_wear_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each MOSFET's daily wear from the voltage droop under heavy load.

    MOSFET wear shifts the output voltage less than a load change does, so the anomaly detector
    rarely flags it. The estimate uses the circuit equation instead.
    """
    samples = _load_samples_with_design(
        spark, data_dir, *_OPERATING_POINT_COLUMNS, "v_out", "received_at"
    )
    daily_wear = _aggregate_daily_wear(
        with_estimated_rds(samples), "rds", "r_ds_on_nominal"
    )
    return derive(daily_wear, is_degraded=f"rds_ratio > {double(RDS_RATIO_LIMIT)}")


def _aggregate_daily_wear(rows: DataFrame, part: str, nominal_col: str) -> DataFrame:
    """Compute the median ``<part>_estimate`` per device and day, and its ratio to nominal."""
    dated = derive(rows, received_on="to_date(received_at)")
    medians = exact_quantile(
        dated, ["device_id", "received_on", nominal_col], f"{part}_estimate", 0.5
    )
    return medians.selectExpr(
        "device_id",
        "received_on",
        "n_values AS n_samples",
        f"quantile AS {part}_estimate",
        f"quantile / {nominal_col} AS {part}_ratio",
    )


def heat_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each device's daily heat budget to detect cooling failures below the temperature limit.

    In a healthy converter, dissipated plus stored heat equals the power loss. ``unexplained_w`` is
    the excess, caused by degraded cooling or by extra loss in a worn component. ``uncertainty_w``
    is its standard error, and ``is_overheating`` flags an excess significantly above the tolerance
    for a healthy unit.
    """
    columns = (*_OPERATING_POINT_COLUMNS, "temp_heatsink", "elapsed_s", "received_at")
    devices = register(
        spark, data_dir, *_CIRCUIT_COLUMNS, "r_thermal", "c_thermal", "t_ambient"
    )
    samples = with_losses(
        with_device_attributes(load_fleet_samples(spark, data_dir, *columns), devices)
    )
    dated = derive(samples, received_on="to_date(received_at)")
    return compute_heat_budgets(dated, ["device_id", "received_on"])


def load_step_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the voltage droop across each load step; rising resistance indicates MOSFET wear."""
    series = load_fleet_series(
        spark, data_dir, "v_out", "i_load", overlap=2 * SIDE_SAMPLES - 1
    )
    return detect_load_steps(series)
