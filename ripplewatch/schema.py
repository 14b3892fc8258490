"""Column names and declared schemas of the input tables."""

from collections.abc import Sequence

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SENSORS = ("v_out", "i_load", "v_ripple_pkpk", "temp_heatsink")
GROUND_TRUTH_COLUMNS = ("esr_internal_truth", "r_ds_internal_truth")
CHART_COLUMNS = ("elapsed_s", "v_in", *SENSORS)
READING_COLUMNS = (*CHART_COLUMNS, *GROUND_TRUTH_COLUMNS)

# Nominal component values of the standard 24 V to 12 V converter, in SI units and degrees Celsius.
DESIGN_DEFAULTS = {
    "l_inductance": 100e-6,
    "c_capacitance": 470e-6,
    "r_l_dcr": 0.05,
    "r_c_esr_nominal": 0.05,
    "r_ds_on_nominal": 0.02,
    "f_sw": 100e3,
    "v_diode": 0.7,
    "r_thermal": 5.0,
    "c_thermal": 10.0,
    "t_ambient": 25.0,
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong data type."""


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_READING_TYPES = dict.fromkeys(READING_COLUMNS, DoubleType())
_BENCH_RUNS_SCHEMA = _schema(
    run_id=LongType(), seq=LongType(), **_READING_TYPES, fault_label=StringType()
)

TABLE_SCHEMAS = {
    "telemetry": _schema(
        ingest_id=LongType(),
        device_id=LongType(),
        seq=LongType(),
        sampled_at=TimestampNTZType(),
        received_at=TimestampNTZType(),
        **_READING_TYPES,
        duty_cycle=DoubleType(),
    ),
    "devices": _schema(
        device_id=LongType(),
        site=StringType(),
        **dict.fromkeys(DESIGN_DEFAULTS, DoubleType()),
    ),
    "healthy_runs": _BENCH_RUNS_SCHEMA,
    "fault_runs": _BENCH_RUNS_SCHEMA,
    "life_samples": _schema(
        life_id=LongType(),
        cycle_id=LongType(),
        seq=LongType(),
        logged_at=TimestampNTZType(),
        **_READING_TYPES,
    ),
    "csv_files": _schema(
        file_id=LongType(),
        device_id=LongType(),
        file_name=StringType(),
        uploaded_at=TimestampNTZType(),
        csv_text=StringType(),
    ),
    "model_scaler": _schema(
        feature_name=StringType(),
        feature_no=IntegerType(),
        feature_mean=DoubleType(),
        feature_scale=DoubleType(),
        window_size=IntegerType(),
    ),
    "model_nodes": _schema(
        node_id=LongType(),
        model_name=StringType(),
        tree_id=LongType(),
        class_name=StringType(),
        node_depth=IntegerType(),
        is_leaf=BooleanType(),
        feature_name=StringType(),
        threshold=DoubleType(),
        left_id=LongType(),
        right_id=LongType(),
        n_samples=LongType(),
        leaf_value=DoubleType(),
        baseline_id=StringType(),
    ),
    "model_detector": _schema(subsample_size=LongType(), score_offset=DoubleType()),
    "model_labels": _schema(fault_label=StringType(), class_index=IntegerType()),
    "model_regimes": _schema(
        feature_name=StringType(),
        feature_no=IntegerType(),
        feature_mean=DoubleType(),
        feature_scale=DoubleType(),
        centres=ArrayType(DoubleType()),
    ),
}


def get_table_schema(table: str, columns: Sequence[str] | None = None) -> StructType:
    """Return the declared schema of ``table``, restricted to ``columns`` if given."""
    schema = TABLE_SCHEMAS[table]
    return schema if columns is None else StructType([schema[name] for name in columns])


def validate_schema(actual: StructType, expected: StructType, source: str) -> None:
    """Raise :class:`SchemaError` listing every expected column that is missing or mistyped."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    errors = [
        f"{field.name} must be {field.dataType.simpleString()}"
        f" but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")
