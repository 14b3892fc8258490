"""Segment detection for runs, stuck sensors, overtemperature episodes and incidents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from ripplewatch.functions.columns import derive, name_at
from ripplewatch.operators.electrical import TEMP_LIMIT_C
from ripplewatch.operators.monitor import FAULT
from ripplewatch.operators.series import POSITION, SeriesAggregate, Series
from ripplewatch.operators.stretches import (
    Measure,
    find_constant_segments,
    summarize_segments,
)
from ripplewatch.schema import SENSORS
from ripplewatch.sources.storage import materialize


def runs(series: Series) -> DataFrame:
    """Return one numbered row per run. A new run starts whenever ``elapsed_s`` does not increase."""
    segments = summarize_segments(
        series,
        value="elapsed_s",
        breaks="{current} <= {previous}",
        measures={
            "started_s": ("min", "elapsed_s"),
            "ended_s": ("max", "elapsed_s"),
            "ripple_sum": ("sum", "v_ripple_pkpk"),
            "n_ripples": ("sum", "int(v_ripple_pkpk IS NOT NULL)"),
            "max_temp": ("max", "temp_heatsink"),
        },
    )
    # A stuck clock makes every sample its own run, so a device can have as many runs as rows.
    run_series = Series.split(materialize(segments), series.keys, ["first_seq"])
    return run_series.with_along(run_no=POSITION).rows.selectExpr(
        *series.keys,
        "run_no",
        "first_seq",
        "last_seq",
        "n_samples",
        "ended_s - started_s AS duration_s",
        "try_divide(ripple_sum, n_ripples) AS mean_ripple",
        "max_temp",
    )


def with_run_numbers(series: Series) -> Series:
    """Add ``run_no`` to every sample, matching the numbering of :func:`runs`."""
    prev_elapsed = SeriesAggregate(
        "max", "IF(elapsed_s IS NULL, NULL, struct(seq, elapsed_s))", "earlier"
    )
    flagged = series.with_along(_before=prev_elapsed)
    flagged = flagged.derive(_restarts="int((elapsed_s <= _before.elapsed_s) <=> true)")
    numbered = flagged.with_along(run_no=SeriesAggregate("sum", "_restarts", "earlier"))
    numbered = numbered.derive(run_no="run_no + _restarts")
    return numbered.apply(lambda df: df.drop("_before", "_restarts"))


def find_stuck_spans(
    series: Series, min_length: int, sensors: Sequence[str] = SENSORS
) -> DataFrame:
    """Return one row per segment of at least ``min_length`` identical readings from one sensor."""
    return find_constant_segments(series, sensors, min_length).selectExpr(
        *series.keys,
        f"{name_at(sensors, 'column_no')} AS sensor",
        "first_seq",
        "last_seq",
        "n_samples",
        "value AS stuck_value",
    )


def find_overtemp_episodes(
    series: Series, limit: float = TEMP_LIMIT_C, **extra_measures: Measure
) -> DataFrame:
    """Return one row per segment above the temperature limit, ignoring null readings."""
    episodes = summarize_segments(
        series.where("temp_heatsink IS NOT NULL"),
        value=f"temp_heatsink > {limit}",
        # Bitwise NOT reverses the order of seq, so ties resolve to the earliest peak.
        measures={
            "peak": ("max", "struct(temp_heatsink AS temp, ~seq AS reversed_seq)"),
            **extra_measures,
        },
        keep=f"peak.temp > {limit}",
    )
    return episodes.selectExpr(
        *series.keys,
        "first_seq",
        "last_seq",
        "n_samples",
        "peak.temp AS peak_temp",
        "~peak.reversed_seq AS peak_seq",
        "is_open",
        *extra_measures,
    )


def find_incidents(
    verdicts: Series, fault_types: Sequence[str], **extra_measures: Measure
) -> DataFrame:
    """Return one row per fault segment. Ties for the main fault follow the ``fault_types`` order."""
    return segments_to_incidents(
        find_verdict_segments(verdicts, fault_types, **extra_measures),
        verdicts.keys,
        *extra_measures,
    )


def find_verdict_segments(
    verdicts: Series,
    fault_types: Sequence[str],
    keep: str = "is_fault",
    **extra_measures: Measure,
) -> DataFrame:
    """Return fault and non-fault segments matching ``keep``, with fault type counts in ``tallies``."""
    fault_type_array = lit(list(fault_types))
    indexed = verdicts.apply(
        lambda df: df.withColumn(
            "type_no", array_position(fault_type_array, col("fault_type"))
        )
    )
    type_counts = {
        f"n_type_{i}": ("sum", f"int(type_no <=> {i})")
        for i in range(1, len(fault_types) + 1)
    }
    segments = summarize_segments(
        indexed,
        value=f"status = '{FAULT}'",
        measures={
            "is_fault": ("max", f"status = '{FAULT}'"),
            "worst_score": ("min", "anomaly_score"),
            "last_rul": ("last", "rul_prediction"),
            **type_counts,
            **extra_measures,
        },
        keep=keep,
    )
    segments = derive(segments, tallies=f"array({', '.join(type_counts)})")
    return segments.withColumn("fault_types", fault_type_array).drop(*type_counts)


def segments_to_incidents(
    fault_segments: DataFrame, keys: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Reduce fault segments from :func:`find_verdict_segments` to their most frequent fault type."""
    most_frequent_index = "int(array_position(tallies, array_max(tallies)))"
    return fault_segments.selectExpr(
        *keys,
        "first_seq",
        "last_seq",
        "n_samples",
        f"element_at(fault_types, {most_frequent_index}) AS main_fault_type",
        "worst_score",
        "last_rul",
        "is_open",
        *extra_cols,
    )
