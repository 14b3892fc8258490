"""Baseline means and scales, learned from healthy units and used to standardize features."""

import hashlib
import math
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ripplewatch.functions.columns import derive, name_at, aliased_columns
from ripplewatch.functions.numeric import (
    double,
    population_std,
    standardization_scale,
    stable_mean,
)
from ripplewatch.models.base import ModelError
from ripplewatch.models.stages import Setting, Trained, Trainer
from ripplewatch.models.store import read_settings, write_settings
from ripplewatch.models.versions import Saved
from ripplewatch.operators.features import (
    DEFAULT_WINDOW,
    MODEL_WINDOW,
    extract_features,
    feature_names,
    unpivot_features,
)
from ripplewatch.session import create_local_dataframe
from ripplewatch.sources.storage import Folder, materialize

STATISTICS_PRECISION_BITS = 24

# Column metadata key for the mean and scale used to standardize a feature. Preserved in Parquet.
_STANDARDIZED_BY = "standardized_by"


def column_statistics(
    df: DataFrame, names: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, mean and population standard deviation per key and named column.

    A constant column gets a scale of 1, so standardizing never divides by zero.
    """
    agg_exprs = aliased_columns(
        n_rows="count(*)",
        feature_mean=stable_mean("value"),
        feature_scale=standardization_scale("value"),
    )
    return (
        unpivot_features(df, keys, names)
        .groupBy(*keys, "feature_no")
        .agg(*agg_exprs)
        .selectExpr(
            *keys,
            f"{name_at(names, 'feature_no')} AS feature_name",
            "feature_no",
            "n_rows",
            "feature_mean",
            "feature_scale",
        )
    )


def round_statistics(stats_df: DataFrame) -> DataFrame:
    """Round means and scales to about a ten-millionth of the scale.

    The low-order bits of a floating-point sum depend on row order. Models trained on top of a
    baseline use the rounded statistics so that they are reproducible across runs.
    """
    step = f"pow(2, floor(log2(feature_scale)) - {STATISTICS_PRECISION_BITS})"
    return derive(
        stats_df,
        feature_mean=f"rint(feature_mean / {step}) * {step}",
        feature_scale=f"rint(feature_scale / {step}) * {step}",
    )


def _get_scaling_params(df: DataFrame) -> dict[str, list[float]]:
    """Return the mean and scale of each column standardized by a :class:`FeatureTransformer`."""
    scaled_fields = (field for field in df.schema if _STANDARDIZED_BY in field.metadata)
    return {field.name: field.metadata[_STANDARDIZED_BY] for field in scaled_fields}


def unscale_features(df: DataFrame) -> DataFrame:
    """Convert any standardized feature columns back to their physical units."""
    scaling_params = _get_scaling_params(df).items()
    exprs = {
        name: f"{name} * {double(scale)} + {double(mean)}"
        for name, (mean, scale) in scaling_params
    }
    return derive(df, **exprs) if exprs else df


@dataclass(frozen=True)
class Baseline(Saved):
    """Means and scales for a set of columns, by default the features of one window size."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]
    window: int = MODEL_WINDOW

    @classmethod
    def from_rows(cls, rows: Sequence, window: int = MODEL_WINDOW) -> "Baseline":
        """Build from collected rows of :func:`column_statistics` or of a scaler table."""
        if not rows:
            raise ModelError("there are no complete rows to learn a baseline from")
        rows = sorted(rows, key=lambda row: row["feature_no"])
        fields = ("feature_name", "feature_mean", "feature_scale")
        return cls(*(tuple(row[field] for row in rows) for field in fields), window)

    @classmethod
    def for_training(
        cls, features_df: DataFrame, window: int = MODEL_WINDOW
    ) -> "Baseline":
        """Compute a reproducible baseline from feature rows using :func:`round_statistics`."""
        stats_df = column_statistics(features_df, feature_names(window))
        return cls.from_rows(round_statistics(stats_df).collect(), window)

    @classmethod
    def applied_to(cls, df: DataFrame) -> "Baseline | None":
        """Return the baseline a :class:`FeatureTransformer` used to standardize ``df``, if any."""
        scaling_params = _get_scaling_params(df)
        suffixes = {name.rpartition("_")[2] for name in scaling_params}
        for window in map(int, filter(str.isdigit, suffixes)):
            if scaling_params.keys() >= set(features := feature_names(window)):
                return cls(features, *zip(*map(scaling_params.get, features)), window)
        return None

    @classmethod
    def from_setting(cls, value: "Baseline | Mapping | None") -> "Baseline | None":
        """Convert a parameter value to a baseline, also accepting its serialized mapping form."""
        if isinstance(value, Mapping):
            columns = (tuple(value[name]) for name in ("features", "means", "scales"))
            return cls(*columns, value["window"])
        if not isinstance(value, cls | None):
            raise TypeError(f"{value!r} is not a baseline")
        return value

    @classmethod
    def read_tables(cls, version: Folder) -> "Baseline":
        rows = read_settings(version, "model_scaler")
        baseline = cls.from_rows(rows, rows[0]["window_size"] or MODEL_WINDOW)
        if sorted(baseline.features) != sorted(feature_names(baseline.window)):
            raise ModelError(
                f"the baseline in {version.path} does not list the 18 features"
            )
        if not all(0 < scale < math.inf for scale in baseline.scales):
            raise ModelError(f"the baseline in {version.path} has an unusable scale")
        return baseline

    @property
    def contents(self) -> tuple:
        return astuple(self)

    def write_tables(self, version: Folder) -> None:
        """Write the scaler table unless it exists, as all models in a version share a baseline."""
        if (version / "model_scaler.parquet").exists():
            return
        write_settings(
            version,
            "model_scaler",
            feature_name=list(self.features),
            feature_no=list(range(len(self.features))),
            feature_mean=list(self.means),
            feature_scale=list(self.scales),
            window_size=[self.window] * len(self.features),
        )

    @property
    def id(self) -> str:
        """A content hash stored with saved trees to link them to this baseline."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]

    def z_scores(self, prefix: str = "") -> dict[str, str]:
        """Return z-score SQL for each feature. Use a ``prefix`` like ``"row."`` for a struct."""
        return {
            name: f"({prefix}{name} - {double(mean)}) / {double(scale)}"
            for name, mean, scale in zip(self.features, self.means, self.scales)
        }

    def standardize(self, df: DataFrame) -> DataFrame:
        return derive(df, **self.z_scores())

    def standardize_matrix(
        self, matrix: np.ndarray, names: Sequence[str]
    ) -> np.ndarray:
        """Standardize a ``names``-by-rows matrix and reorder its features to match the baseline."""
        standardized = matrix[[names.index(name) for name in self.features]]
        standardized -= np.array(self.means)[:, None]
        standardized /= np.array(self.scales)[:, None]
        return standardized

    def in_units_of(self, df: DataFrame) -> "Baseline":
        """Adjust this baseline for any scaling already applied to ``df``, to avoid scaling twice."""
        scaling_params = _get_scaling_params(df)
        applied = [scaling_params.get(name, (0.0, 1.0)) for name in self.features]
        means = tuple(
            (mean - shift) / divisor
            for mean, (shift, divisor) in zip(self.means, applied)
        )
        scales = tuple(
            scale / divisor for scale, (_, divisor) in zip(self.scales, applied)
        )
        return replace(self, means=means, scales=scales)


class FeatureTransformer(Trained):
    """Extracts standardized features from logged rows, preserving their other columns.

    Column metadata marks the features as standardized, so models can follow this transformer in a
    pipeline.
    """

    key = Setting("device_id", "the column that tells one series from another")

    def __init__(self, baseline: Baseline, *args, **kwargs):
        super().__init__(*args, **kwargs)
        self.baseline = baseline

    def _transform(self, dataset: DataFrame) -> DataFrame:
        baseline = self.baseline
        df = baseline.standardize(
            extract_features(dataset, self.settings.key, baseline.window)
        )
        scaling_params = zip(baseline.features, baseline.means, baseline.scales)
        metadata = {
            name: {_STANDARDIZED_BY: [mean, scale]}
            for name, mean, scale in scaling_params
        }
        return df.select(
            *(col(f"`{c}`").alias(c, metadata=metadata.get(c)) for c in df.columns)
        )

    def write_tables(self, version: Folder) -> None:
        self.baseline.write_tables(version)

    @classmethod
    def read_tables(cls, version: Folder) -> "FeatureTransformer":
        return cls(Baseline.read_tables(version))

    def deploy(self, folder: Folder) -> None:
        self.baseline.deploy(folder)

    @classmethod
    def load_current(
        cls, folder: Folder, key: str = "device_id"
    ) -> "FeatureTransformer":
        return cls(Baseline.load_current(folder), key)


class FeatureScaler(Trainer):
    """Fits a :class:`FeatureTransformer` on the logged rows of healthy units."""

    window = Setting(DEFAULT_WINDOW, "the number of samples in a frame")
    key = Setting("device_id", "the column that tells one series from another")
    reproducible = Setting(
        False, "whether to round off the bits that depend on the order of rows"
    )

    def _fit(self, dataset: DataFrame) -> FeatureTransformer:
        window = self.settings.window
        key = self.settings.key
        features_df = extract_features(dataset, key, window)
        stats_df = column_statistics(features_df, feature_names(window))
        if self.settings.reproducible:
            stats_df = round_statistics(stats_df)
        return FeatureTransformer(Baseline.from_rows(stats_df.collect(), window), key)


def sigma_clipped_statistics(
    df: DataFrame, names: Sequence[str], n_sigma: float = 3.0, max_rounds: int = 50
) -> DataFrame:
    """Compute each column's mean and scale after iteratively removing outliers (sigma clipping).

    A column's remaining values always form an interval, so each round is a single aggregation over
    the same materialized rows. Columns that have converged are no longer read.
    """
    materialized_df = materialize(df.select(*names))
    bounds = dict.fromkeys(names, (-math.inf, math.inf))
    initial_counts: dict[str, int] = {}
    results = []
    for n_rounds in range(max_rounds + 1):
        if not bounds:
            break
        previous_bounds, bounds = bounds, {}
        for stats in _collect_statistics_within_bounds(
            materialized_df, previous_bounds
        ):
            name, margin = stats.name, n_sigma * stats.std
            initial_counts.setdefault(name, stats.n)
            low = max(stats.low, stats.mean - margin)
            high = min(stats.high, stats.mean + margin)
            if (low, high) == (stats.low, stats.high) or n_rounds == max_rounds:
                results.append(
                    (
                        name,
                        initial_counts[name],
                        stats.n,
                        n_rounds,
                        stats.mean,
                        stats.std or 1.0,
                    )
                )
            else:
                bounds[name] = (low, high)
    return create_local_dataframe(
        df.sparkSession,
        results,
        "feature_name string, n_rows bigint, n_kept bigint, n_rounds int,"
        " feature_mean double, feature_scale double",
    )


def _collect_statistics_within_bounds(
    df: DataFrame, bounds: dict[str, tuple[float, float]]
) -> list:
    names = list(bounds)
    lower_bounds, upper_bounds = (
        f"array({', '.join(map(double, limits))})" for limits in zip(*bounds.values())
    )
    agg_exprs = aliased_columns(
        name=name_at(names, "feature_no"),
        n="count(*)",
        mean=stable_mean("value"),
        std=population_std("value"),
        low="min(value)",
        high="max(value)",
    )
    in_bounds = (
        f"value >= {lower_bounds}[feature_no] AND value <= {upper_bounds}[feature_no]"
    )
    values_df = unpivot_features(df, [], names).where(in_bounds)
    return values_df.groupBy("feature_no").agg(*agg_exprs).collect()
