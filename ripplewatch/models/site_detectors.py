"""Per-site anomaly detectors, stored as DataFrames to scale to any number of sites."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields
from functools import partial
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc
from pyspark.sql.types import StructType

from ripplewatch.functions.columns import derive, aliased_columns
from ripplewatch.models.base import as_matrix
from ripplewatch.models.baseline import column_statistics, round_statistics
from ripplewatch.models.detector import (
    ANOMALY_FLAG_SQL,
    IsolationForest,
    compute_raw_scores,
)
from ripplewatch.models.forest import MAX_NODES, Forest
from ripplewatch.operators.features import feature_names
from ripplewatch.operators.joins import SHARD_COLUMN, cogroup_in_shards, lookup_join
from ripplewatch.operators.ordering import exact_quantile
from ripplewatch.session import run_concurrently
from ripplewatch.sources.storage import Folder, materialize

FEATURES = feature_names()
ROWS_PER_SHARD = 32_768
MAX_BROADCAST_SITES = 64
# Input batches interleave several sites, so each task buffers this many rows before scoring.
MIXED_ROWS = 131_072


@dataclass(frozen=True)
class SiteDetectors:
    """Baselines, tree nodes and score offsets for all sites, as DataFrames keyed by ``site``."""

    scaler: DataFrame
    nodes: DataFrame
    offsets: DataFrame

    def score(self, features: DataFrame, row_keys: Sequence[str]) -> DataFrame:
        """Score each row with its site's detector. ``features`` must be materialized or cached.

        Replaces the feature columns with ``has_model``, ``anomaly_score`` and ``anomaly_flag``.
        The score and flag are null for sites without a detector.
        """
        scaled_df = _standardize_by_site(features, self.scaler, row_keys)
        return self._flagged(
            _compute_raw_scores(scaled_df, self.nodes, row_keys), row_keys
        )

    def _flagged(self, raw_scores_df: DataFrame, row_keys: Sequence[str]) -> DataFrame:
        scored_df = derive(
            lookup_join(raw_scores_df, self.offsets, ["site"], row_keys, "left"),
            has_model="score_offset IS NOT NULL",
            anomaly_score="raw_score - score_offset",
        )
        return derive(scored_df, anomaly_flag=ANOMALY_FLAG_SQL).drop("score_offset")

    def save(self, folder: Folder) -> None:
        """Write ``site_scaler``, ``site_nodes`` and ``site_offsets``, partitioned by site."""

        def write_table(table_name: str) -> None:
            # Site names are free text, so keep them in the data and partition by an ASCII slug.
            slug_expr = (
                "concat(left(url_encode(site), 60), '-', left(sha2(site, 256), 16))"
            )
            df = derive(getattr(self, table_name), site_folder=slug_expr)
            writer = df.repartition("site_folder").write.partitionBy("site_folder")
            writer.mode("overwrite").parquet(_site_table_path(folder, table_name))

        run_concurrently(
            folder.spark, *(partial(write_table, field.name) for field in fields(self))
        )

    @classmethod
    def load(cls, folder: Folder) -> "SiteDetectors":
        dfs = (
            folder.spark.read.parquet(_site_table_path(folder, field.name))
            for field in fields(cls)
        )
        return cls(*(df.drop("site_folder") for df in dfs))

    @classmethod
    def fit_and_score(
        cls, features: DataFrame, estimator: IsolationForest
    ) -> tuple["SiteDetectors", DataFrame]:
        """Fit a detector on each site's ``is_training`` rows, and :meth:`score` all rows with it.

        Sites with fewer training rows than ``subsample_size`` get no detector.
        """
        stats_df = round_statistics(
            column_statistics(features.where("is_training"), FEATURES, ["site"])
        )
        settings = estimator.settings
        scaler_df = materialize(stats_df.where(f"n_rows >= {settings.subsample_size}"))
        scaled_df = _standardize_by_site(features, scaler_df, settings.row_keys)
        nodes_df = materialize(
            estimator.grow(scaled_df.where("is_training"), FEATURES, "site")
        )
        raw_scores_df = _compute_raw_scores(scaled_df, nodes_df, settings.row_keys)
        training_df = raw_scores_df.where("is_training")
        quantiles_df = exact_quantile(
            training_df, ["site"], "raw_score", settings.contamination
        )
        offsets_df = materialize(
            quantiles_df.selectExpr("site", "quantile AS score_offset")
        )
        detectors = cls(scaler_df, nodes_df, offsets_df)
        return detectors, detectors._flagged(raw_scores_df, settings.row_keys)


def _site_table_path(folder: Folder, table_name: str) -> str:
    return (folder / f"site_{table_name}.parquet").path


def _standardize_by_site(
    features: DataFrame, scaler_df: DataFrame, row_keys: Sequence[str]
) -> DataFrame:
    """Convert features to z-scores against their site's baseline and add its training row count."""
    baseline_expr = (
        "sort_array(collect_list(struct(feature_no, feature_mean, feature_scale)))"
    )
    baselines_df = scaler_df.groupBy("site", "n_rows").agg(
        *aliased_columns(baseline=baseline_expr)
    )
    joined_df = lookup_join(features, baselines_df, ["site"], row_keys, "left")
    z_scores = {
        name: f"({name} - baseline[{i}].feature_mean) / baseline[{i}].feature_scale"
        for i, name in enumerate(FEATURES)
    }
    return derive(joined_df, **z_scores).drop("baseline")


def _compute_raw_scores(
    rows: DataFrame, nodes_df: DataFrame, row_keys: Sequence[str]
) -> DataFrame:
    """Score standardized rows, broadcasting the largest sites' models and sharding the rest.

    Each site's trees are replicated to all of its shards.
    """

    def score_shard(shard: pa.Table, nodes: pa.Table) -> pa.Table:
        forest = (
            Forest.from_table(nodes, FEATURES)
            if nodes.num_rows and shard.num_rows
            else None
        )
        return _score_arrow_table(shard.drop_columns(SHARD_COLUMN), forest)

    rows = rows.drop("n_rows")
    output_schema = derive(rows.drop(*FEATURES), raw_score="double(NULL)").schema
    broadcast_sites = _select_broadcast_sites(rows, nodes_df)
    is_broadcast = col("site").isin(broadcast_sites).eqNullSafe(True)
    non_broadcast_dfs = (df.where(~is_broadcast) for df in (rows, nodes_df))
    shards = cogroup_in_shards(*non_broadcast_dfs, ["site"], row_keys, ROWS_PER_SHARD)
    scores_df = shards.applyInArrow(score_shard, output_schema)
    if broadcast_sites:
        scores_df = scores_df.union(
            _score_with_broadcast(
                rows.where(is_broadcast), nodes_df.where(is_broadcast), output_schema
            )
        )
    return materialize(scores_df)


def _select_broadcast_sites(rows: DataFrame, nodes_df: DataFrame) -> list[str]:
    """Return the largest multi-shard sites whose combined trees fit within ``MAX_NODES``."""
    large_sites_df = rows.groupBy("site").count().where(f"count > {ROWS_PER_SHARD}")
    sizes_df = large_sites_df.join(
        nodes_df.groupBy("site").agg(*aliased_columns(n_nodes="count(*)")), "site"
    )
    top_sites = sizes_df.sort(desc("count"), "site").take(MAX_BROADCAST_SITES)
    cumulative_nodes = accumulate(row.n_nodes for row in top_sites)
    return [
        row.site
        for row, total in zip(top_sites, cumulative_nodes)
        if total <= MAX_NODES
    ]


def _score_with_broadcast(
    rows: DataFrame, nodes_df: DataFrame, output_schema: StructType
) -> DataFrame:
    forests = {
        site: Forest.from_table(nodes, FEATURES)
        for site, nodes in _split_by_site(nodes_df.toArrow())
    }
    broadcast_forests = rows.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(forests)
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forests_by_site = cloudpickle.loads(broadcast_forests.value)
        for table in _coalesce_batches(batches):
            for site, site_rows in _split_by_site(table):
                yield from _score_arrow_table(
                    site_rows, forests_by_site[site]
                ).to_batches()

    return rows.mapInArrow(score_partition, output_schema)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= MIXED_ROWS:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def _split_by_site(table: pa.Table) -> Iterator[tuple[str, pa.Table]]:
    for site in pc.unique(table["site"]):
        yield site.as_py(), table.filter(pc.equal(table["site"], site))


def _score_arrow_table(rows: pa.Table, forest: Forest | None) -> pa.Table:
    scores = pa.nulls(rows.num_rows, pa.float64())
    if forest:
        matrix = as_matrix(rows.select(FEATURES).columns)
        scores = pa.array(
            compute_raw_scores(forest, forest.n_samples[forest.roots[0]], matrix)
        )
    return rows.drop_columns(list(FEATURES)).append_column("raw_score", scores)
