"""Operating regimes: k-means clusters of standardized sensor readings."""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from ripplewatch.functions.columns import derive, aliased_columns
from ripplewatch.functions.numeric import double
from ripplewatch.models.base import repartition_deterministically
from ripplewatch.models.baseline import Baseline, column_statistics
from ripplewatch.models.stages import Setting, Trained, Trainer
from ripplewatch.models.store import read_settings, write_settings
from ripplewatch.schema import SENSORS
from ripplewatch.session import run_concurrently
from ripplewatch.sources.storage import Folder, cached

CENTRE_DECIMALS = 8


@dataclass(eq=False)
class Regimes(Trained):
    """Model that adds each sample's nearest ``regime`` and ``squared_distance`` to its centre."""

    baseline: Baseline
    centres: np.ndarray

    def _transform(self, dataset: DataFrame) -> DataFrame:
        z_scores = self.baseline.z_scores().values()
        distance_exprs = (
            " + ".join(
                f"pow({z} - {double(coord)}, 2)" for z, coord in zip(z_scores, centre)
            )
            for centre in self.centres
        )
        return derive(
            derive(dataset, _distances=f"array({', '.join(distance_exprs)})"),
            regime="int(array_position(_distances, array_min(_distances)) - 1)",
            squared_distance="array_min(_distances)",
        ).drop("_distances")

    def describe(self, clustered_df: DataFrame) -> DataFrame:
        """Return each regime's sample count and centre in sensor units from transformed samples."""
        unscaled_centres = self.centres * self.baseline.scales + self.baseline.means
        centre_exprs = {
            sensor: f"array({', '.join(map(double, values))})[regime]"
            for sensor, values in zip(self.baseline.features, unscaled_centres.T)
        }
        return clustered_df.groupBy("regime").agg(
            *aliased_columns(n_samples="count(*)", **centre_exprs)
        )

    def write_tables(self, version: Folder) -> None:
        write_settings(
            version,
            "model_regimes",
            feature_name=list(self.baseline.features),
            feature_no=list(range(len(self.baseline.features))),
            feature_mean=list(self.baseline.means),
            feature_scale=list(self.baseline.scales),
            centres=self.centres.T.tolist(),
        )

    @classmethod
    def read_tables(cls, version: Folder) -> "Regimes":
        rows = sorted(
            read_settings(version, "model_regimes"), key=lambda row: row["feature_no"]
        )
        return cls(
            Baseline.from_rows(rows), np.array([row["centres"] for row in rows]).T
        )


class RegimeTrainer(Trainer):
    """Fits :class:`Regimes` with MLlib on materialized or cached samples with no missing sensors.

    k-means can converge to a poor local optimum, so the best of several runs is kept. Runs use
    random initialization because MLlib's default favours outliers and tends to waste a cluster on
    a few spikes.
    """

    n_regimes = Setting(4, "the number of clusters")
    n_starts = Setting(4, "how many times to start afresh")
    seed = Setting(42, "the seed of the first start")
    row_keys = Setting(("device_id", "seq"), "the columns that identify a row")

    def _fit(self, dataset: DataFrame) -> Regimes:
        settings = self.settings
        samples_df = repartition_deterministically(
            dataset, settings.row_keys, "there are no samples to cluster"
        )
        baseline = Baseline.from_rows(column_statistics(dataset, SENSORS).collect())
        assembler = VectorAssembler(inputCols=list(SENSORS), outputCol="features")
        features_df = assembler.transform(baseline.standardize(samples_df)).select(
            "features"
        )

        def fit_kmeans(seed: int) -> tuple[float, list]:
            kmeans = KMeans(
                k=settings.n_regimes, initMode="random", maxIter=100, tol=1e-3
            )
            model = kmeans.setSeed(seed).fit(features_df)
            # Round off floating-point noise, which depends on task completion order.
            centres = np.round(model.clusterCenters(), CENTRE_DECIMALS)
            return float(np.float32(model.summary.trainingCost)), sorted(
                centres.tolist()
            )

        seeds = range(settings.seed, settings.seed + settings.n_starts)
        with cached(features_df):
            results = run_concurrently(
                dataset.sparkSession, *(partial(fit_kmeans, seed) for seed in seeds)
            )
        _, centres = min(results)
        return Regimes(baseline, np.array(centres))
