"""Tests for the cost of a boosting pass, and that its optimizations do not change the trees."""

import numpy as np
import pyarrow as pa
import pytest

from ripplewatch.models import boosting
from ripplewatch.models.baseline import Baseline
from ripplewatch.models.boosting import GradientBoostingTrainer
from ripplewatch.operators.features import feature_names

N_ROWS = 3000


@pytest.fixture(scope="module")
def labelled(spark):
    """Synthetic features. The first feature is 0 in 90% of rows; the remaining rows are faulty."""
    values = np.random.default_rng(0).normal(size=(18, N_ROWS))
    seq = np.arange(N_ROWS)
    values[0] = seq % 10 == 0
    labels = np.where(
        values[0] == 0, "sound", np.where(values[1] > values[2], "hot", "worn")
    )
    keys = {"run_id": seq // 100, "seq": seq, "fault_label": labels}
    return spark.createDataFrame(pa.table(keys | dict(zip(feature_names(), values))))


@pytest.fixture(scope="module")
def trainer(labelled):
    return GradientBoostingTrainer(
        Baseline.for_training(labelled), n_rounds=3, max_depth=3, n_bins=16
    )


def test_histograms_are_computed_only_for_smaller_child(labelled, trainer, monkeypatch):
    hessians, original_summed = [], boosting._summed

    def sum_and_record_hessians(arrays):
        if (total := original_summed(arrays)).ndim == 4:
            hessians.append(total[:, 1, 0].sum(axis=1))
        return total

    monkeypatch.setattr(boosting, "_summed", sum_and_record_hessians)
    trainer.fit(labelled, {trainer.n_rounds: 1})
    # In the first round all rows have the same hessian.
    root_hessians, child_hessians, _ = hessians
    assert list(child_hessians * 10) == list(root_hessians)


def test_trees_are_independent_of_block_size(labelled, trainer, monkeypatch):
    single_block_model = trainer.fit(labelled)
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 70)
    monkeypatch.setattr(boosting, "FEW_ROWS_PER_CORE", 1)
    assert trainer.fit(labelled).nodes.equals(single_block_model.nodes)


def test_histograms_are_exact_for_full_block_of_max_hessians():
    n_rows = boosting.BLOCK_ROWS
    bins = np.full((3, n_rows), 255, np.uint8)
    cohorts = np.zeros(n_rows, np.uint16)
    block = bins, cohorts, np.zeros(1, np.uint8), np.zeros((2, 1))
    (histogram,) = boosting._compute_histograms(
        block, [], [boosting._Tree(0)], n_bins=256
    )
    assert (
        histogram[:, :, 255].T.tolist()
        == [[-n_rows * 2**19, n_rows * 2**19, n_rows]] * 3
    )
    assert not histogram[:, :, :255].any()
