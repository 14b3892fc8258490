"""Tests that the k-nearest-neighbor join matches a brute-force search."""

import numpy as np
import pytest

from ripplewatch.operators import neighbors
from ripplewatch.operators.features import LIFE_FEATURES
from ripplewatch.operators.neighbors import find_nearest_neighbors
from ripplewatch.plans.lives import similar_cycles
from ripplewatch.session import create_local_dataframe
from tests.helpers import SqlResults, collect_sorted

random = np.random.default_rng(5)
CANDIDATES = {
    "heavy tails": random.standard_cauchy((900, 3)),
    "mostly one point": np.vstack([np.ones((600, 3)), random.normal(size=(200, 3))]),
    "on a coarse grid": random.integers(0, 4, (500, 3)) * np.array([1.0, 1.0, 0.0]),
    "fewer than wanted": random.normal(size=(2, 3)),
    "none": np.empty((0, 3)),
}
QUERIES = np.vstack([random.normal(size=(60, 3)), np.ones((40, 3)), [[1e6, -1e6, 0]]])


def _distances(queries, candidates):
    return np.linalg.norm(queries[:, None] - candidates, axis=2)


@pytest.mark.parametrize("shape", CANDIDATES)
def test_nearest_neighbors_match_brute_force(cramped, monkeypatch, shape):
    monkeypatch.setattr(neighbors, "QUERIES_PER_TASK", 15)
    queries_df, candidates_df = (
        create_local_dataframe(
            cramped,
            [(i, *point) for i, point in enumerate(points)],
            "no long, x double, y double, z double",
        )
        for points in (QUERIES, CANDIDATES[shape])
    )
    neighbors_df = find_nearest_neighbors(
        queries_df, candidates_df, ["x", "y", "z"], k=3, cell_points=10
    )
    rows = collect_sorted(
        neighbors_df.selectExpr(
            "query.no AS query", "neighbor_no", "neighbor.no", "distance"
        )
    )

    distances = _distances(QUERIES, CANDIDATES[shape])
    np.testing.assert_allclose(
        [row[3] for row in rows], np.sort(distances)[:, :3].ravel()
    )
    np.testing.assert_allclose(
        [row[3] for row in rows], [distances[row[0], row[2]] for row in rows]
    )
    assert len({(row[0], row[2]) for row in rows}) == len(rows)


@pytest.mark.parametrize("data", ["medium_dir", "rough_dir"])
def test_similar_cycles_returns_nearest_training_cycles(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = SqlResults(data_dir)
    cycles = (
        expected["cycle_features"]
        .to_pandas()
        .dropna()
        .merge(expected["life_split"].to_pandas())
    )
    cycles = cycles.set_index(["life_id", "cycle_id"]).sort_index()
    train, holdout = (
        cycles[cycles.split == split][list(LIFE_FEATURES)]
        for split in ("train", "holdout")
    )
    scaled = [
        ((features - train.mean()) / train.std(ddof=0)).to_numpy()
        for features in (holdout, train)
    ]

    actual = (
        similar_cycles(spark, data_dir)
        .toPandas()
        .sort_values(["life_id", "cycle_id", "neighbor_no"])
    )
    np.testing.assert_allclose(
        actual.distance, np.sort(_distances(*scaled))[:, :5].ravel(), atol=1e-9
    )
    neighbor_cycles = cycles.loc[
        list(zip(actual.neighbor_life_id, actual.neighbor_cycle_id))
    ]
    assert set(neighbor_cycles.split) == {"train"}
    assert list(neighbor_cycles.rul) == list(actual.neighbor_rul)
