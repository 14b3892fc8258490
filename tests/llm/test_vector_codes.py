"""Test pivot-based nearest-neighbor search and product quantization against brute force."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ripplewatch.llm import jobs
from ripplewatch.llm.laesa import (
    nearest_entries,
    pivot_distances,
    select_farthest_pivots,
)
from ripplewatch.llm.vector_codes import Codebooks, ProductQuantizer
from tests.llm.corpus import documents, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def all_distances(points, entries):
    return ((points[:, None] - entries) ** 2).sum(axis=2)


def search(points, entries, n_pivots):
    pivots = select_farthest_pivots(entries, n_pivots)
    point_distances = pivot_distances(points, pivots)
    entry_distances = pivot_distances(entries, pivots)
    return nearest_entries(points, point_distances, entries, entry_distances)


def brute_force_quantize(vectors, n_entries=256):
    """Return the codes, quantization errors and codebooks for vectors already sorted by ID."""
    int_vectors = np.array(
        [[math.floor(1024 * x) for x in vector] for vector in vectors]
    )
    codes, errors, codebooks = [], 0, []
    for subvectors in np.split(int_vectors, 4, axis=1):
        entries = subvectors[:n_entries].copy()
        for _ in range(4):
            assignments = all_distances(subvectors, entries).argmin(axis=1)
            for index in set(assignments):
                entries[index] = subvectors[assignments == index].sum(axis=0) // sum(
                    assignments == index
                )
        distances = all_distances(subvectors, entries)
        codes.append(distances.argmin(axis=1))
        errors += distances.min(axis=1)
        codebooks.append(entries)
    return (
        [bytes(map(int, code)) for code in zip(*codes)],
        errors.tolist(),
        np.stack(codebooks),
    )


def assert_job_matches_brute_force(spark, data_dir, valid_rows):
    codes, errors, codebooks = brute_force_quantize(
        [vector for _, vector, _ in valid_rows]
    )
    error_by_label = Counter()
    for (_, _, label), error in zip(valid_rows, errors):
        error_by_label[label] += error
    digest = hashlib.sha256(",".join(map(str, codebooks.flat)).encode()).hexdigest()
    assert sorted(jobs.vector_codes(spark, data_dir).collect()) == [
        (vec_id, code.hex(), error, error_by_label[label], digest)
        for (vec_id, _, label), code, error in zip(valid_rows, codes, errors)
    ]


@given(
    st.integers(0, 2**32),
    st.integers(1, 4),
    st.sampled_from([1, 3, 2**27]),
    st.integers(1, 5),
)
@settings(deadline=None)
def test_search_is_exact_with_ties_and_distant_pivots(seed, n_dims, scale, n_pivots):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-1, 2, (60, n_dims)) * scale + rng.integers(
        -2, 3, (60, n_dims)
    )
    points, entries = vectors[:40], vectors[40:]
    result = search(points, entries, n_pivots)
    distances = all_distances(points, entries)
    assert result.index.tolist() == distances.argmin(axis=1).tolist()
    assert result.squared_distance.tolist() == distances.min(axis=1).tolist()


def test_pivot_bounds_prune_most_distance_evaluations():
    points = np.random.default_rng(0).integers(-500, 500, (5000, 4))
    result = search(points[256:], points[:256], n_pivots=16)
    assert (
        result.index.tolist()
        == all_distances(points[256:], points[:256]).argmin(axis=1).tolist()
    )
    assert result.n_evaluations.mean() < 4


def test_job_matches_brute_force(spark, medium_dir):
    embeddings_df = jobs.read_corpus_table(spark, medium_dir, "embeddings")
    valid_rows = (
        embeddings_df.select("vec_id", "embedding", "label").sort("vec_id").collect()
    )
    assert_job_matches_brute_force(spark, medium_dir, valid_rows)


def test_drops_invalid_vectors_and_groups_null_labels(cramped, tmp_path):
    rng = np.random.default_rng(1)
    vectors = (rng.integers(-3, 3, (400, 8)) / 2048).tolist()
    valid_rows = [
        (i - 9, vector, [None, 7, 7, i][i % 4]) for i, vector in enumerate(vectors)
    ]
    non_finite_vectors = [
        [x, *vectors[0][1:]] for x in (None, math.nan, math.inf, -math.inf)
    ]
    invalid_rows = [
        (-99, vector, 7)
        for vector in [None, [], [1.0] * 4, [1.0] * 7, *non_finite_vectors]
    ]
    embeddings_df = with_conflicting_columns(
        documents(cramped, invalid_rows + valid_rows[::-1], EMBEDDINGS_SCHEMA)
    )
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert_job_matches_brute_force(cramped, str(tmp_path), valid_rows)


def test_compress_and_decode_handle_duplicate_ids_null_ids_and_extra_columns(spark):
    vectors = np.random.default_rng(2).integers(-512, 512, (30, 4)) / 512
    ordered_vectors = [*sorted(vectors[:4].tolist() * 2), *vectors[4:].tolist()]
    ids = [0] * 8 + [*range(1, 25), None, None]
    embeddings_df = with_conflicting_columns(
        documents(spark, zip(ids, ordered_vectors, range(34)), EMBEDDINGS_SCHEMA)
    )
    embeddings_df = embeddings_df.withColumns(
        {name: embeddings_df.label for name in ("row", "parts", "code")}
    )
    encoded_df, codebooks = ProductQuantizer(n_entries=5).compress(
        embeddings_df.repartition(3)
    )
    codes, errors, entries = brute_force_quantize(ordered_vectors, n_entries=5)
    rows = (
        encoded_df.withColumn("decoded", codebooks.decode(spark, "code"))
        .sort("label")
        .collect()
    )
    assert [(row.vec_id, row.code, row.error) for row in rows] == list(
        zip(ids, codes, errors)
    )
    assert all(row.parts == row.label and row["odd.name"] == "odd.name" for row in rows)
    np.testing.assert_array_equal(codebooks.entries, entries)
    residuals = (np.array([row.decoded for row in rows]) - ordered_vectors) * 1024 - 0.5
    assert (residuals**2).sum(axis=1).tolist() == errors


def test_saved_codebooks_encode_new_vectors_by_nearest_entry(
    spark, small_dir, tmp_path
):
    encoded_row = jobs.vector_codes(spark, small_dir, output_dir=str(tmp_path)).first()
    codebooks_df = spark.read.parquet(str(tmp_path / "codebooks.parquet"))
    codebooks = Codebooks.from_table(codebooks_df)
    components = ",".join(map(str, codebooks.entries.flat))
    assert (
        hashlib.sha256(components.encode()).hexdigest() == encoded_row.codebooks_sha256
    )

    int_vectors = np.random.default_rng(3).integers(
        -300, 300, (40, codebooks.entries[:, 0].size)
    )
    invalid_vectors = [None, [], [0.5] * 4, [math.nan] * int_vectors.shape[1]]
    rows = [
        (i, vector, 0)
        for i, vector in enumerate([*(int_vectors / 1024).tolist(), *invalid_vectors])
    ]
    encoded_df = codebooks.encode(
        with_conflicting_columns(documents(spark, rows, EMBEDDINGS_SCHEMA))
    ).sort("vec_id")
    distances = np.stack(
        [*map(all_distances, np.split(int_vectors, 4, axis=1), codebooks.entries)], 1
    )
    assert [(list(row.code), row.error) for row in encoded_df.collect()] == [
        (entry_distances.argmin(1).tolist(), entry_distances.min(1).sum())
        for entry_distances in distances
    ]
    with pytest.raises(ValueError, match="smaller scale"):
        codebooks.encode(
            documents(spark, [(1, [1e30] * int_vectors.shape[1], 0)], EMBEDDINGS_SCHEMA)
        )
    with pytest.raises(ValueError, match="each part"):
        Codebooks.from_table(codebooks_df.where("part_no != 1"))


def test_handles_empty_input_and_rejects_overflowing_values(spark, tmp_path):
    documents(spark, [], EMBEDDINGS_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert jobs.vector_codes(spark, str(tmp_path)).collect() == []
    with pytest.raises(ValueError, match="smaller scale"):
        ProductQuantizer().compress(
            documents(spark, [(1, [1e30] * 4, 0)], EMBEDDINGS_SCHEMA)
        )
