"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest

from ripplewatch.llm import jobs
from ripplewatch.llm.components import connected_components
from ripplewatch.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_groups,
    near_duplicate_pairs,
)
from ripplewatch.llm.voronoi_join import VoronoiJoin
from ripplewatch.sources.storage import materialize
from tests.helpers import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def shingles(text: str | None) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def all_links(sets: list) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if (n := len(a & b)) and 100 * n >= 80 * len(a | b)
    ]


def find_component_roots(n_nodes: int, links) -> list[int]:
    roots = list(range(n_nodes))
    for a, b in links:
        low, high = sorted((roots[a], roots[b]))
        if low != high:
            roots = [low if root == high else root for root in roots]
    return roots


def expected_groups(texts: list) -> list[tuple[int, int, int]]:
    sets = list(map(shingles, texts))
    roots = find_component_roots(len(sets), all_links(sets))
    return [(i, len(shingle_set), roots[i]) for i, shingle_set in enumerate(sets)]


@pytest.fixture(scope="module")
def texts() -> list:
    """Similarity chains, near-threshold clusters, a shared passage, duplicates and edge cases."""
    rng = random.Random(0)
    words = generate_text(1, 700).split()
    texts = [" ".join(words[start : start + 104]) for start in range(0, 300, 7)]
    texts += [" ".join(words[500:stop]) for stop in (514, 512, 511, 604, 584, 583)]
    for seed in range(4):
        for _ in range(25):
            edited = generate_text(10 + seed, 90).split()
            for _ in range(rng.randint(0, 3)):
                edited[rng.randrange(90)] = rng.choice(["x", "y"])
            texts.append(" ".join(edited))
    texts += [
        f"{generate_text(100 + i, i)} {generate_text(2, 60)}" for i in range(1, 25)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        generate_text(3, 100_000),
        generate_text(3, 90_000),
    ]
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force(cramped, texts):
    docs = documents(cramped, enumerate(texts))
    groups = near_duplicate_groups(docs, join=VoronoiJoin(tile_sets=8))
    assert collect_sorted(
        groups, "doc_id", "n_shingles", "component_id"
    ) == expected_groups(texts)


def test_pairs_match_brute_force_on_distinct_sets(spark, texts):
    sets = list(map(shingles, texts))
    deduplicated = [
        s if sets.index(s) == i else frozenset() for i, s in enumerate(sets)
    ]
    assert collect_sorted(
        near_duplicate_pairs(documents(spark, enumerate(texts)))
    ) == all_links(deduplicated)


@pytest.fixture
def compared(monkeypatch) -> list[str]:
    """Record the regions whose sets are compared pairwise."""
    compared_regions = []
    original_compare = VoronoiJoin._compare

    def spy_compare(join, regions):
        compared_regions.extend(row.region for row in regions.sizes.collect())
        return original_compare(join, regions)

    monkeypatch.setattr(VoronoiJoin, "_compare", spy_compare)
    return compared_regions


def materialize_shingle_sets(spark, sets):
    rows = enumerate(map(sorted, sets))
    return materialize(documents(spark, rows, "node long, shingles array<long>"))


def test_links_edited_copies_to_original_without_pairwise_comparison(spark, compared):
    # Each copy is linked to the original, which comes last, but to hardly any other copy.
    rng, original = random.Random(3), range(100)
    copies = [
        {*rng.sample(original, 90), *range(100 * i, 100 * i + 10)}
        for i in range(1, 999)
    ]
    links = VoronoiJoin().links(materialize_shingle_sets(spark, [*copies, original]))
    assert collect_sorted(links) == [(i, 998) for i in range(998)] and not compared


@pytest.mark.parametrize("every_link", [True, False])
def test_splits_oversized_region_without_losing_links(spark, every_link, compared):
    # The first set contains every element, so all other sets are assigned to its region.
    rng = random.Random(1)
    starts = [60 * (i % 12) + rng.randrange(25) for i in range(240)]
    sets = [
        set(range(800)),
        *(set(range(start, start + rng.randint(38, 42))) for start in starts),
    ]
    join = VoronoiJoin(all_links=every_link, n_pivots=40, tile_sets=30, leaf_tiles=4)
    links = collect_sorted(join.links(materialize_shingle_sets(spark, sets)))
    assert compared and all(region.startswith("0/") for region in compared)
    if every_link:
        assert links == all_links(sets)
    assert find_component_roots(len(sets), links) == find_component_roots(
        len(sets), all_links(sets)
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(40), 40)
    links = [
        *zip(path, path[1:]),
        *((99, node) for node in range(50, 99)),
        (45, 45),
        (99, 50),
    ]
    expected = [
        pair
        for pair in enumerate(find_component_roots(100, links))
        if pair[0] != pair[1]
    ]
    assert (
        collect_sorted(connected_components(documents(spark, links, "a long, b long")))
        == expected
    )


def test_deduplication_keeps_one_full_row_per_group(spark):
    retained = [
        (1, generate_text(1, 60)),
        (1, generate_text(2, 60)),
        (None, generate_text(3, 60)),
    ]
    retained += [(4, None), (4, None), (5, "")]
    duplicates = [
        retained[0],
        (9, generate_text(1, 59)),
        (None, generate_text(2, 60)),
        retained[2],
    ]
    docs = with_conflicting_columns(documents(spark, duplicates + retained))
    expected = with_conflicting_columns(documents(spark, retained))
    actual = drop_near_duplicates(docs)
    assert sorted(actual.collect(), key=repr) == sorted(expected.collect(), key=repr)


def test_job_groups_match_brute_force(spark, small_dir):
    docs = collect_sorted(
        jobs.read_corpus_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    groups = jobs.near_duplicate_groups(spark, small_dir)
    expected = expected_groups([text for _, text in docs])
    assert collect_sorted(groups, "doc_id", "n_shingles", "component_id") == expected


def test_groups_handle_duplicate_ids_conflicting_columns_and_empty_input(spark):
    text = generate_text(1, 60)
    rows = [
        (4, text),
        (4, text),
        (4, generate_text(2, 60)),
        (2, f"{text} More."),
        (None, text),
        (1, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    actual = collect_sorted(
        near_duplicate_groups(docs), "doc_id", "component_id", "group_size"
    )
    assert actual == [
        (None, 2, 4),
        (1, 1, 1),
        (2, 2, 4),
        (4, 2, 4),
        (4, 2, 4),
        (4, 4, 1),
    ]
    assert near_duplicate_groups(docs.limit(0)).collect() == []
