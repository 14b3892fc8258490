"""Tests for the prefix trie against a dict-based reference. All chat turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from ripplewatch.llm import jobs, prefix_trie
from ripplewatch.llm.prefix_trie import PrefixTrie, with_last_turn
from tests.helpers import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TRIE_COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256".split()


def group_by_prefix(conversations):
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    return ids_by_prefix


def brute_force_trie(conversations):
    """Return the sorted trie rows for ``{conv_id: [(role, text), ...]}``."""
    ids_by_prefix = group_by_prefix(conversations)
    rows = []
    parents = {node[:-1] for node in ids_by_prefix if node}
    for node, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(node)] == node]
        saved_tokens = sum(
            (len(ids_by_prefix[other]) - 1)
            * len(re.findall(r"[^\x20\x09-\x0D]+", other[-1][1]))
            for other in subtree
            if other
        )
        ending_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(node)
        )
        rows.append(
            (
                ids[0],
                len(node),
                ids_by_prefix[node[:-1]][0] if node else None,
                len(ids),
                sum(len(other) == len(node) + 1 for other in subtree),
                sum(other not in parents for other in subtree),
                saved_tokens,
                hashlib.sha256(ending_ids.encode()).hexdigest(),
            )
        )
    return sorted(rows)


def make_conversations_df(spark, conversations):
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    return documents(spark, rows, TURNS_SCHEMA)


@pytest.fixture(scope="module")
def branching():
    """Conversations with few distinct turns, so prefixes overlap heavily. A third are identical."""
    rng = random.Random(1)
    turns = [("user", "hi"), ("user", "hi there you"), ("bot", "hi"), ("bot", "")]
    common_turns = [turns[1], turns[2], turns[1]]
    return {
        conv_id: (
            common_turns
            if conv_id % 3 == 0
            else rng.choices(turns, k=rng.randint(0, 6))
        )
        for conv_id in rng.sample(range(-50, 1200), 240)
    }


@pytest.mark.parametrize(
    ("shard_turns", "max_nodes", "segment_turns"),
    [(10**6, 2**20, 99), (25, 2**20, 99), (40, 50, 99), (30, 2**20, 1), (60, 60, 3)],
)
def test_trie_is_independent_of_sharding_segmentation_and_splitter_truncation(
    spark, branching, monkeypatch, shard_turns, max_nodes, segment_turns
):
    monkeypatch.setattr(prefix_trie, "MAX_SKELETON_NODES", max_nodes)
    conv_ids = documents(spark, [(conv_id,) for conv_id in branching], "conv_id long")
    trie = PrefixTrie.build(
        make_conversations_df(spark, branching), conv_ids, shard_turns, segment_turns
    )
    assert collect_sorted(trie.nodes, *TRIE_COLUMNS) == brute_force_trie(branching)
    ids_by_prefix = group_by_prefix(branching)
    assert collect_sorted(trie.endings) == [
        (conv_id, ids_by_prefix[tuple(turns)][0], len(turns))
        for conv_id, turns in sorted(branching.items())
    ]


def test_distributes_identical_conversations_across_shards(spark, branching):
    trie = PrefixTrie.build(make_conversations_df(spark, branching), shard_turns=40)
    (max_convs_per_shard,) = trie.shares.selectExpr("max(n_convs)").first()
    assert max_convs_per_shard < sum(conv_id % 3 == 0 for conv_id in branching) / 2


def test_segmented_long_conversations_share_common_prefix(spark):
    # The second conversation diverges from the first after 20,000 turns; the third is a prefix.
    turns = spark.range(30_000 + 25_000 + 8192, numPartitions=4).selectExpr(
        "CASE WHEN id < 30000 THEN 1 WHEN id < 55000 THEN 2 ELSE 3 END AS conv_id",
        "id - array(0, 0, 30000, 55000)[conv_id] AS turn",
        "'user' AS role",
        "IF(conv_id = 2 AND turn = 20000, 'no', 'go on') AS text",
    )
    nodes = PrefixTrie.build(turns).nodes.toPandas().set_index(["conv_id", "depth"])
    assert len(nodes) == 1 + 30_000 + 5000 and nodes.index.is_unique
    selected = nodes.loc[
        [(1, 1), (1, 8192), (1, 20_000), (2, 20_001), (1, 30_000)], TRIE_COLUMNS[2:7]
    ]
    assert selected.to_numpy().tolist() == [
        [1, 3, 1, 2, 2 * (20_000 + 8192)],
        [1, 3, 1, 2, 2 * (20_000 - 8191 + 1)],
        [1, 2, 2, 2, 2],
        [1, 1, 1, 1, 0],
        [1, 1, 0, 1, 0],
    ]
    assert nodes.ends_sha256[1, 8192] == hashlib.sha256(b"3").hexdigest()


def test_job_matches_brute_force(spark, small_dir):
    conversations = defaultdict(list)
    turns_df = jobs.read_corpus_table(spark, small_dir, "conversations")
    for conv_id, _, *turn in collect_sorted(
        turns_df, "conv_id", "turn", "role", "text"
    ):
        conversations[conv_id].append(tuple(turn))
    nodes = jobs.conversation_prefixes(spark, small_dir)
    assert collect_sorted(nodes, *TRIE_COLUMNS) == brute_force_trie(conversations)


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        *(
            (i, 5, "user", text)
            for i, text in enumerate([*EDGE_CASE_TEXTS, long_text, long_text])
        ),
        (20, None, None, "first"),
        (20, -4, "ab", "c"),
        (21, 0, "", "first"),
        (21, 1, "a", "bc"),
        (22, 0, "user", "again"),
        (22, 0, "user", "again"),
        (None, 0, "user", "lost"),
    ]
    conversations = defaultdict(list)
    for conv_id, _, role, text in rows[:-1]:
        conversations[conv_id].append((role or "", text or ""))
    turns = with_conflicting_columns(documents(spark, rows[::-1], TURNS_SCHEMA))
    nodes = PrefixTrie.build(turns.withColumn("turn_key", turns.text)).nodes
    assert collect_sorted(nodes, *TRIE_COLUMNS) == brute_force_trie(conversations)
    last_turns_df = with_last_turn(nodes, turns).where("conv_id >= 21 OR depth = 0")
    assert collect_sorted(last_turns_df, "conv_id", "depth", "text") == [
        (0, 0, None),
        (21, 2, "bc"),
        (22, 1, "again"),
        (22, 2, "again"),
    ]

    tied_rows = [
        (1, 0, "user", "x"),
        (1, 0, "user", "y"),
        (2, 0, "user", "y"),
        (2, 0, "user", "x"),
    ]
    nodes = PrefixTrie.build(documents(spark, tied_rows, TURNS_SCHEMA)).nodes
    assert collect_sorted(nodes, "depth", "n_convs") == [(0, 2), (1, 2), (2, 2)]


def test_empty_input_produces_no_nodes(spark):
    assert PrefixTrie.build(documents(spark, [], TURNS_SCHEMA)).nodes.collect() == []
