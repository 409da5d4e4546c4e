"""Prefix trie tests. All chat turns are synthetic test data."""

import hashlib
import random
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql.functions import lit

from reelmart.llm.expected_sql import PREFIX_TRIE_NODES
from reelmart.llm.prefix_trie import compute_end_digests, build_prefix_trie
from reelmart.llm.queries import prefix_trie_report
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, to_multiset, generate_text

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
COUNT_COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
]


def table(spark, rows):
    extra_columns = [
        *CONFLICTING_COLUMN_NAMES,
        "node",
        "depth",
        "n_bytes",
        "first",
        "ends",
    ]
    turns_df = spark.createDataFrame(rows, TURN_SCHEMA).repartition(3)
    return turns_df.withColumns({name: lit(name) for name in extra_columns})


def brute_force(paths):
    members = defaultdict(list)
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv_id)
    n_children = {
        node: sum(other[:-1] == node for other in members if other) for node in members
    }
    for node, ids in members.items():
        subtree = [other for other in members if other[: len(node)] == node]
        saved_bytes = sum(
            (len(members[n]) - 1) * len(n[-1][1].encode()) for n in subtree if n
        )
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(paths[conv_id]) == len(node)
        )
        yield (
            *(
                ids[0],
                len(node),
                members[node[:-1]][0] if node else None,
                len(ids),
                n_children[node],
            ),
            *(sum(not n_children[other] for other in subtree), saved_bytes),
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )


def paths_to_rows(paths):
    return [
        (conv_id, i, *turn)
        for conv_id, path in paths.items()
        for i, turn in enumerate(path)
    ]


@pytest.fixture(scope="module")
def paths():
    """Build conversations from a few distinct turns so that turns recur at different positions.

    A third of the conversations are identical.
    """
    rng = random.Random(0)
    turns = [("user", "hi"), ("assistant", "hi"), ("user", "é語😀"), ("use", "rhi")]
    return {
        conv_id: rng.choices(turns, k=rng.randint(0, 5)) if conv_id % 3 else turns[:3]
        for conv_id in range(-40, 260)
    }


@pytest.mark.parametrize("shard_turns", [1, 40, 100_000])
def test_trie_matches_brute_force_for_any_shard_size(
    spark, settings, paths, shard_turns
):
    if shard_turns == 40:
        settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    ids_df = spark.createDataFrame([(conv_id,) for conv_id in paths], "conv_id long")
    trie = build_prefix_trie(table(spark, paths_to_rows(paths)), ids_df, shard_turns)
    nodes = trie.nodes.join(compute_end_digests(trie.ends), "node", "left").collect()
    empty_digest = hashlib.sha256().hexdigest()
    actual = [
        (
            *(n[key] for key in COUNT_COLUMNS),
            n.saved_bytes,
            n.ends_sha256 or empty_digest,
        )
        for n in nodes
    ]
    assert to_multiset(actual) == to_multiset(brute_force(paths))

    conv_id_by_node = {n.node: n.conv_id for n in nodes}
    assert all(conv_id_by_node.get(n.parent) == n.parent_conv_id for n in nodes)
    id_chunks = [row.conv_ids for row in trie.ends.collect()]
    assert sorted(conv_id for chunk in id_chunks for conv_id in chunk) == sorted(paths)
    assert max(map(len, id_chunks)) <= shard_turns


def test_report_matches_sql(spark, paths):
    turns_df = table(spark, paths_to_rows(paths))
    ids_df = spark.createDataFrame([(conv_id,) for conv_id in paths], "conv_id long")
    conn = duckdb.connect()
    conn.register("turns", turns_df.select("conv_id", "turn", "role", "text").toArrow())
    conn.register("conversations", ids_df.toArrow())
    assert to_multiset(prefix_trie_report(turns_df, ids_df)) == to_multiset(
        conn.sql(PREFIX_TRIE_NODES).fetchall()
    )


def test_handles_nulls_duplicates_long_texts_and_extreme_ids(spark):
    long_text = generate_text(0, 60_000)
    rows = [
        (1, 7, "user", long_text),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "user", long_text),
        (2, 1, "user", long_text),
        (None, 0, "user", "nobody's"),
        (2**63 - 1, 0, "user", None),
        (-(2**63), 0, None, "user"),
    ]
    expected = {
        1: [("", ""), ("user", long_text)],
        2: [("", ""), ("user", long_text), ("user", long_text)],
        2**63 - 1: [("user", "")],
        -(2**63): [("", "user")],
    }
    assert to_multiset(prefix_trie_report(table(spark, rows))) == to_multiset(
        brute_force(expected)
    )


def test_tied_turns_are_ordered_consistently_across_conversations(spark):
    texts = ["a", "b", "c"]
    rows = [(i, 0, "user", text) for i in range(3) for text in texts[i:] + texts[:i]]
    actual = prefix_trie_report(table(spark, rows)).select("depth", "n_convs")
    assert to_multiset(actual) == to_multiset((depth, 3) for depth in range(4))


def test_conversation_can_exceed_shard_size(spark):
    rows = [
        (conv_id, turn, "user", "again") for conv_id in (1, 2) for turn in range(3000)
    ]
    nodes = build_prefix_trie(table(spark, rows), shard_turns=100).nodes
    expected = [(depth, 2, 1, 5 * (3001 - max(depth, 1))) for depth in range(3001)]
    assert to_multiset(
        nodes.select("depth", "n_convs", "n_leaves", "saved_bytes")
    ) == to_multiset(expected)


def test_empty_table(spark):
    assert prefix_trie_report(table(spark, [])).collect() == []
