import random

import numpy as np
import pytest
import xxhash

from reelmart.llm.bit_sliced import find_close_pairs
from reelmart.llm.simhash import (
    drop_near_duplicates,
    build_key_masks,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    to_multiset,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    table,
    split_words,
)


def fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << b
        for b in range(64)
        if 2 * np.sum(hashes >> np.uint64(b) & 1) > len(hashes)
    )


def components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {node: frozenset(members) for node, members in groups.items()}


def all_links(values, radius):
    return [
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def random_walks(count, seed=0):
    """Generate chains of fingerprints a few bits apart, so many pairs are near any Hamming radius."""
    rng, values = random.Random(seed), []
    for i in range(count):
        value = rng.choice(values) if i % 50 else rng.getrandbits(64)
        for bit in rng.sample(range(64), rng.randint(1, 6)):
            value ^= 1 << bit
        values.append(value)
    return sorted(set(values))


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8])
def test_bit_sliced_comparison_finds_exactly_the_pairs_within_radius(radius):
    values = random_walks(300)
    fingerprints = np.array(values, np.uint64)
    rng = np.random.default_rng(radius)
    starts = rng.integers(0, 150, len(values))
    ends = rng.integers(100, len(values) + 1, len(values))
    actual = [
        pair
        for batch in find_close_pairs(fingerprints, fingerprints, starts, ends, radius)
        for pair in zip(*batch)
    ]
    assert sorted(actual) == [
        (i, j)
        for i, value in enumerate(values)
        for j in range(starts[i], ends[i])
        if (value ^ values[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize("count", [10, 10**8, 10**12])
def test_close_fingerprints_share_blocking_key_for_any_corpus_size(count):
    rng = random.Random(0)
    masks = build_key_masks(count, 4)
    for _ in range(2_000):
        flipped = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not flipped & mask for mask in masks)


@pytest.mark.parametrize("tile_rows", [16, 8192])
def test_tiling_preserves_connected_components(spark, tile_rows):
    dense_cluster = [
        sum(1 << 5 * bit for bit in range(13) if n >> bit & 1)
        for n in range(0, 8192, 67)
    ]
    values = [
        value - (value >> 63 << 64) for value in {*random_walks(300), *dense_cluster}
    ]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    edges = link_fingerprints(fingerprints_df, 4, tile_rows).collect()
    assert components(values, edges) == components(values, all_links(values, 4))


@pytest.fixture(scope="module")
def rows():
    base = generate_text(9, 600).split()
    edited = [
        (100 + n, " ".join([*base[: 600 - 4 * n], generate_text(n, 4 * n)]))
        for n in range(40)
    ]
    return [
        *make_edge_case_rows(),
        *edited,
        (50, "Two WORDS"),
        (51, "two\twords"),
        (None, "no id at all"),
    ]


def test_groups_edge_case_rows_and_transitive_near_duplicates(spark, settings, rows):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    values = {value for _, value in fingerprints}
    groups = components(values, all_links(values, 4))
    expected = [
        (
            doc_id,
            value,
            min(
                (i for i, v in fingerprints if i is not None and v in groups[value]),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]
    actual = near_duplicate_groups(table(spark, rows)).collect()
    assert to_multiset(
        (r.doc_id, r.fingerprint % 2**64, r.component_id) for r in actual
    ) == to_multiset(expected)


def test_deduplication_keeps_one_unchanged_row_per_group(spark, rows):
    docs = table(spark, rows)
    values = {fingerprint(text) for _, text in rows}
    groups = components(values, all_links(values, 4))
    deduped_rows = drop_near_duplicates(docs).collect()
    assert to_multiset(
        [groups[fingerprint(row.text)]] for row in deduped_rows
    ) == to_multiset([g] for g in {*groups.values()})
    assert to_multiset(deduped_rows) <= to_multiset(docs)
    assert {1, 5, 50, 100} <= {row.doc_id for row in deduped_rows}


def test_texts_are_shuffled_once(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    deduped_df = drop_near_duplicates(table(spark, make_edge_case_rows()[:5]))
    plan = deduped_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("SortMergeJoin")]


def test_empty_table(spark):
    assert near_duplicate_groups(table(spark, [])).collect() == []
