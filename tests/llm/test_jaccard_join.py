import random
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm import jaccard_join, queries
from reelmart.llm.expected_sql import SHINGLE_SET_COMPONENTS
from reelmart.llm.jaccard_join import (
    link_counts,
    find_similar_groups,
    find_similar_pairs,
)
from reelmart.llm.t_occurrence import InvertedIndex, merge_skip
from reelmart.llm.words import lengths_to_offsets
from tests.llm.corpora import (
    to_multiset,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    table,
    split_words,
)

SMALL_SETS = st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1, max_size=12)


def shingles(text, width=5):
    words = split_words(lower_ascii(text))
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return frozenset(tuple(words[i : i + width]) for i in starts)


def meets_jaccard_threshold(a, b, threshold_pct=80):
    return bool(a) and 100 * len(a & b) >= threshold_pct * len(a | b)


def brute_force(rows, width=5, threshold_pct=80):
    sets, components = [shingles(text, width) for _, text in rows], list(
        range(len(rows))
    )
    for i, j in combinations(range(len(rows)), 2):
        if components[i] != components[j] and meets_jaccard_threshold(
            sets[i], sets[j], threshold_pct
        ):
            components = [
                components[i] if label == components[j] else label
                for label in components
            ]

    def get_min_doc_id(labels, i):
        ids = [doc_id for (doc_id, _), label in zip(rows, labels) if label == labels[i]]
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    dedup_keys = [shingle_set or i for i, shingle_set in enumerate(sets)]
    return [
        (
            r[0],
            len(sets[i]),
            get_min_doc_id(components, i),
            get_min_doc_id(dedup_keys, i),
        )
        for i, r in enumerate(rows)
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words[: len(words) - rng.choice([0, 0, 2, 9])])


@pytest.fixture(scope="module")
def planted():
    """Return a corpus with near-duplicates above and below the similarity threshold.

    Also includes a long chain of overlapping texts, exact duplicates and a widely shared passage.
    """
    rng = random.Random(1)
    chain_words = generate_text(99, 200).split()
    texts = [
        apply_random_edits(generate_text(i % 3, 70), rng.randrange(4), rng)
        for i in range(120)
    ]
    texts += [" ".join(chain_words[i : i + 60]) for i in range(0, 140, 5)]
    texts += [
        f"{generate_text(98, 40)} {generate_text(200 + i, rng.choice([3, 6, 30]))}"
        for i in range(40)
    ]
    texts += [generate_text(300 + i % 20, 30).upper() for i in range(30)] + [
        "a b",
        "A\tB",
        "a b c",
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@settings(max_examples=300, deadline=None)
@given(SMALL_SETS, st.integers(1, 6), st.sets(st.integers(0, 12), min_size=1))
def test_merge_skip_matches_brute_force_counts(posting_lists, threshold, candidates):
    postings = [value for values in posting_lists for value in sorted(values)]
    offsets = lengths_to_offsets([len(values) for values in posting_lists]).tolist()
    actual = merge_skip(
        postings, zip(offsets, offsets[1:]), threshold, sorted(candidates)
    )
    counts = sorted(Counter(postings).items())
    assert list(actual) == [
        (value, n) for value, n in counts if n >= threshold and value in candidates
    ]


@settings(max_examples=300, deadline=None)
@given(SMALL_SETS, st.integers(1, 8), st.sampled_from([1, 40]))
def test_divide_skip_finds_every_set_meeting_overlap_threshold(sets, threshold, scale):
    """At the larger scale, several shared elements must come from the short posting lists."""
    sets = [
        {scale * value + k for value in values for k in range(scale)} for values in sets
    ]
    index = InvertedIndex(
        np.concatenate(list(map(list, sets))), lengths_to_offsets(list(map(len, sets)))
    )
    for query_id, values in enumerate(sets):
        candidates = list(range(query_id % 2, len(sets), 1 + query_id % 3))
        overlaps = [(set_id, len(values & sets[set_id])) for set_id in candidates]
        expected = [(set_id, n) for set_id, n in overlaps if n >= threshold * scale]
        assert list(index.search(query_id, candidates, threshold * scale)) == expected


def test_groups_match_brute_force(spark, planted):
    expected = brute_force(planted)
    assert (
        20 < len({row[2] for row in expected}) < len({row[3] for row in expected}) - 50
    )
    assert to_multiset(find_similar_groups(table(spark, planted))) == to_multiset(
        expected
    )


def test_sliced_cells_and_shuffle_joins_preserve_groups(spark, settings, planted):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    actual = find_similar_groups(
        table(spark, planted), shingle=3, min_similarity=0.9, slice_sets=4
    )
    assert to_multiset(actual) == to_multiset(brute_force(planted, 3, 90))


def test_finds_all_similar_pairs_of_distinct_sets(spark, planted):
    canonical_ids = {shingles(text): doc_id for doc_id, text in reversed(planted)}
    expected = [
        (
            *sorted([canonical_ids[a], canonical_ids[b]]),
            len(a & b),
            len(a & b) / len(a | b),
        )
        for a, b in combinations(canonical_ids, 2)
        if meets_jaccard_threshold(a, b)
    ]
    actual = find_similar_pairs(table(spark, planted), slice_sets=16)
    assert to_multiset(actual.pairs) == to_multiset(expected)
    assert to_multiset(actual.members) == to_multiset(
        row[:2] + row[3:] for row in brute_force(planted)
    )


def test_links_are_counted_per_row_regardless_of_id(spark, planted):
    rows = planted + make_edge_case_rows() + [(None, text) for _, text in planted[:30]]
    sets = [shingles(text) for _, text in rows]
    counts = [
        sum(meets_jaccard_threshold(a, b) for b in sets[:i] + sets[i + 1 :])
        for i, a in enumerate(sets)
    ]
    expected = [
        (*row[:2], row[3], count) for row, count in zip(brute_force(rows), counts)
    ]
    assert len(set(counts)) > 10
    assert to_multiset(link_counts(table(spark, rows), slice_sets=16)) == to_multiset(
        expected
    )


def test_large_near_duplicate_cluster_avoids_pairwise_slice_comparisons(
    spark, monkeypatch
):
    text = generate_text(0, 100)
    assignment_counts = []
    rows = [(i, f"{text} ending{i}") for i in range(400)]
    original_search = jaccard_join._JoinTables._search

    def search_spy(self, assignments_df, *args):
        assignment_counts.append(assignments_df.count())
        return original_search(self, assignments_df, *args)

    monkeypatch.setattr(jaccard_join._JoinTables, "_search", search_spy)
    actual = find_similar_groups(table(spark, rows), slice_sets=10)
    assert to_multiset(actual.select("component_id")) == {(0,): 400}
    assert sum(assignment_counts) <= 400 + 40


def test_handles_edge_case_rows_and_similarity_equal_to_threshold(spark):
    words = [f"w{i}" for i in range(14)]
    # The 10- and 8-shingle sets have a similarity of exactly 0.8. The 6-shingle set matches neither.
    rows = make_edge_case_rows() + [(20 + n, " ".join(words[:n])) for n in (14, 12, 10)]
    expected = brute_force(rows)
    assert [row[2] for row in expected[-3:]] == [32, 32, 30]
    assert to_multiset(find_similar_groups(table(spark, rows))) == to_multiset(expected)


def test_empty_table(spark):
    assert find_similar_groups(table(spark, [])).collect() == []
    assert link_counts(table(spark, [])).collect() == []
    with pytest.raises(ValueError, match="min_similarity"):
        find_similar_groups(table(spark, []), min_similarity=0)


def test_query_matches_sql(spark, sample_dir):
    documents = pq.read_table(f"{sample_dir}/documents.parquet")
    expected = duckdb.sql(SHINGLE_SET_COMPONENTS).fetchall()
    assert len(expected) == len(documents) and any(row[2] != row[3] for row in expected)
    assert to_multiset(
        queries.group_similar_documents(spark, sample_dir)
    ) == to_multiset(expected)
