import random
from collections import Counter

import numpy as np
import pytest

from reelmart.llm.routing import FAN_OUT, Routes
from reelmart.llm.substring_dedup import count_min_estimates, remove_repeated_passages
from tests.llm.corpora import (
    to_multiset,
    make_edge_case_rows,
    generate_text,
    table,
    split_words,
)


def brute_force(rows, width):
    def extract_ngrams(text):
        words = split_words(text)
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    min_id_by_ngram = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        for ngram in extract_ngrams(text):
            min_id_by_ngram.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        removed_indices = {
            start + offset
            for start, ngram in enumerate(extract_ngrams(text))
            if doc_id is not None and min_id_by_ngram[ngram] < doc_id
            for offset in range(width)
        }
        words = split_words(text)
        yield doc_id, len(words), len(removed_indices), " ".join(
            w for i, w in enumerate(words) if i not in removed_indices
        )


@pytest.mark.parametrize("fan_out", [1, FAN_OUT])
def test_matches_brute_force_on_edge_cases(spark, fan_out):
    rows = make_edge_case_rows()
    result = remove_repeated_passages(table(spark, rows), fan_out=fan_out)
    assert to_multiset(result) == to_multiset(brute_force(rows, 13))


@pytest.mark.parametrize(
    "block_bytes, fan_out", [(10_000, FAN_OUT), (1 << 22, FAN_OUT), (900, 4)]
)
def test_removes_overlapping_passages_for_any_block_size_and_fan_out(
    spark, block_bytes, fan_out
):
    rng = random.Random(0)
    source = generate_text(0, 600).split()
    rows = []
    for doc_id in rng.sample(range(1000), 300):
        start = rng.randrange(len(source))
        passage = " ".join(source[start : start + rng.randrange(12)])
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, 9)} {passage} in a third of all rows"[
                    : rng.randrange(400)
                ],
            )
        )
    result = remove_repeated_passages(table(spark, rows), 4, block_bytes, fan_out)
    assert to_multiset(result) == to_multiset(brute_force(rows, 4))


def test_texts_are_shuffled_once(spark):
    result = remove_repeated_passages(table(spark, make_edge_case_rows()[:5]))
    result.collect()
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("ReusedExchange") == 3


def test_sketch_never_underestimates_and_rarely_overestimates():
    keys = np.random.default_rng(0).integers(0, 1 << 31, 50_000).astype(np.uint32)
    keys = np.concatenate([keys, keys[:5_000]])
    estimates = count_min_estimates(keys, np.ones(len(keys), np.uint32))
    key_counts = Counter(keys.tolist())
    exact = np.array([key_counts[key] for key in keys.tolist()])
    assert (estimates >= exact).all()
    assert (estimates > exact).mean() < 0.02


@pytest.mark.parametrize(
    "shards, most_rows", [(1_000, 1_000), (240_000, 490), (25_000_000, 5_000)]
)
def test_shuffle_rows_per_block_are_bounded_for_any_shard_count(shards, most_rows):
    shard_ids = np.sort(
        np.random.default_rng(0).integers(shards, size=500_000, dtype=np.uint64)
    )
    routes = Routes.among(shards, {"entries": np.uint32})
    shuffle_rows = routes.send(7, shard_ids, entries=shard_ids.astype(np.uint32))
    assert len(shuffle_rows) <= most_rows
    assert shuffle_rows["size"].to_numpy().sum() == len(shard_ids)


def test_relay_routing_does_not_recompute_text_passes(spark):
    result = remove_repeated_passages(
        table(spark, make_edge_case_rows()[:5]), fan_out=1
    )
    result.collect()
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert [plan.count(f" {name}(") for name in ("sketch", "digests", "kept")] == [
        1,
        1,
        1,
    ]


@pytest.mark.parametrize("fan_out", [1, FAN_OUT])
def test_empty_table(spark, fan_out):
    assert remove_repeated_passages(table(spark, []), fan_out=fan_out).collect() == []
