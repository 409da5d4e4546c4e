import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import col

from reelmart.llm.quality import (
    HASH_BITS,
    QualityModel,
    score_quality,
    filter_by_quality,
    train_quality_model,
)
from reelmart.llm.queries import read_table
from reelmart.llm.training import fit_logistic, sample_labelled_documents, sigmoid
from reelmart.llm.words import Words
from tests.llm.corpora import (
    to_multiset,
    make_edge_case_rows,
    generate_text,
    table,
    split_words,
)

LABEL_SCHEMA = "doc_id long, quality int"


def brute_force(text):
    words = split_words(text)
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


@pytest.fixture(scope="module")
def unlabelled_model(spark):
    return train_quality_model(
        table(spark, make_edge_case_rows()), spark.createDataFrame([], LABEL_SCHEMA)
    )


def test_rules_match_brute_force_on_edge_cases(spark, unlabelled_model):
    text_at_threshold = f"a b c d e {generate_text(8, 40)} a b c d e"
    rows = [
        *make_edge_case_rows(),
        (20, "a\n \na\na \n \n<a>#\r\n<a>#\r"),
        (21, text_at_threshold),
        (22, "a " * 6),
    ]
    scored = score_quality(table(spark, rows), unlabelled_model)
    expected = [
        (doc_id, *brute_force(text), not brute_force(text)[-1]) for doc_id, text in rows
    ]
    assert to_multiset(scored.drop("probability")) == to_multiset(expected)


def test_filter_returns_rows_unchanged(spark, unlabelled_model):
    docs = table(spark, make_edge_case_rows())
    expected = [row for row in docs.collect() if not brute_force(row.text)[-1]]
    assert to_multiset(filter_by_quality(docs, unlabelled_model)) == to_multiset(
        expected
    )


def test_held_out_accuracy_and_calibration(spark, large_sample_dir):
    docs, labels = (
        read_table(spark, large_sample_dir, name) for name in ("documents", "labels")
    )
    is_train = col("doc_id") % 2 == 0
    model = train_quality_model(docs, labels.where(is_train))
    scored = (
        score_quality(docs, model).join(labels.where(~is_train), "doc_id").toPandas()
    )
    assert ((scored.probability >= 0.5) == scored.quality).mean() > 0.98
    assert abs(scored.probability.mean() - scored.quality.mean()) < 0.01
    assert scored[(scored.quality == 1) & ~scored.base_failed].kept.mean() > 0.995


def test_margin_is_independent_of_other_texts_in_batch():
    model = QualityModel(
        np.random.default_rng(0).normal(size=(1 << 17) + 1).astype(np.float32)
    )
    texts = pa.array(["", "ab", generate_text(0, 30), " ", "a"])
    batched = model.margins(texts, Words.of(texts))
    unbatched = [
        model.margins(texts[i : i + 1], Words.of(texts[i : i + 1]))[0] for i in range(5)
    ]
    assert batched.tolist() == unbatched


def test_sample_is_bounded_and_handles_null_and_conflicting_labels(spark):
    docs = table(
        spark,
        [(1, "a"), (1, "a"), (2, "b"), (3, "b"), (4, "c"), (None, "d"), (5, None)],
    )
    rows = [(1, 0), (1, 1), (2, 0), (3, 0), (4, None), (None, 1), (5, 0), (99, 1)]
    labels = spark.createDataFrame(rows, LABEL_SCHEMA)
    sample = sample_labelled_documents(docs, labels, "quality", 10).select(
        "text", "label"
    )
    assert to_multiset(sample) == to_multiset([("a", 1), ("b", 0), ("", 0)])
    assert sample_labelled_documents(docs, labels, "quality", 1).count() == 1


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.5])
    features = rng.normal(size=(20_000, 3))
    targets = rng.random(20_000) < sigmoid(features @ true_weights)
    assert np.allclose(
        fit_logistic(features, targets, np.zeros(3), 1.0), true_weights, atol=0.1
    )


def test_empty_table(spark):
    docs = table(spark, [])
    model = train_quality_model(docs, spark.createDataFrame([(1, 1)], LABEL_SCHEMA))
    assert (
        score_quality(docs, model).collect()
        == filter_by_quality(docs, model).collect()
        == []
    )


def test_margins_match_reference_implementation():
    multiplier = 0x9E3779B97F4A7C15
    weights = np.random.default_rng(0).normal(size=(1 << HASH_BITS) + 1)

    def hash_bigram(left, right):
        mixed = (left * multiplier + right) % 2**64
        mixed = (mixed ^ mixed >> 32) * multiplier % 2**64
        return 0 if left == right else mixed ^ mixed >> 29

    def hash_byte_ngrams(data, width, factor):
        padded = (data[i : i + width].ljust(width) for i in range(len(data)))
        ngrams = [int.from_bytes(ngram, "little") for ngram in padded]
        return [((ngram + 1) * factor % 2**32) << 32 for ngram in [*ngrams, 0, 0, 0]]

    def compute_margin(text):
        word_hashes = [
            xxhash.xxh3_64_intdigest(word.encode()) for word in split_words(text)
        ]
        feature_groups = [
            word_hashes,
            [hash_bigram(*pair) for pair in pairwise(word_hashes)],
            hash_byte_ngrams(text.encode(), 2, 0x9E3779B1),
            hash_byte_ngrams(text.encode(), 4, 0x85EBCA6B),
        ]
        means = (
            np.mean([weights[h >> 64 - HASH_BITS] for h in group])
            for group in feature_groups
            if group
        )
        return weights[-1] + sum(means)

    texts = [text or "" for _, text in make_edge_case_rows()]
    margins = QualityModel(weights).margins(pa.array(texts), Words.of(pa.array(texts)))
    assert margins == pytest.approx([*map(compute_margin, texts)])
