"""Score text quality with heuristic rules and a calibrated n-gram classifier.

The classifier is a logistic regression on the relative frequencies of hashed word unigrams, word
bigrams, and byte 2-grams and 4-grams. Its margin is computed from mean weights, so scoring does not
build a feature vector.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor

from reelmart.llm.documents import (
    select_corpus_columns,
    apply_text_udf,
    ship_library,
    repartition_if_small,
)
from reelmart.llm.training import (
    SparseRows,
    fit_logistic,
    sample_labelled_documents,
    sigmoid,
)
from reelmart.llm.words import (
    Words,
    iter_chunks,
    lengths_to_offsets,
    raw_bytes,
    segment_sums,
)

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
KEEP_THRESHOLD = 0.5

HASH_BITS = 17
ROWS_PER_MODEL = 1000
FEATURE_CHUNK_BYTES = 1 << 19
CALIBRATION_FOLDS = 5
REGULARIZATION_STRENGTH = 2e-4

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_VERDICT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, probability double"
)


@dataclass(frozen=True)
class QualityModel:
    """A linear model with one weight per hash bucket, followed by the intercept."""

    weights: np.ndarray

    def margins(self, texts: pa.Array, words: Words) -> np.ndarray:
        total = np.full(len(texts), self.weights[-1], np.float64)
        for buckets, offsets in _hash_ngrams(texts, words):
            sums = segment_sums(self.weights[buckets], offsets, np.float64)
            total += sums / np.maximum(np.diff(offsets), 1)
        return total


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 8000
) -> QualityModel:
    """Train on `labels.quality` (1 is good), sampling at most `max_rows` labelled documents.

    Four fifths of the sample is split into groups that are fitted in parallel, and their weights are
    averaged. The rest is held out to calibrate the margin by Platt scaling. Without labels, the
    model classifies every text as good.
    """
    spark = docs.sparkSession
    ship_library(spark)
    sample = sample_labelled_documents(docs, labels, "quality", max_rows)
    is_held_out = col("draw") % CALIBRATION_FOLDS == 0
    n_groups = max(1, math.ceil(sample.where(~is_held_out).count() / ROWS_PER_MODEL))
    group = (
        (floor(col("draw") / CALIBRATION_FOLDS) % n_groups).cast("int").alias("group")
    )
    train_docs = sample.where(~is_held_out).select(group, "text", "label")
    grouped = train_docs.repartitionById(n_groups, "group").groupBy("group")
    group_weights = sorted(
        row.weights
        for row in grouped.applyInArrow(_fit_group, "weights binary").collect()
    )
    weights = np.mean(
        [np.frombuffer(w, np.float32) for w in group_weights] or [_prior_weights()],
        axis=0,
    )

    uncalibrated = QualityModel(weights)
    margin = apply_text_udf(
        spark,
        lambda texts: {"m": uncalibrated.margins(texts, Words.of(texts))},
        "m double",
    )
    held_out = sample.where(is_held_out).select(margin["m"], "label").collect()
    margins, y_true = np.array(sorted(held_out), float).reshape(-1, 2).T
    # Platt's targets are smoothed away from 0 and 1, keeping the fit finite on separable data.
    targets = np.where(
        y_true == 1, 1 - 1 / (y_true.sum() + 2), 1 / ((1 - y_true).sum() + 2)
    )
    features = np.stack([margins, np.ones_like(margins)], axis=1)
    slope, intercept = fit_logistic(
        features, targets, np.array([1.0, 0.0]), penalty=1.0
    )
    calibrated_weights = (weights * slope).astype(np.float32)
    calibrated_weights[-1] += intercept
    return QualityModel(calibrated_weights)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Return each document's `doc_id`, `compute_text_statistics` counts and quality verdict.

    `base_failed` flags texts with fewer than 10 words (including empty texts) or with over 20% of
    their words in repeated n-grams. Other texts are `kept` if `probability` is at least `threshold`.
    """
    verdict = _build_verdict_column(docs.sparkSession, model, threshold).alias(
        "verdict"
    )
    return (
        repartition_if_small(select_corpus_columns(docs))
        .select("doc_id", verdict)
        .select("doc_id", "verdict.*")
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Return the input rows that `score_quality` marks as `kept`, unchanged."""
    return repartition_if_small(docs).where(
        _build_verdict_column(docs.sparkSession, model, threshold)["kept"]
    )


def compute_text_statistics(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Count words, their code points, symbols, duplicate lines and words in repeated n-grams."""
    data, offsets = raw_bytes(texts)
    return {
        "n_words": words.counts,
        "word_chars": segment_sums(
            pc.utf8_length(words.items).to_numpy(), words.offsets
        ),
        "n_symbols": segment_sums(_IS_SYMBOL[data], offsets),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": segment_sums(_in_repeated_window(words), words.offsets),
    }


def _build_verdict_column(
    spark: SparkSession, model: QualityModel, threshold: float
) -> Column:
    def score_batch(texts: pa.Array) -> dict:
        words = Words.of(texts)
        counts = compute_text_statistics(texts, words)
        is_repetitive = (
            100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * words.counts
        )
        base_failed = (words.counts < MIN_WORDS) | is_repetitive
        probability = sigmoid(model.margins(texts, words))
        keep_mask = ~base_failed & (probability >= threshold)
        return counts | {
            "base_failed": base_failed,
            "kept": keep_mask,
            "probability": probability,
        }

    return apply_text_udf(spark, score_batch, _VERDICT_SCHEMA)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    text_index = pc.list_parent_indices(line_lists).to_numpy()
    is_nonblank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    keys = (text_index << 32 | lines.dictionary_encode().indices.to_numpy())[
        is_nonblank
    ]
    keys.sort()
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _in_repeated_window(words: Words) -> np.ndarray:
    """Flag words in n-grams repeated within a text. Hash matches are verified word by word."""
    starts = words.window_starts(REPEAT_WINDOW)
    keys = words.window_hashes(starts, REPEAT_WINDOW) + words.text_index[starts].view(
        np.uint64
    )
    order = np.argsort(keys)
    hash_matches = np.flatnonzero(np.diff(keys[order]) == 0)
    left = starts[order[hash_matches]]
    right = starts[order[hash_matches + 1]]
    word_ids = words.encoded.indices.to_numpy()
    is_match = words.text_index[left] == words.text_index[right]
    for offset in range(REPEAT_WINDOW):
        is_match &= word_ids[left + offset] == word_ids[right + offset]
    return words.covered(
        np.concatenate([left[is_match], right[is_match]]), REPEAT_WINDOW
    )


def _hash_ngrams(
    texts: pa.Array, words: Words
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the flattened hash buckets and per-text offsets for each n-gram type."""
    yield words.hashes >> np.uint64(64 - HASH_BITS), words.offsets

    starts = words.window_starts(2)
    bigram_buckets = words.window_hashes(starts, 2) >> np.uint64(64 - HASH_BITS)
    # All doubled-word bigrams share a bucket, so a single weight captures word repetition.
    bigram_buckets[words.hashes[starts] == words.hashes[starts + 1]] = 0
    yield bigram_buckets, lengths_to_offsets(np.maximum(words.counts - 1, 0))

    # Each byte starts one n-gram of each length. Padding stops n-grams from crossing texts.
    padding = pa.scalar("   ", texts.type)
    data, offsets = raw_bytes(
        pc.binary_join_element_wise(texts, padding, pa.scalar("", texts.type))
    )
    data = np.concatenate([data, np.zeros(3, np.uint8)])
    byte_ngrams = np.ndarray(len(data) - 3, "<u4", data, strides=(1,)).copy()
    byte_ngrams[offsets[1:, None] - np.arange(1, 4)] = 0
    for mask, multiplier in ((0xFFFF, 0x9E3779B1), (0xFFFFFFFF, 0x85EBCA6B)):
        yield ((byte_ngrams & np.uint32(mask)) + np.uint32(1)) * np.uint32(
            multiplier
        ) >> 32 - HASH_BITS, offsets


def _prior_weights() -> np.ndarray:
    """Return the prior weights, which classify every text as good."""
    return np.append(np.zeros(1 << HASH_BITS, np.float32), np.float32(1))


def _fit_group(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("text")
    features = _extract_features(rows["text"].combine_chunks())
    weights = fit_logistic(
        features, rows["label"].to_numpy(), _prior_weights(), REGULARIZATION_STRENGTH
    )
    return pa.table({"weights": [weights.astype(np.float32).tobytes()]})


def _extract_features(texts: pa.Array) -> SparseRows:
    """Build a sparse matrix of relative bucket frequencies per text, plus an intercept column."""
    n_features = len(_prior_weights())
    entries = [
        (
            np.arange(len(texts)),
            np.full(len(texts), n_features - 1),
            np.ones(len(texts)),
        )
    ]
    for chunk in iter_chunks(texts, FEATURE_CHUNK_BYTES):
        for buckets, offsets in _hash_ngrams(texts[chunk], Words.of(texts[chunk])):
            n_ngrams = np.diff(offsets)
            flat_indices = np.repeat(
                np.arange(len(n_ngrams)), n_ngrams
            ) * n_features + buckets.astype(np.int64)
            flat_indices, counts = np.unique(flat_indices, return_counts=True)
            text_index, bucket = np.array(np.divmod(flat_indices, n_features), np.int32)
            entries.append(
                (
                    text_index + chunk.start,
                    bucket,
                    (counts / n_ngrams[text_index]).astype(np.float32),
                )
            )
    dtypes = np.int32, np.int32, np.float32
    columns = (
        np.concatenate(arrays, dtype=dtype)
        for arrays, dtype in zip(zip(*entries), dtypes)
    )
    return SparseRows(*columns, (len(texts), n_features))
