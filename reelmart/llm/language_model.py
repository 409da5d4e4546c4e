"""Score documents with a log-bilinear language model trained on the whole corpus.

A text is tokenized into ASCII-lowercased words followed by an end token. The vocabulary is open,
so the network predicts units. Each of the SINGLE_WORD_UNITS most frequent words has its own unit
and embeddings. Other words are bucketed into classes by their last two bytes, which are a good
signal of language and part of speech. Within a class, a word's probability is proportional to its
smoothed count, and each class has one extra token for unseen words.

Word counts stay in a DataFrame. Only the head, a fixed-size vocabulary of the most frequent words,
is broadcast; rarer words are looked up with a join.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    count,
    explode,
    floor,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    substring,
    when,
    xxhash64,
)

from reelmart.llm.documents import (
    select_corpus_columns,
    map_chunks,
    row_key,
    repartition_if_small,
)
from reelmart.llm.log_bilinear import LogBilinear, OutputVocabulary
from reelmart.llm.words import (
    Words,
    lengths_to_offsets,
    segment_positions,
    raw_bytes,
    segment_sums,
)
from reelmart.operators.joins import join_lookup
from reelmart.scratch import Scratch, materialize

HEAD_WORDS = 300_000
MAX_HEAD_WORD_BYTES = 64
SINGLE_WORD_UNITS = 50_000
NUM_CLASSES = 251
LONE_WORDS = 48
FIRST_GROUP_UNITS = 32
GROUP_UNITS = 256
MINOR_CLASS = 0.002
FIRST_ROUND_TOKENS = 1 << 18
MAX_SHARD_TOKENS = 1 << 24
FAN_IN = 64
WORDS_PER_FLUSH = 1 << 20

# Unit ids are ordered: suffix classes, then the end token, then the most frequent words.
_END_UNIT = NUM_CLASSES
_UPDATES_SCHEMA = "shard int, update binary"
_PARTIAL_SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, log_counts double, score double, rare array<string>"


class TokenBatch(NamedTuple):
    """Concatenated tokens of several texts. Words outside the head vocabulary have a count of 0."""

    counts: np.ndarray
    units: np.ndarray
    contexts: np.ndarray
    offsets: np.ndarray
    outside_head: Words


@dataclass(frozen=True)
class Head:
    """The most frequent words with their counts, and the add-one smoothed count of each unit."""

    words: pa.Array
    counts: np.ndarray
    n_ends: int
    unit_counts: np.ndarray

    @classmethod
    def of(
        cls, top: pa.Table, n_end_tokens: int, class_counts: np.ndarray, own_units: int
    ) -> "Head":
        words = top["word"].combine_chunks()
        counts = top["count"].to_numpy()
        word_unit_counts = counts[:own_units] + 1
        class_unit_counts = class_counts + 1
        np.subtract.at(class_unit_counts, _classes(words[:own_units]), word_unit_counts)
        return cls(
            words,
            counts,
            n_end_tokens,
            np.concatenate([class_unit_counts, [n_end_tokens + 1], word_unit_counts]),
        )

    @property
    def n_own(self) -> int:
        """The number of words with a dedicated unit."""
        return len(self.unit_counts) - _END_UNIT - 1

    def outcomes(self) -> OutputVocabulary:
        """Build the output vocabulary by assigning each unit to a softmax group.

        The end token and the LONE_WORDS most frequent words each form a singleton group. Other
        units are grouped by class, with up to GROUP_UNITS of similar frequency per group. A class's
        first group covers most of its tokens, so it is kept small to make it cheap to normalise.
        Classes with less than a MINOR_CLASS fraction of the tokens are merged for grouping.
        """
        class_ids = np.append(
            np.arange(_END_UNIT + 1), _classes(self.words[: self.n_own])
        )
        is_minor = (
            np.bincount(class_ids, self.unit_counts)
            < MINOR_CLASS * self.unit_counts.sum()
        )
        class_ids[is_minor[class_ids]] = len(class_ids)
        singleton_units = np.arange(
            _END_UNIT, _END_UNIT + 1 + min(LONE_WORDS, self.n_own)
        )
        class_ids[singleton_units] = singleton_units
        ranks = segment_positions(np.bincount(class_ids))
        is_group_start = (ranks == 0) | (ranks % GROUP_UNITS == FIRST_GROUP_UNITS)
        group_ids = np.empty_like(class_ids)
        group_ids[np.argsort(class_ids, kind="stable")] = np.cumsum(is_group_start) - 1
        return OutputVocabulary(self.unit_counts, group_ids)

    def read(self, texts: pa.Array) -> TokenBatch:
        words = Words.of(pc.ascii_lower(texts))
        word_ids = pc.index_in(words.items, self.words).fill_null(-1).to_numpy()
        units = self._units[word_ids]
        rare_words = words.where(word_ids < 0)
        units[word_ids < 0] = _classes(rare_words.items)
        units = np.insert(units, words.offsets[1:], _END_UNIT)
        # Each text's initial context is two end tokens. The first comes from the preceding text.
        previous = np.roll(units, 1)
        contexts = np.stack(
            [
                previous,
                np.where(previous == _END_UNIT, _END_UNIT, np.roll(previous, 1)),
            ],
            axis=1,
        )
        counts = np.insert(
            np.append(self.counts, 0)[word_ids], words.offsets[1:], self.n_ends
        )
        offsets = lengths_to_offsets(words.counts + 1)
        return TokenBatch(counts, units, contexts, offsets, rare_words)

    @cached_property
    def _units(self) -> np.ndarray:
        """The unit id of each head word, followed by a placeholder for words outside the head."""
        units = np.append(_classes(self.words), _END_UNIT)
        units[: self.n_own] = np.arange(_END_UNIT + 1, len(self.unit_counts))
        return units


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model and its corpus statistics.

    `counts` has `word` and `count` for every training word. The totals include end tokens.
    """

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    head: Head
    network: LogBilinear

    @property
    def coverage(self) -> float:
        """The fraction of training tokens that have dedicated embeddings."""
        n_covered = int(self.head.counts[: self.head.n_own].sum()) + self.head.n_ends
        return n_covered / self.n_tokens if self.n_tokens else 1.0


def train_language_model(
    docs: DataFrame, head_words: int = HEAD_WORDS, own_units: int = SINGLE_WORD_UNITS
) -> LanguageModel:
    """Count all words, then train for one epoch over all documents.

    Documents are hash-partitioned into the rounds and shards of `training_plan`. In each round,
    every shard trains a copy of the network and the updates are merged. The model therefore depends
    only on the rows, not on their order, the partitioning, the cluster or task retries. Null text
    is treated as empty, and duplicate rows are not removed. With no documents, the end token and
    each word class are equally likely.
    """
    texts = repartition_if_small(select_corpus_columns(docs))
    partial_counts = map_chunks(
        texts.select("text"), _count_words, "word string, count long"
    )
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    suffix = conv(F.hex(substring(col("word").cast("binary"), -2, 2)), 16, 10)
    class_stats = counts.groupBy(suffix.cast("int") % NUM_CLASSES).agg(
        count("*"), F.sum("count")
    )
    vocab_sizes, token_counts = np.zeros((2, NUM_CLASSES), np.int64)
    for class_id, n_distinct, n_tokens in class_stats.collect():
        vocab_sizes[class_id], token_counts[class_id] = n_distinct, n_tokens
    n_docs = docs.count()
    head = Head.of(
        _select_most_frequent_words(counts, head_words),
        n_docs,
        token_counts + vocab_sizes,
        own_units,
    )
    n_tokens = int(token_counts.sum()) + n_docs
    n_distinct = int(vocab_sizes.sum()) + (n_docs > 0)
    network = _train_network(docs, head, training_plan(n_tokens))
    return LanguageModel(counts, n_tokens, n_distinct, head, network)


def training_plan(n_tokens: int) -> list[int]:
    """Return the number of shards in each training round.

    Each round reads as many tokens as all previous rounds combined. Early rounds, when the network
    changes quickly, are short. Later rounds have both more and larger shards, so a larger corpus
    gives more training steps as well as more stable updates.
    """
    doublings = (n_tokens // (2 * FIRST_ROUND_TOKENS)).bit_length()
    round_sizes = [
        n_tokens >> min(doublings, doublings + 1 - i) for i in range(doublings + 1)
    ]
    return [
        max(1, math.isqrt(size // FIRST_ROUND_TOKENS), -(-size // MAX_SHARD_TOKENS))
        for size in round_sizes
    ]


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` and language model scores for each document.

    `score` is the base-10 log probability under the model, and `unigram_score` is the same under
    add-one smoothed unigram counts. `perplexity` is the model's per-token perplexity. An empty
    text is scored as a single end token.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        (model.head, model.network)
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        head, network = model_broadcast.value
        for batch in batches:
            counts, units, contexts, offsets, rare_words = head.read(batch["text"])
            log_counts = np.log10(counts + 1)
            log_prob_given_unit = log_counts - np.log10(head.unit_counts)[units]
            scores = (
                network.log_probabilities(contexts, units) / math.log(10)
                + log_prob_given_unit
            )
            yield {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "n_known": segment_sums(counts > 0, offsets),
                "log_counts": segment_sums(log_counts, offsets, np.float64),
                "score": segment_sums(scores, offsets, np.float64),
                "rare": rare_words.lists(),
            }

    # Partial scores treat rare words as unseen. The join below adds their counts, if any.
    partial_scores = map_chunks(
        repartition_if_small(select_corpus_columns(docs)),
        score_batches,
        _PARTIAL_SCORES_SCHEMA,
    )
    partial_scores = materialize(
        partial_scores.withColumn("row", monotonically_increasing_id())
    )
    rare_tokens = partial_scores.select("row", explode("rare").alias("word"))
    rare_stats = join_lookup(
        rare_tokens, model.counts, "word", spread_by="row"
    ).groupBy("row")
    rare_stats = rare_stats.agg(
        count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias("rare_counts")
    )
    joined = (
        partial_scores.drop("rare")
        .join(rare_stats, "row", "left")
        .fillna(0, ["n_rare", "rare_counts"])
    )
    n_tokens = col("n_tokens")
    rare_log_counts = col("rare_counts")
    log_total = math.log10(model.n_tokens + model.n_distinct + 1)
    return joined.select(
        "doc_id",
        n_tokens,
        (col("n_known") + col("n_rare")).alias("n_known"),
        (col("log_counts") + rare_log_counts - n_tokens * log_total).alias(
            "unigram_score"
        ),
        (col("score") + rare_log_counts).alias("score"),
        F.pow(10, -(col("score") + rare_log_counts) / n_tokens).alias("perplexity"),
    )


def _classes(words: pa.Array) -> np.ndarray:
    data, offsets = raw_bytes(words)
    last_byte = data[offsets[1:] - 1]
    previous_byte = data[np.maximum(offsets[1:] - 2, 0)].astype(np.int64)
    return (
        np.where(np.diff(offsets) > 1, previous_byte << 8, 0) + last_byte
    ) % NUM_CLASSES


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    def merge_counts(partial_counts: list[pa.StructArray]) -> dict:
        table = pa.Table.from_struct_array(pa.chunked_array(partial_counts))
        sums = table.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        return {
            "word": sums["values"].combine_chunks(),
            "count": sums["counts_sum"].to_numpy(),
        }

    pending = []
    for batch in batches:
        pending.append(Words.of(pc.ascii_lower(batch["text"])).items.value_counts())
        if sum(map(len, pending)) >= WORDS_PER_FLUSH:
            yield merge_counts(pending)
            pending = []
    if pending:
        yield merge_counts(pending)


def _select_most_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return up to `limit` words of at most MAX_HEAD_WORD_BYTES, most frequent first.

    The frequency cutoff comes from a log-scale histogram of the counts.
    """
    short_words = counts.where(octet_length("word") <= MAX_HEAD_WORD_BYTES)
    bucket = floor(log2("count") * 16).alias("level")
    min_bucket, n_words = None, 0
    for row in sorted(short_words.groupBy(bucket).count().collect(), reverse=True):
        n_words += row["count"]
        if n_words > limit:
            break
        min_bucket = row.level
    top_words = short_words.where(
        bucket >= min_bucket if min_bucket is not None else lit(False)
    ).toArrow()
    return top_words.sort_by([("count", "descending"), ("word", "ascending")])


def _train_network(docs: DataFrame, head: Head, plan: list[int]) -> LogBilinear:
    """Train the network, first staging texts partitioned by round so each reads one partition."""
    spark = docs.sparkSession
    # The bit length of a hash below 2**n is n for half of the rows, n - 1 for a quarter, and so on.
    bucket = pmod(xxhash64("key"), lit(1 << (len(plan) - 1)))
    texts_with_round = select_corpus_columns(docs, row_key().alias("key")).select(
        "key",
        "text",
        when(bucket == 0, 0).otherwise(length(F.bin(bucket))).alias("part"),
    )
    head_broadcast = spark.sparkContext.broadcast(head)
    network = LogBilinear.initial(head.outcomes())
    with Scratch(spark) as scratch:
        staged = scratch.materialize(texts_with_round, "part")
        for round_id, shards in enumerate(plan):
            network = _train_round(
                staged.where(col("part") == round_id), shards, head_broadcast, network
            )
    return network


def _train_round(
    texts: DataFrame, shards: int, head_broadcast: Broadcast, network: LogBilinear
) -> LogBilinear:
    network_broadcast = texts.sparkSession.sparkContext.broadcast(network)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for shard, shard_batches in groupby(
            batches, lambda batch: batch["shard"][0].as_py()
        ):
            token_batches = (
                head_broadcast.value.read(batch["text"]) for batch in shard_batches
            )
            examples = (
                np.column_stack([tokens.contexts, tokens.units])
                for tokens in token_batches
            )
            yield {
                "shard": [shard],
                "update": [network_broadcast.value.update_from(examples).tobytes()],
            }

    sharded_texts = texts.withColumn("shard", pmod("key", lit(shards)).cast("int"))
    sorted_texts = sharded_texts.repartitionById(shards, "shard").sortWithinPartitions(
        "key"
    )
    updates = map_chunks(
        sorted_texts.select("shard", "text"), train_partition, _UPDATES_SCHEMA
    )
    # Tree-reduce the updates in a deterministic order. Only their sum is collected to the driver.
    while shards > 1:
        shards = -(-shards // FAN_IN)
        repartitioned = updates.repartitionById(
            shards, (col("shard") / FAN_IN).cast("int")
        )
        updates = repartitioned.sortWithinPartitions("shard").mapInArrow(
            _make_update_reducer(FAN_IN), _UPDATES_SCHEMA
        )
    rows = updates.collect()
    network_broadcast.unpersist()
    return (
        network.updated(np.frombuffer(rows[0].update, np.float32)) if rows else network
    )


def _make_update_reducer(
    fan_in: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Return a function that sums a partition's updates, from up to `fan_in` adjacent shards."""

    def sum_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, parent_shard = np.float32(0), None
        for batch in batches:
            parent_shard = pa.array([batch["shard"][0].as_py() // fan_in], pa.int32())
            for update in batch["update"]:
                total = total + np.frombuffer(update.as_buffer(), np.float32)
        if parent_shard is not None:
            yield pa.record_batch({"shard": parent_shard, "update": [total.tobytes()]})

    return sum_updates
