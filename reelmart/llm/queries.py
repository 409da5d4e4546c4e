"""Production configurations of each operator, as functions of (spark, data directory).

The directory contains the `documents`, `labels` and `benchmark` Parquet tables. Results use digests
in place of texts and token ids, so they are small enough to store and compare between runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    transform,
    when,
)

from reelmart.llm import (
    alignment,
    decontamination,
    jaccard_join,
    language_model,
    packing,
    prefix_trie,
    quality,
    secret_scan,
    simhash,
    substring_dedup,
    token_counts,
    token_files,
    toxicity,
)
from reelmart.llm.tokenizing import tokenizer_path
from reelmart.scratch import new_scratch_path

TOXICITY_THRESHOLD = 0.7
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
SEQUENCE_TOKENS = 2048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents; return word counts and a text digest."""
    deduplicated = substring_dedup.remove_repeated_passages(
        read_table(spark, data_dir, "documents"), 13
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's word pieces by greedy matching against the byte-level vocabulary."""
    vocabulary = token_counts.Vocabulary.from_file(tokenizer_path("byte_bpe_50k.json"))
    return token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), vocabulary
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels for evaluation."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(1, of=3)
    model = toxicity.train_toxicity_model(docs, labels.where(~held_out))
    scores = toxicity.score_toxicity(docs, model)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    evidence_cols = ["n_matches", "n_misspelt", "n_quoted"]
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *evidence_cols
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a token store, read it back, and return each document's position and checksum."""
    path = new_scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_store(
        docs, path, tokenizer_path("word_bpe_49k.json"), end_id=2
    )
    stored = token_files.read_token_store(spark, path)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts and a digest of the rule spans.

    A rule's span covers its whole match, so an assignment's span starts at the variable name.
    """
    docs = read_table(spark, data_dir, "documents")
    model = secret_scan.train_randomness_model(
        secret_scan.build_weakly_labelled_tokens(docs)
    )

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(labels, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span["kind"] == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    rule_spans = F.filter("spans", lambda span: span["kind"] != secret_scan.RANDOM_KIND)
    return secret_scan.find_secrets(docs, model, whole_matches=True).select(
        "doc_id",
        *(count_spans(rule.kind) for rule in secret_scan.RULES),
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(secret_scan.RANDOM_KIND),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability and a unigram baseline, holding out a seventh."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    model = language_model.train_language_model(docs.where(~held_out))
    return language_model.score_documents(docs, model).select(
        *("doc_id", held_out.alias("held_out"), "n_tokens", "n_known"),
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        *(col("unigram_score").alias("base_score"), "score", "perplexity"),
    )


def build_packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus and return each chunk with its sequence id and checksum."""
    return pack_documents(read_table(spark, data_dir, "documents")).drop("ids")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack `docs` into sequences. Each contains a single chunk, so `offset` is always 0."""
    spark = docs.sparkSession
    tokenizer = tokenizer_path("byte_bpe_50k.json")
    path = new_scratch_path(spark, "buckets")
    packing.write_buckets(
        docs, path, tokenizer, end_id=1, max_length=SEQUENCE_TOKENS, by_id=False
    )
    return packing.read_buckets(spark, path).select(
        *("doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"),
        *("sequence_id", lit(0).cast("long").alias("offset"), "batch", "ids"),
    )


def evaluate_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the rules and classifier."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality.score_quality(docs, quality.train_quality_model(docs, labels))


def find_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash.near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    fingerprint = format_string("%016x", "fingerprint").alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id")


def flag_contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report which items match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count and the smallest id in its Jaccard group."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard_join.find_similar_groups(docs, shingle=5, min_similarity=0.8)


def prefix_trie_report(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return one row per conversation trie node. `saved_tokens` counts each byte as a token."""
    trie = prefix_trie.build_prefix_trie(turns, conversations)
    return trie.nodes.join(
        prefix_trie.compute_end_digests(trie.ends), "node", "left"
    ).select(
        *("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves"),
        col("saved_bytes").alias("saved_tokens"),
        coalesce("ends_sha256", sha2(lit(""), 256)).alias("ends_sha256"),
    )


def compute_token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and score links by frequency."""
    tokenizers = map(tokenizer_path, ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = alignment.align_tokens(
        read_table(spark, data_dir, "documents"), *tokenizers
    )
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    scored = alignment.score_links(
        aligned.withColumn("groups_sha256", digest).drop("groups")
    )
    count_cols = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    return scored.select("doc_id", *count_cols, "groups_sha256")


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership by the id's CRC32, reproducible in any tool. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
