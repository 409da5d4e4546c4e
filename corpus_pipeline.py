"""From raw documents to training sequences: filter, deduplicate, decontaminate, redact, pack.

    spark-submit corpus_pipeline.py TABLES OUTPUT

TABLES contains `documents`, `labels` and `benchmark` as Parquet. Each stage takes (spark, docs,
TABLES) and processes the previous stage's full output. All but the last preserve the columns of
`docs`, and every stage accepts empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from reelmart.llm import decontamination, quality, secret_scan, simhash
from reelmart.llm.queries import (
    MAX_BIT_DISTANCE,
    SHINGLE_WORDS,
    pack_documents,
    read_table,
)
from reelmart.scratch import materialize
from reelmart.session import get_spark_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or classifier, including null and empty text."""
    model = quality.train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return quality.filter_by_quality(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows with null or empty text are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` if present. Keeps all rows; null text stays null."""
    model = secret_scan.train_randomness_model(
        secret_scan.build_weakly_labelled_tokens(docs)
    )
    redacted = secret_scan.redact_secrets(docs, model)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of token ids per training sequence. Null text yields only the end token."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    sequences = run(get_spark_session("corpus-pipeline"), args.tables)
    sequences.write.partitionBy("length").parquet(args.output)


if __name__ == "__main__":
    main()
