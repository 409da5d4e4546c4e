"""Entry points that run the account matching queries against a source address."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.identity.duplicates import find_duplicate_groups
from reelmart.identity.similar_names import MIN_SIMILARITY, suggest_matches
from reelmart.sources import open_source


def customer_duplicate_groups(spark: SparkSession, address: str) -> DataFrame:
    """Group accounts that share an email or phone number under one master key."""
    return find_duplicate_groups(open_source(spark, address).table("rental_customer"))


def customer_fuzzy_match(
    spark: SparkSession, address: str, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Find accounts with similar names but different contact details, for manual review."""
    source = open_source(spark, address)
    return suggest_matches(
        *source.tables("rental_customer", "customer_update"), min_similarity
    )
