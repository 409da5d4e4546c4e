"""Suggest duplicate accounts by fuzzy name matching, where email and phone do not match.

Names are normalized to ignore case, accents, script and the order of first and last name, and an
account's previous names are included. Two names match if one part is equal and the other is
equal, differs by one typo, or has an extra suffix. Names of any length are considered, and
matches are filtered by a similarity threshold.

To avoid pairwise comparison, each name generates one pattern per possible typo, such as `sm?th`,
and names that share a pattern match by construction. Each is linked to the oldest account with
that pattern, so n accounts with the same name yield n - 1 suggestions that still connect them all.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    bit_xor,
    coalesce,
    col,
    count,
    get,
    greatest,
    inline,
    lead,
    least,
    length,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from reelmart.functions.names import fold_name
from reelmart.functions.text import email_key, full_name, phone_key
from reelmart.operators.joins import join_lookup, join_null_safe
from reelmart.operators.skew import shuffle_partitions
from reelmart.plans.history import current_customers, customer_versions
from reelmart.scratch import materialize

MIN_SIMILARITY = 0.8

# Ordered from strongest to weakest evidence.
MATCH_TYPES = ["same_name", "typo", "ending"]
_SAME, _TYPO, _ENDING = range(3)


def suggest_matches(
    customer: DataFrame, updates: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return one row per account and `match_key`, an older account that may be the same person.

    `similarity` is 1 minus the fraction of letters that differ between the matched names. It is
    halved when a name part is missing, since only half of the evidence is available.
    """
    names = _normalize_names(customer_versions(customer, updates))
    # Deduplicate spellings so each is matched once, regardless of how many accounts share it.
    spellings = materialize(
        names.groupBy("one", "other").agg(F.min("account").alias("oldest"))
    )

    exact_matches = join_lookup(
        names, spellings, ["one", "other"], spread_by="account"
    ).select(
        "account",
        "oldest",
        lit(_SAME).alias("kind"),
        _name_completeness().alias("similarity"),
    )
    pairs = materialize(
        exact_matches.unionByName(_match_similar_spellings(spellings, min_similarity))
        .where(
            (col("account") != col("oldest")) & (col("similarity") >= min_similarity)
        )
        .groupBy(
            greatest("account", "oldest").alias("customer_key"),
            least("account", "oldest").alias("match_key"),
        )
        .agg(F.min("kind").alias("kind"), F.max("similarity").alias("similarity"))
    )

    details = current_customers(customer, updates).select(
        "customer_id",
        struct(
            full_name("first_name", "last_name").alias("name"),
            email_key("email").alias("email"),
            phone_key("phone").alias("phone"),
            "store_id",
        ),
    )
    # `match_key` is skewed: all accounts with a common name match the same oldest account.
    enriched = pairs.join(details.toDF("customer_key", "own"), "customer_key")
    lookup = details.toDF("match_key", "match")
    joined = join_lookup(
        enriched, lookup, "match_key", spread_by="customer_key", keys_from=pairs
    )
    return joined.where(~_shared("email") & ~_shared("phone")).select(
        "customer_key",
        "match_key",
        col("own.name").alias("full_name"),
        col("match.name").alias("match_name"),
        get(lit(MATCH_TYPES), "kind").alias("match_kind"),
        "similarity",
        _shared("store_id").alias("same_store"),
    )


def _normalize_names(versions: DataFrame) -> DataFrame:
    """Normalize current and previous names into two sorted parts. `one` is '' if it is missing."""
    raw_names = versions.select("customer_id", "first_name", "last_name").distinct()
    parts = (coalesce(fold_name(name), lit("")) for name in ("first_name", "last_name"))
    normalized = raw_names.select("customer_id", sort_array(array(*parts))).toDF(
        "account", "parts"
    )
    names = materialize(normalized).select(
        "account", col("parts")[0].alias("one"), col("parts")[1].alias("other")
    )
    return names.where(col("other") != "")


def _name_completeness() -> Column:
    return when(col("one") == "", 0.5).otherwise(1.0)


def _match_similar_spellings(spellings: DataFrame, min_similarity: float) -> DataFrame:
    """Link each spelling's oldest account to the oldest account that shares one of its patterns."""
    similarity = (1 - col("changed") / col("letters")) * col("completeness")
    patterns = (
        _explode_split_points(spellings)
        .select(
            "account", "letters", "completeness", "key", inline(_build_match_patterns())
        )
        .withColumn("similarity", similarity)
        .where(col("rest").isNotNull() & (col("similarity") >= min_similarity))
    )
    oldest_account = F.min(when(col("leads"), col("account")))
    match_targets = (
        patterns.groupBy("key", "rest")
        .agg(oldest_account.alias("oldest"), count("*").alias("names"))
        .where(col("oldest").isNotNull() & (col("names") > 1))
    )
    matched = join_null_safe(
        patterns.where(col("changed") > 0), match_targets, ["key", "rest"]
    )
    return matched.select("account", "oldest", "kind", "similarity")


def _explode_split_points(spellings: DataFrame) -> DataFrame:
    """Return one row per split point in each name part, in time linear in the name's length.

    `key` hashes the other part and the prefix before the split. `tail0` hashes the suffix after it,
    and `tail1` and `tail2` skip the suffix's first one and two letters. Prefix and suffix hashes
    are a running XOR of hashes of each letter and its offset from the start or end, respectively.
    """
    name_hash = xxhash64("one", "other")
    # Each name explodes into dozens of patterns, so partitioning by file size gives too few tasks.
    repartitioned = spellings.withColumn("name", name_hash).repartition(
        shuffle_partitions(spellings), "name"
    )
    part_orderings = array(
        struct(col("one").alias("part"), col("other").alias("fixed")),
        struct(col("other").alias("part"), col("one").alias("fixed")),
    )
    parts = repartitioned.select(
        "name",
        col("oldest").alias("account"),
        (length("one") + length("other")).alias("letters"),
        _name_completeness().alias("completeness"),
        posexplode(part_orderings).alias("side", "pair"),
    )
    letters = array_append(array_remove(split("pair.part", ""), ""), lit(""))
    sized_parts = parts.withColumns(
        {"size": length("pair.part"), "fixed": xxhash64("pair.fixed")}
    )
    columns = [column for column in sized_parts.columns if column != "pair"]
    split_points = sized_parts.select(
        *columns, posexplode(letters).alias("position", "letter")
    )

    window = Window.partitionBy("name", "side").orderBy("position")
    suffix_length = col("size") - col("position")
    hash_from_start = xxhash64("letter", "position")
    hash_from_end = xxhash64("letter", suffix_length)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    part_hash = bit_xor(hash_from_end).over(unbounded_window)
    tail1 = part_hash.bitwiseXOR(bit_xor(hash_from_end).over(window))
    prefix_hash = bit_xor(hash_from_start).over(window).bitwiseXOR(hash_from_start)
    return split_points.withColumns(
        {
            "left": suffix_length,
            "key": xxhash64("fixed", prefix_hash),
            "next": lead("letter").over(window),
            "tail0": tail1.bitwiseXOR(hash_from_end),
            "tail1": tail1,
            "tail2": tail1.bitwiseXOR(lead(hash_from_end).over(window)),
        }
    )


def _build_match_patterns() -> Column:
    """Build the patterns for a name part at a split point. `rest` hashes everything after it.

    `changed` is the number of letters that differ from other names with the pattern. Only a name
    without the suffix can be a suffix pattern's target (`leads`), since two different suffixes do
    not match.
    """
    suffix_length = col("left")

    def build_pattern(
        condition: Column,
        tokens: list,
        match_type: int,
        edit_distance: Column | int,
        is_target=True,
    ) -> Column:
        return struct(
            when(condition, xxhash64(*map(lit, tokens))).alias("rest"),
            lit(match_type).alias("kind"),
            lit(edit_distance).alias("changed"),
            lit(is_target).alias("leads"),
        )

    transposition = [least("letter", "next"), greatest("letter", "next"), col("tail2")]
    return array(
        build_pattern(suffix_length >= 1, ["?", col("tail1")], _TYPO, 1),
        build_pattern(suffix_length >= 0, ["?", col("tail0")], _TYPO, 1),
        build_pattern(suffix_length >= 2, transposition, _TYPO, 1),
        build_pattern(
            col("position") > 0,
            ["*"],
            _ENDING,
            suffix_length,
            is_target=suffix_length == 0,
        ),
    )


def _shared(field: str) -> Column:
    return coalesce(col(f"own.{field}") == col(f"match.{field}"), lit(False))
