"""The star schema denormalized into one wide table, for reporting tools that cannot join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from reelmart.operators.joins import join_lookup

# Dimension -> (fact foreign key, dimension key, attributes to select).
_ATTRIBUTES = {
    "dim_date": (
        "date_id",
        "date_id",
        ["year", "quarter", "day_of_week", "is_weekend"],
    ),
    "dim_customer": ("customer_id", "customer_key", ["full_name", "active"]),
    "dim_film": ("film_id", "film_key", ["title", "category", "rating"]),
    "dim_store": ("store_id", "store_key", ["city"]),
}
DIMENSIONS = tuple(_ATTRIBUTES)


def denormalize_facts(facts: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Left join dimension attributes onto facts. Rows with unmatched keys get null attributes."""
    # Fact rows have no unique ID and may be identical, so salt hot keys by input partition ID.
    wide = facts.withColumn("_task", spark_partition_id())
    # Join customers first, while rows are narrow, to keep film titles out of that shuffle.
    for dim_name in ("dim_customer", "dim_film", "dim_store", "dim_date"):
        fact_key, dim_key, attributes = _ATTRIBUTES[dim_name]
        lookup = dimensions[dim_name].select(col(dim_key).alias(fact_key), *attributes)
        wide = join_lookup(
            wide, lookup, fact_key, "left", spread_by="_task", keys_from=facts
        )
    columns = (
        column for key, _, names in _ATTRIBUTES.values() for column in (key, *names)
    )
    return wide.select("amount", *columns)
