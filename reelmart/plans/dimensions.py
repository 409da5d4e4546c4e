"""Customer, film and store dimensions.

Each dimension key is the source ID renamed to `*_key`. Facts keep the `*_id` names, so reports
join on `customer_id = customer_key`. All rows and all other columns pass through unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from reelmart.functions.text import full_name
from reelmart.operators.columns import rename_columns


def dim_customer(customer: DataFrame) -> DataFrame:
    renamed = rename_columns(customer, {"customer_id": "customer_key"})
    return renamed.withColumn("full_name", full_name("first_name", "last_name"))


def dim_film(film: DataFrame) -> DataFrame:
    return rename_columns(film, {"film_id": "film_key"})


def dim_store(store: DataFrame) -> DataFrame:
    return rename_columns(store, {"store_id": "store_key"})


def with_inferred_members(
    dimension: DataFrame, key: str, fact_keys: DataFrame
) -> DataFrame:
    """Add an inferred member with null attributes for each fact key missing from the dimension.

    The paid-rental fact does not validate customer or film keys, so a report that joins a dimension
    would silently drop revenue for unmatched keys. `fact_keys` must have a single column, and
    `is_inferred` flags the added rows.
    """
    missing_keys = (
        fact_keys.toDF(key)
        .dropna()
        .distinct()
        .join(dimension.select(key), key, "left_anti")
    )
    return dimension.withColumn("is_inferred", lit(False)).unionByName(
        missing_keys.withColumn("is_inferred", lit(True)), allowMissingColumns=True
    )
