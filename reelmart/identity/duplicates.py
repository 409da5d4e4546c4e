"""Find duplicate accounts linked directly or transitively by a shared email or phone number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, lit

from reelmart.functions.text import email_key, phone_key
from reelmart.operators.components import connected_components
from reelmart.operators.joins import join_lookup


def find_duplicate_groups(customer: DataFrame) -> DataFrame:
    """Return every account with its duplicate group's lowest id (`master_key`) and size."""
    # Emails contain '@' and phone keys are digits only, so they share a column without colliding.
    contacts = customer.select(
        "customer_id",
        explode(array(email_key("email"), phone_key("phone"))).alias("contact"),
    ).dropna()
    # Link each account to the lowest id with the same contact, giving O(n) edges instead of O(n^2).
    min_ids = (
        contacts.groupBy("contact")
        .agg(F.min("customer_id").alias("first"), count("*").alias("accounts"))
        .where(col("accounts") > 1)
    )
    edges = join_lookup(
        contacts, min_ids, "contact", null_safe=True, spread_by="customer_id"
    )

    components = connected_components(edges.select("customer_id", "first"))
    key_map = components.toDF("customer_key", "master_key")
    sizes = key_map.groupBy("master_key").agg((count("*") + 1).alias("group_size"))
    members = join_lookup(
        key_map, sizes, "master_key", null_safe=True, spread_by="customer_key"
    )
    duplicate_groups = members.unionByName(
        sizes.withColumn("customer_key", col("master_key"))
    )
    accounts = customer.select(col("customer_id").alias("customer_key"))
    return accounts.join(duplicate_groups, "customer_key", "left").select(
        "customer_key",
        coalesce("master_key", "customer_key").alias("master_key"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
