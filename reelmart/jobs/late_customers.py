"""Handle late-arriving customers by holding their rentals and replaying them on arrival."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from reelmart.functions.money import to_money, money_sum
from reelmart.jobs.facts import (
    repartition_if_monthly,
    load_fact,
    get_partition_value,
    read_source_tables,
)
from reelmart.jobs.incremental import (
    WATERMARK,
    KeyRange,
    incremental_load,
    loaded_keys_predicate,
)
from reelmart.jobs.report import WriteResult, failures_reported, report_write
from reelmart.operators.joins import flag_known_keys, join_lookup
from reelmart.plans import facts
from reelmart.plans.rentals import (
    DIMENSION_JOIN_TABLES,
    join_staff_store,
    join_film_attributes,
)
from reelmart.scratch import Scratch, materialize
from reelmart.sources import Source
from reelmart.storage.merge import delete_and_insert
from reelmart.warehouse import Warehouse


def load_and_hold(
    source: Source, warehouse: Warehouse, monthly: bool = False
) -> WriteResult:
    """Load the all-rental fact table and hold rentals that fail only the customer lookup.

    A regular load drops these rentals permanently, since the watermark advances past them.
    """
    held_table = warehouse.table("held_rentals")
    # Hold rentals first so that none are lost if a customer arrives between the two steps.
    with source.frozen(facts.SOURCE_COLUMNS) as snapshot:
        incremental_load(
            held_table,
            source.table("rental"),
            "rental_id",
            partial(_find_rentals_missing_customer, snapshot),
        )
    return load_fact(
        source,
        warehouse,
        "fact_rental_sql",
        monthly,
        up_to=held_table.progress[WATERMARK],
    )


def _find_rentals_missing_customer(source: Source, keys: KeyRange) -> DataFrame:
    """Return rentals in the key range that have an unknown customer but pass all other lookups."""
    tables = read_source_tables(source, DIMENSION_JOIN_TABLES, keys.condition)
    rental, inventory, film, customer, staff, store = tables
    with_customer_id = rental.dropna(subset="customer_id")
    customer_ids = customer.select("customer_id")
    unmatched_rentals = join_lookup(
        with_customer_id,
        customer_ids,
        "customer_id",
        "left_anti",
        spread_by="rental_id",
    )
    with_store = join_staff_store(unmatched_rentals, staff, store)
    return facts.select_rental_keys(
        join_film_attributes(with_store, inventory, film, keys_from=rental)
    )


def replay_held_rentals(
    warehouse: Warehouse, customers: DataFrame, payment: DataFrame
) -> DataFrame:
    """Append held rentals whose `customer_id` is now in `customers` to the all-rental fact table.

    Returns every rental that was held, with its `status` and the `fact_rows` and `revenue` added
    by this replay. Rentals already in the fact table are not inserted again.
    """
    fact_table = warehouse.table("fact_rental_sql")
    held_table = warehouse.table("held_rentals")
    customer_ids = customers.select("customer_id").distinct()
    with failures_reported(fact_table), Scratch(warehouse.spark) as scratch:
        held_rentals = held_table.read_with_file()
        flagged_rentals = flag_known_keys(
            held_rentals, customer_ids, "customer_id", "due", spread_by="rental_id"
        )
        # Skip rentals above the fact table's watermark, since a later load would duplicate them.
        is_ready = col("due") & expr(loaded_keys_predicate(fact_table, "rental_id"))
        flagged_rentals = scratch.materialize(
            flagged_rentals.withColumn("due", is_ready)
        )
        ready_rentals = flagged_rentals.where("due")
        ready_ids = ready_rentals.select("rental_id")

        existing_ids = join_lookup(
            fact_table.read().select("rental_id"), ready_ids, "rental_id", "left_semi"
        )
        missing_rentals = ready_rentals.join(
            existing_ids.distinct(), "rental_id", "left_anti"
        )
        matched_payments = join_lookup(
            payment, ready_ids, "rental_id", "left_semi", spread_by="payment_id"
        )
        new_facts = scratch.materialize(
            facts.build_all_fact_rows(
                missing_rentals,
                scratch.materialize(matched_payments),
                get_partition_value(fact_table),
            )
        )
        report_write(
            fact_table, fact_table.append(repartition_if_monthly(fact_table, new_facts))
        )
        delete_and_insert(
            held_table, ready_rentals, ["rental_id"], held_table.read().limit(0)
        )

        totals = new_facts.groupBy("rental_id").agg(
            count("*").alias("fact_rows"), money_sum("amount").alias("revenue")
        )
        return materialize(
            flagged_rentals.join(totals, "rental_id", "left").select(
                "rental_id",
                "customer_id",
                when(col("due"), "loaded").otherwise("waiting").alias("status"),
                coalesce("fact_rows", lit(0)).alias("fact_rows"),
                to_money("revenue").alias("revenue"),
            )
        )
