"""Load paid-rental facts that match a predicate, using existing keys instead of a watermark.

A watermark cannot track a filtered load. This fact table stores `rental_id` and `payment_id`
instead, so each run inserts only the missing payments. Progress is derived from the rows
themselves, so a failure cannot leave the two out of sync. A table is loaded either by key or by
watermark, never both. `corrections` supports both strategies.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from reelmart.jobs.incremental import LOAD_NO
from reelmart.jobs.report import WriteResult, failures_reported, report_write
from reelmart.operators.joins import narrow_to
from reelmart.operators.skew import is_broadcastable
from reelmart.plans import facts
from reelmart.plans.lookups import PAYMENT_COLUMNS, join_payment_inner
from reelmart.plans.rentals import (
    STORE_INVENTORY_JOIN_TABLES,
    join_rental_store_and_inventory,
)
from reelmart.scratch import Scratch
from reelmart.sources import Source
from reelmart.storage.table import Table
from reelmart.warehouse import Warehouse

FACT_KEY_COLUMNS = ("rental_id", "payment_id")

KEYED_PAYMENT_COLUMNS = ("payment_id", *PAYMENT_COLUMNS)


def load_paid_facts(
    source: Source,
    warehouse: Warehouse,
    condition: str | None = None,
    numbered: bool = False,
) -> WriteResult:
    """Append the paid-rental facts that match `condition` and have not been loaded yet.

    `condition` is a SQL predicate over rental_id, rental_date, customer_id, staff_id, amount,
    payment_date, film_id and store_id. Spark pushes each part down to the relevant table scan or
    to the source database. `numbered` adds a `load_no` column with the run's sequence number.
    """
    table = warehouse.table("fact_rental")
    with failures_reported(table), Scratch(warehouse.spark) as scratch:
        if table.exists() and not is_keyed(table):
            raise ValueError(
                f"{table.path} has no payment ids to tell which rows it holds"
            )
        new_facts = _find_missing_facts(source, table, condition, scratch)
        if not numbered:
            return report_write(table, table.append(new_facts))
        load_no = table.progress.get(LOAD_NO, 0) + 1
        new_facts = new_facts.withColumn(LOAD_NO, lit(load_no))
        return report_write(table, table.append(new_facts, {LOAD_NO: load_no}))


def is_keyed(table: Table) -> bool:
    return table.exists() and "payment_id" in table.read().columns


def _find_missing_facts(
    source: Source, table: Table, condition: str | None, scratch: Scratch
) -> DataFrame:
    def build_facts(payments: DataFrame) -> DataFrame:
        enriched_rentals = join_rental_store_and_inventory(
            *source.tables(*STORE_INVENTORY_JOIN_TABLES)
        )
        joined = join_payment_inner(enriched_rentals, payments, KEYED_PAYMENT_COLUMNS)
        return facts.build_paid_fact_rows(
            joined.where(condition) if condition else joined, also=FACT_KEY_COLUMNS
        )

    payment = source.table("payment")
    if not table.exists():
        return build_facts(payment)
    existing_ids = table.read().select("payment_id")
    if not condition or is_broadcastable(existing_ids):
        return build_facts(payment.join(existing_ids, "payment_id", "left_anti"))
    # Apply the predicate first so that only the existing ids that could match are shuffled.
    candidate_facts = scratch.materialize(build_facts(payment))
    prefiltered_ids = narrow_to(existing_ids, candidate_facts.select("payment_id"))
    return candidate_facts.join(prefiltered_ids, "payment_id", "left_anti").select(
        candidate_facts.columns
    )
