"""Validate and load batches of kiosk rentals."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelmart.jobs.report import WriteResult, failures_reported, log, report_write
from reelmart.plans.kiosk import validate_deliveries
from reelmart.scratch import Scratch
from reelmart.sources import Source
from reelmart.storage.merge import insert_new_rows, upsert
from reelmart.warehouse import Warehouse

# The latest batch takes precedence. The other columns are deterministic tiebreakers within a batch.
DELIVERY_ORDER = ("batch_no", "amount", "rental_date", "customer_id", "film_id")


@dataclass(frozen=True)
class ValidationResult:
    delivered: int
    accepted: int
    rejected: int


def validate_and_split(source: Source, warehouse: Warehouse) -> ValidationResult:
    """Validate kiosk rentals and overwrite the accepted and quarantine tables.

    Invalid rows never fail the job, and every input row is written to exactly one of the tables.
    """
    deliveries, customer, film = source.tables(
        "rental_export", "rental_customer", "film"
    )
    accepted_table = warehouse.table("kiosk_accepted")
    rejected_table = warehouse.table("kiosk_rejected")
    is_accepted = col("reject_reason").isNull()
    with failures_reported(accepted_table), Scratch(warehouse.spark) as scratch:
        validated_df = scratch.materialize(
            validate_deliveries(deliveries, customer, film)
        )
        counts = ValidationResult(
            delivered=deliveries.count(),
            accepted=accepted_table.overwrite(
                validated_df.where(is_accepted).drop("reject_reason")
            ),
            rejected=rejected_table.overwrite(validated_df.where(~is_accepted)),
        )
        if counts.accepted + counts.rejected != counts.delivered:
            raise RuntimeError(f"The counts do not add up: {counts}")
    log.info("Validated kiosk deliveries: %s", counts)
    return counts


def merge_deliveries(warehouse: Warehouse, deliveries: DataFrame) -> WriteResult:
    """Upsert kiosk rentals by `rental_id` and quarantine rows with a null key.

    Batches may arrive out of order and can safely be replayed.
    """
    table = warehouse.table("kiosk_rentals")
    has_id = col("rental_id").isNotNull()
    with failures_reported(table):
        insert_new_rows(warehouse.table("kiosk_without_id"), deliveries.where(~has_id))
        changed_count = upsert(
            table, deliveries.where(has_id), ["rental_id"], DELIVERY_ORDER
        )
        return report_write(table, changed_count)
