"""Streaming ingestion of kiosk deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelmart.storage.merge import insert_new_rows
from reelmart.streaming.base import start
from reelmart.warehouse import Warehouse


def stream_deliveries(
    deliveries: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Ingest kiosk rows, deduplicating across batches regardless of how late a duplicate arrives.

    A streaming dropDuplicates would keep unbounded state and send all duplicates of a row to one
    task. Instead, partial aggregation deduplicates before the shuffle, and the table acts as state.
    """

    def append_batch(batch_df: DataFrame, _: int) -> int:
        deduped_df = batch_df.drop("batch_no").distinct()
        return insert_new_rows(
            warehouse.table("kiosk_received"), deduped_df, prune_by="rental_id"
        )

    return start(deliveries, warehouse.table("kiosk_received"), append_batch, every)
