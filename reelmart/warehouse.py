"""Table locations and partitioning under the warehouse root directory."""

from collections.abc import Iterable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from reelmart.filesystem import ManagedDirectory
from reelmart.operators.columns import PARTITION_COLUMN
from reelmart.scratch import get_scratch_root
from reelmart.storage.table import Table

ID_BUCKET_COLUMN = "id_bucket"

# Table name -> (relative path, partition column).
TABLE_LAYOUTS = {
    "fact_rental": ("facts/fact_rental", PARTITION_COLUMN),
    "fact_rental_sql": ("facts/fact_rental_sql", PARTITION_COLUMN),
    "fact_rental_payment": ("facts/fact_rental_payment", ID_BUCKET_COLUMN),
    "fact_payment_match": ("facts/fact_payment_match", PARTITION_COLUMN),
    "fact_rental_lifecycle": ("facts/fact_rental_lifecycle", None),
    "fact_copies_out": ("facts/fact_copies_out", None),
    "fact_store_takings": ("facts/fact_store_takings", None),
    "held_rentals": ("facts/held_rentals", None),
    "held_payments": ("facts/held_payments", None),
    "unmatched_payments": ("facts/unmatched_payments", PARTITION_COLUMN),
    "dim_customer": ("dim_customer", None),
    "dim_customer_history": ("dim_customer_history", None),
    "dim_film": ("dim_film", None),
    "dim_store": ("dim_store", None),
    "dim_date": ("dim_date", None),
    "kiosk_accepted": ("kiosk/accepted", None),
    "kiosk_rentals": ("kiosk/rentals", None),
    "kiosk_received": ("kiosk/received", None),
    "kiosk_rejected": ("quarantine/kiosk_rejected", None),
    "kiosk_without_id": ("quarantine/kiosk_without_id", None),
    "rejected_rentals": ("quarantine/rejected_rentals", None),
    "customer_sketches": ("summaries/customer_sketches", None),
    "star_digests": ("summaries/star_digests", None),
    "fact_days": ("summaries/fact_days", None),
    "erased_accounts": ("summaries/erased_accounts", None),
    "wide_rentals": ("exports/wide_rentals", None),
}


@dataclass(frozen=True)
class Warehouse:
    """Provides access to the tables stored under `root`. See `Table` for `masking`."""

    spark: SparkSession
    root: str
    masking: bool = False
    _own_folder: ManagedDirectory | None = field(
        default=None, repr=False, compare=False
    )

    @classmethod
    def empty(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared directory for a standalone job run."""
        managed_dir = ManagedDirectory(
            spark, f"{get_scratch_root(spark)}/reelmart", "warehouse"
        )
        return cls(spark, managed_dir.path, _own_folder=managed_dir)

    def with_masking(self) -> "Warehouse":
        return replace(self, masking=True)

    def table(self, name: str) -> Table:
        relative_path, partition_by = TABLE_LAYOUTS[name]
        return Table(
            self.spark,
            f"{self.root.rstrip('/')}/{relative_path}",
            partition_by,
            self.masking,
        )

    def purge(self, names: Iterable[str]) -> list[str]:
        """Return the given tables' expired data directories that the caller must delete.

        The library only deletes files created by the current run, so expired directories are
        removed automatically only in a warehouse created by `empty`.
        """
        expired_dirs = [path for name in names for path in self.table(name).expired()]
        if not self._own_folder:
            return expired_dirs
        for path in expired_dirs:
            self._own_folder.remove_part(path)
        return []

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()
