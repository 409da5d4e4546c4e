"""Detect rentals whose facts may be incorrect, using digests saved by a build or correction.

The saved digests record which source data produced which facts. Where neither has changed since,
the facts are still correct, regardless of which jobs ran in between. This requires neither a change
log nor ordered ids.

The paid-rental fact has no ids, so every difference is mapped to a column that all facts have: the
rental timestamp. Rental and fact digests are keyed by the hour of that timestamp. Digests of the
other tables are keyed by the join key that links them to a rental.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date

from reelmart.functions.dates import day_of, to_calendar_date
from reelmart.jobs.facts import FACTS
from reelmart.operators.columns import union_by_name
from reelmart.operators.digests import (
    KeyRanges,
    merge_digests,
    compare_digests,
    fit_shifts,
    compute_table_digests,
    is_shift_valid,
)
from reelmart.operators.joins import filter_by_keys
from reelmart.plans.facts import SOURCE_COLUMNS
from reelmart.scratch import Scratch
from reelmart.sources import Source
from reelmart.warehouse import Warehouse

SHIFTS = "shifts"
STORED_TABLES = (*FACTS, "dim_date")

# The key column that defines each table's digest ranges.
SOURCE_KEY_COLUMNS = {
    "payment": "rental_id",
    "inventory": "inventory_id",
    "film": "film_id",
    "rental_customer": "customer_id",
    "staff": "staff_id",
    "store": "store_id",
}
# Tables that join to a rental only through an intermediate table.
JOINED_VIA = {"film": "inventory", "store": "staff"}


@dataclass(frozen=True)
class Drift:
    """The changed key `ranges` per table, and the largest `share` of any table that they cover."""

    ranges: Mapping[str, list[int]]
    share: float


class StarDigests:
    """Digests for a single run. `source` must return the same rows on every read."""

    def __init__(self, source: Source, warehouse: Warehouse, scratch: Scratch):
        self._warehouse = warehouse
        self._scratch = scratch
        self._saved = warehouse.table("star_digests")
        self._shifts = self._saved.progress.get(SHIFTS, {})
        self._tables = {
            name: source.table(name).select(*cols)
            for name, cols in SOURCE_COLUMNS.items()
        }
        self._tables["payment"] = self._tables["payment"].dropna(subset="rental_id")
        # Cached by `drift` so that `save` does not have to rescan the sources.
        self._of_sources, self._well_cut = None, set()

    def drift(self) -> Drift | None:
        """Return the changes since the digests were saved, or None if there are no saved digests.

        Scans the sources and the facts once, and shuffles only digests.
        """
        if not self._shifts:
            return None
        tables = self._tables | self._stored(*STORED_TABLES)
        current_df = self._scratch.materialize(
            _compute_range_digests(tables, self._shifts)
        )
        self._of_sources = current_df.where(~col("name").isin(*STORED_TABLES))
        comparisons = compare_digests(
            self._saved.read(), current_df, ["name"]
        ).collect()
        self._well_cut = {
            row.name
            for row in comparisons
            if row.name in self._tables
            and is_shift_valid(self._shifts[row.name], row.rows, row.ranges)
        }
        changed_shares = [row.share for row in comparisons if row.name != "dim_date"]
        changed_ranges = {
            row.name: row.differing for row in comparisons if row.differing
        }
        return Drift(changed_ranges, max(changed_shares, default=0))

    def moments(self, drift: Drift) -> DataFrame:
        """Return each distinct `rental_date`, including null, whose facts may be wrong or missing."""

        def in_changed_range(name: str) -> Column:
            return _get_key_ranges(name, self._shifts).among(drift.ranges.get(name, []))

        rental_df = self._tables["rental"]
        hour_ranges = {
            range_id
            for name in ("rental", *FACTS)
            for range_id in drift.ranges.get(name, [])
        }
        is_affected = in_hours = _get_key_ranges("rental", self._shifts).among(
            hour_ranges
        )
        for name in SOURCE_KEY_COLUMNS.keys() - JOINED_VIA.keys():
            is_affected |= in_changed_range(name)
        # If a rental was deleted or its timestamp changed, only the facts have the old timestamp.
        affected_dfs = [
            rental_df.where(is_affected),
            *(self._warehouse.read(n).where(in_hours) for n in FACTS),
        ]
        for name in JOINED_VIA.keys() & drift.ranges.keys():
            via_table = JOINED_VIA[name]
            keys_df = (
                self._tables[via_table]
                .where(in_changed_range(name))
                .select(SOURCE_KEY_COLUMNS[via_table])
            )
            affected_dfs.append(
                filter_by_keys(rental_df, self._scratch.materialize(keys_df))
            )
        timestamps_df = union_by_name(df.select("rental_date") for df in affected_dfs)
        return self._scratch.materialize(timestamps_df.distinct())

    def fact_days(self) -> DataFrame:
        """Return the calendar dates of both fact tables as `rental_date`, including duplicates.

        Call this only once the facts are final: the same scan computes their digests for `save`.
        """
        return self._of_facts.select(col("day").alias("rental_date"))

    def save(self) -> None:
        """Save digests that mark the stored facts and `dim_date` as correct for this source.

        Key ranges are resized as the source grows.
        """
        shifts = self._new_shifts
        source_digests = self._of_sources
        if shifts != self._shifts or source_digests is None:
            source_digests = _compute_range_digests(self._tables, shifts)
        calendar_digests = _compute_range_digests(self._stored("dim_date"), shifts)
        digests_df = union_by_name(
            [source_digests, merge_digests(self._of_facts), calendar_digests]
        ).repartition(1)
        old_files = self._saved.addresses(self._saved.files())
        self._saved.replace_files(old_files, digests_df, progress={SHIFTS: shifts})

    @cached_property
    def _new_shifts(self) -> dict[str, int]:
        """Shifts per table. Fitting scans a table, so only those without a valid shift are refit."""
        names = [name for name in self._tables if name not in self._well_cut]
        keys = {name: self._tables[name].select(_key(name)) for name in names}
        return self._shifts | (fit_shifts(keys) if keys else {})

    @cached_property
    def _of_facts(self) -> DataFrame:
        """Fact digests by range and day. Both derive from `rental_date`, so cardinality is low."""
        day = to_calendar_date("rental_date")
        return self._scratch.materialize(
            _compute_range_digests(self._stored(*FACTS), self._new_shifts, day=day)
        )

    def _stored(self, *names: str) -> dict[str, DataFrame]:
        tables = map(self._warehouse.table, names)
        return {table.name: table.read() for table in tables if table.exists()}


def _compute_range_digests(
    tables: Mapping[str, DataFrame], shifts: Mapping[str, int], **group_by: Column
) -> DataFrame:
    tables_with_ranges = {
        name: (df, _get_key_ranges(name, shifts)) for name, df in tables.items()
    }
    return compute_table_digests(tables_with_ranges, **group_by)


def _get_key_ranges(name: str, shifts: Mapping[str, int]) -> KeyRanges:
    return KeyRanges(
        _key(name), shifts[name if name in SOURCE_KEY_COLUMNS else "rental"]
    )


def _key(name: str) -> Column:
    if name in SOURCE_KEY_COLUMNS:
        return col(SOURCE_KEY_COLUMNS[name])
    hour = F.hour(col("rental_date").cast("timestamp_ntz"))
    return unix_date(day_of("rental_date")).cast("long") * 24 + hour
