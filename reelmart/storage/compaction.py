"""Compact the small files left by frequent appends and permanently remove masked rows."""

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count, lit, substring_index

from reelmart.functions.money import money_sum
from reelmart.storage.table import FILE, FILE_SIZE, Table

DEFAULT_FILE_BYTES = 128 * 1024 * 1024


class CompactionError(RuntimeError):
    """The rewritten files failed validation against the originals. The table is unchanged."""


@dataclass(frozen=True)
class CompactionResult:
    files_before: int
    files_after: int
    rows: int


def compact(
    table: Table,
    file_bytes: int = DEFAULT_FILE_BYTES,
    amount_col: str | None = "amount",
) -> CompactionResult:
    """Compact each partition's small files into files of up to `file_bytes`.

    Files that are already large enough are not read unless they have masked rows. The new files
    are committed only if their row count and sum of `amount_col` match those of the old files.
    """
    totals = [count("*").alias("rows"), money_sum(amount_col or lit(0)).alias("amount")]
    masked = table.masked_files()
    is_masked = substring_index(FILE, "/", -1).isin(
        [posixpath.basename(n) for n in masked]
    )
    candidates = table.read_with_file().where((col(FILE_SIZE) < file_bytes) | is_masked)
    groups = [
        group
        for group in _bin_pack_files(
            candidates.groupBy(FILE, FILE_SIZE).agg(*totals).collect(), file_bytes
        )
        if len(group) > 1 or table.name_of(group[0][FILE]) in masked
    ]
    files = [file for group in groups for file in group]
    if not files:
        return CompactionResult(0, 0, 0)
    expected = (sum(file.rows for file in files), sum(file.amount for file in files))

    def validate(written_df: DataFrame) -> None:
        actual = tuple(written_df.agg(*totals).first())
        if actual != expected:
            raise CompactionError(
                f"Rows and amount are {actual} and should be {expected}"
            )

    assignments = table.spark.createDataFrame(
        [
            (file[FILE], group_id)
            for group_id, group in enumerate(groups)
            for file in group
        ],
        f"{FILE} string, _target int",
    )
    compacted = candidates.join(assignments, FILE).repartitionById(
        len(groups), "_target"
    )
    paths = [file[FILE] for file in files]
    row_count = table.replace_files(
        paths, compacted.drop(FILE, FILE_SIZE, "_target"), validate
    )
    return CompactionResult(len(files), len(groups), row_count)


def _bin_pack_files(files: Sequence[Row], file_bytes: int) -> list[list[Row]]:
    """Bin-pack the files in each folder into groups of up to the target size."""
    groups, folder, remaining_bytes = [], None, 0
    for file in sorted(
        files, key=lambda f: (posixpath.dirname(f[FILE]), f[FILE_SIZE], f[FILE])
    ):
        if posixpath.dirname(file[FILE]) != folder or file[FILE_SIZE] > remaining_bytes:
            groups.append([])
            folder = posixpath.dirname(file[FILE])
            remaining_bytes = file_bytes
        groups[-1].append(file)
        remaining_bytes -= file[FILE_SIZE]
    return groups
