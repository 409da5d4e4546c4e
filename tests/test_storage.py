import shutil

import pyarrow.parquet as pq
import pytest
from reelmart.storage import writers
from tests.faults import data_files
from tests.tables import make_df


def make_numbers_df(spark, *rows):
    return make_df(spark, list(rows), "n long, part string").coalesce(1)


def test_repeated_appends_duplicate_rows_and_use_snappy(spark, tmp_path):
    df = make_numbers_df(spark, (1, "static"))
    for _ in range(2):
        writers.write_parquet_snappy(df, f"{tmp_path}/flat")
        writers.write_partitioned_append(df, f"{tmp_path}/parts", "part")
    for folder in ("flat", "parts/part=static"):
        files = list((tmp_path / folder).glob("*.parquet"))
        assert [pq.read_metadata(file).num_rows for file in files] == [1, 1]
        assert pq.read_metadata(files[0]).row_group(0).column(0).compression == "SNAPPY"


CHANGES = {
    "append": (
        lambda table, df: table.append(df, {"mark": 2}),
        [(1, "a"), (2, "b"), (3, "a"), (4, "c d")],
    ),
    "overwrite": (lambda table, df: table.overwrite(df), [(3, "a"), (4, "c d")]),
    "replace_partitions": (
        lambda table, df: table.replace_partitions(["a", "b", "c d"], df),
        [(3, "a"), (4, "c d")],
    ),
}
