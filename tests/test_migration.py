"""Tests for reading Parquet files with mixed schemas and migrating them to a common schema."""

import shutil
from datetime import datetime, timezone
from decimal import Decimal
from itertools import permutations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import DataType

from reelmart.operators.widening import NoCommonTypeError, common_type
from reelmart.sources import layouts
from reelmart.sources.files import scan_parquet_prefix
from reelmart.storage.merge import delete_and_insert
from reelmart.storage.migration import migrate_fact
from tests.compare import sort_rows, collect_sorted
from tests.faults import data_files

BIG_ID = 2**63 - 1
# This local time falls in a DST gap in the session time zone.
DST_GAP_TIMESTAMP = datetime(2018, 11, 4, 0, 30, 0, 123456)


def put(path, **columns):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_three_schema_versions(table_dir):
    """Write three files with different schemas and return the expected (id, day, amount, partition) rows."""
    legacy_columns = {
        "id": pa.array([1, 1], pa.int32()),
        "day": [DST_GAP_TIMESTAMP.date()] * 2,
    }
    put(
        table_dir / "partition_date=2018%2F11 a+b/old.parquet",
        **legacy_columns,
        amount=[Decimal("0.10")] * 2,
    )
    put(
        table_dir / "a/_b/text.parquet",
        amount=[0.3, None],
        day=[DST_GAP_TIMESTAMP.isoformat(), None],
    )
    put(
        table_dir / "new.parquet",
        id=[BIG_ID],
        day=[DST_GAP_TIMESTAMP],
        amount=[1.5],
        partition_date=["own"],
    )
    return sort_rows(
        [
            *[(1, datetime(2018, 11, 4), 0.1, "2018/11 a+b")] * 2,
            (None, DST_GAP_TIMESTAMP, 0.3, "static"),
            (None, None, None, "static"),
            (BIG_ID, DST_GAP_TIMESTAMP, 1.5, "own"),
        ]
    )


@pytest.mark.parametrize(
    ("given", "common"),
    [
        ("tinyint;int;bigint;void", "bigint"),
        ("decimal(9,2);decimal(5,4);smallint", "decimal(11,4)"),
        ("bigint;decimal(9,2)", "decimal(21,2)"),
        ("decimal(38,0);decimal(9,2);float;int", "double"),
        ("date;string;timestamp;timestamp_ntz", "timestamp_ntz"),
        ("array<int>;array<bigint>", "array<bigint>"),
        ("struct<a:int,b:date>;struct<A:bigint>", "struct<a:bigint,b:date>"),
        ("bigint;double", None),
        ("decimal(38,0);decimal(9,2)", None),
        ("int;string", None),
        ("int;date", None),
        ("boolean;tinyint", None),
    ],
)
def test_common_type_is_order_independent(spark, given, common):
    for types in permutations(map(DataType.fromDDL, given.split(";"))):
        if common:
            assert common_type(types).simpleString() == common
        else:
            with pytest.raises(NoCommonTypeError):
                common_type(types)


def test_prefix_scan_widens_numeric_timestamp_and_nested_types(spark, tmp_path):
    utc_timestamp = DST_GAP_TIMESTAMP.replace(tzinfo=timezone.utc)
    int8_parts = pa.array([[{"n": 1}]], pa.list_(pa.struct([("n", pa.int8())])))
    put(
        tmp_path / "p[1]/a.parquet",
        id=pa.array([1], pa.int32()),
        at=[utc_timestamp],
        parts=int8_parts,
    )
    put(
        tmp_path / "p[1]/b/c.parquet", ID=[BIG_ID], parts=[[{"m": "x", "n": 300}, None]]
    )
    put(tmp_path / "p[1]/d.parquet", id=[2], at=["2018-11-04T02:30:00.123456+02:00"])
    result_df = scan_parquet_prefix(spark, f"{tmp_path}/p[1]")
    assert dict(result_df.dtypes)["id"] == "bigint"
    assert collect_sorted(result_df) == [
        (1, DST_GAP_TIMESTAMP, [(None, 1)]),
        (2, DST_GAP_TIMESTAMP, None),
        (BIG_ID, None, [("x", 300), None]),
    ]


def test_driver_reads_only_footers_near_schema_changes(spark, monkeypatch, tmp_path):
    """Scan files from two consecutive schema versions.

    The second range includes an old-schema file that no probe samples and a file with a new column.
    """
    for i in range(200):
        id_type = pa.int32() if i < 50 or i == 130 else pa.int64()
        extra_columns = {"note": ["late"]} if i == 170 else {}
        put(
            tmp_path / f"fact/{i // 50}.parquet/{i:03}.parquet",
            id=pa.array([i], id_type),
            **extra_columns,
        )
    opened_files = set()
    original_find_layouts = layouts.find_layouts

    def track_footer_reads(spark, folder, names):
        opened_files.update(names)
        return original_find_layouts(spark, folder, names)

    monkeypatch.setattr(layouts, "find_layouts", track_footer_reads)
    monkeypatch.setattr(layouts, "DRIVER_FOOTERS", 8)
    monkeypatch.setattr(layouts, "PROBES", 2)
    result_df = scan_parquet_prefix(spark, f"{tmp_path}/fact")
    assert result_df.dtypes == [("id", "bigint"), ("note", "string")]
    assert collect_sorted(result_df) == [
        (i, "late" if i == 170 else None) for i in range(200)
    ]
    assert len(opened_files) < 25


# The malformed dates are synthetic.
@pytest.mark.parametrize(
    "day", ["2024", "2024-02-30", "2024-01-01 25:00", "", 20240101]
)
def test_migration_leaves_files_unchanged_when_widening_fails(
    spark, settings, tmp_path, day
):
    settings({"spark.sql.ansi.enabled": "false"})
    write_three_schema_versions(tmp_path / "fact")
    put(tmp_path / "fact/bad.parquet", day=[day])
    files_before = data_files(str(tmp_path))
    with pytest.raises(Exception, match="Not a date or timestamp|day: bigint and date"):
        migrate_fact(spark, f"{tmp_path}/fact")
    assert data_files(str(tmp_path)) == files_before
