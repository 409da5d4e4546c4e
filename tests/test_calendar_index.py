"""Tests for reconciling fact files with their index and refreshing the date dimension."""

import os
from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit
from reelmart.jobs.calendar_index import CalendarRefreshResult, refresh_dim_date
from reelmart.jobs.dimensions import load_dim_date
from reelmart.storage.merge import delete_and_insert
from reelmart.warehouse import Warehouse
from tests.compare import collect_sorted
from tests.faults import crash_at_each_step
from tests.tables import make_df
from tests.test_migration import put

JANUARY = [datetime(2024, 1, day, 23, 59, 59) for day in range(1, 32)]


def fact_rows(spark, *timestamps):
    df = make_df(
        spark, list(enumerate(timestamps)), "id long, rental_date timestamp_ntz"
    )
    return df.withColumn("partition_date", lit("static")).coalesce(1)


def read_calendar_dates(warehouse) -> list[date]:
    return [row.rental_date for row in warehouse.read("dim_date").collect()]


def test_refresh_skips_already_indexed_files(spark, warehouse, tmp_path):
    indexed_file = tmp_path / "other/old.parquet"
    folders = [f"{tmp_path}/other"]
    put(indexed_file, rental_date=[JANUARY[0]])
    refresh_dim_date(warehouse, folders)
    # The file is corrupted on purpose, so that any attempt to read it would fail.
    original_stat = indexed_file.stat()
    indexed_file.write_bytes(bytes(original_stat.st_size))
    os.utime(indexed_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    put(tmp_path / "other/new.parquet", rental_date=[JANUARY[1]])
    assert refresh_dim_date(warehouse, folders) == CalendarRefreshResult(1, 0, True)
    assert read_calendar_dates(warehouse) == [date(2024, 1, 1), date(2024, 1, 2)]

    put(tmp_path / "other/_hidden.parquet", rental_date=[JANUARY[2]])
    with pytest.raises(ValueError, match="_hidden.parquet"):
        refresh_dim_date(warehouse, folders)


def test_rerun_after_crash_completes_dim_date(spark, tmp_path):
    put(tmp_path / "fact/a.parquet", rental_date=JANUARY[:2])

    def make_job(step):
        warehouse = Warehouse(spark, f"{tmp_path}/{step}")
        return lambda: refresh_dim_date(warehouse, [f"{tmp_path}/fact"])

    for step in crash_at_each_step(make_job):
        make_job(step)()
        actual = spark.read.parquet(f"{tmp_path}/{step}/dim_date").select("date_id")
        assert collect_sorted(actual) == [(20240101,), (20240102,)]
