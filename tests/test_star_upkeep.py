"""Test key-based loads, star schema refresh and publishing, customer erasure, and sketches."""

from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from reelmart.filesystem import FileSystem
from reelmart.jobs import (
    dimensions,
    erasure,
    facts,
    keyed_facts,
    maintenance,
    publish,
    sketches,
    star,
)
from reelmart.storage.merge import synchronize
from reelmart.warehouse import Warehouse
from tests.compare import collect_sorted
from tests.faults import (
    SimulatedCrash,
    crash_after_publishing,
    crash_at_move,
    data_files,
)
from tests.tables import payment, rental, make_source


def accounts(*customer_ids, name="Ann"):
    return [
        {"customer_id": customer_id, "first_name": name} for customer_id in customer_ids
    ]


def test_filtered_load_leaves_remaining_rows_for_later_runs(spark, warehouse):
    payments = [payment(5, 1, "1.00"), payment(6, 1, "1.00"), payment(7, 1, "4.00")]
    source = make_source(
        spark, rental=[rental(1)], payment=[*payments, payment(8, 1, None)]
    )
    with pytest.raises(SimulatedCrash), crash_at_move(1):
        keyed_facts.load_paid_facts(source, warehouse, "amount > 3", numbered=True)
    for condition, expected_count in (
        ("amount > 3", 1),
        ("amount > 0 AND store_id = 7", 2),
        (None, 1),
    ):
        assert (
            keyed_facts.load_paid_facts(
                source, warehouse, condition, numbered=True
            ).rows
            == expected_count
        )

    updated_source = make_source(
        spark, rental=[rental(1)], payment=[*payments, payment(2, 1)]
    )
    keyed_facts.load_paid_facts(updated_source, warehouse, numbered=True)
    fact_df = warehouse.read("fact_rental").select("payment_id", "load_no")
    assert collect_sorted(fact_df) == [(2, 4), (5, 2), (6, 2), (7, 1), (8, 3)]


def test_key_based_and_watermark_loads_cannot_be_mixed(spark, tmp_path):
    source = make_source(spark, rental=[rental(1)], payment=[payment(1, 1)])
    keyed_warehouse, watermark_warehouse = (
        Warehouse(spark, f"{tmp_path}/{name}") for name in "ab"
    )
    keyed_facts.load_paid_facts(source, keyed_warehouse)
    facts.load_fact(source, watermark_warehouse, "fact_rental")
    with pytest.raises(ValueError, match="no mark"):
        facts.load_fact(source, keyed_warehouse, "fact_rental")
    with pytest.raises(ValueError, match="payment id"):
        maintenance.audit_and_repair(source, keyed_warehouse)
    with pytest.raises(ValueError, match="payment ids"):
        keyed_facts.load_paid_facts(source, watermark_warehouse)


def test_refresh_matches_full_rebuild(spark, tmp_path):
    rentals = [
        rental(5),
        rental(6),
        rental(7, "2024-02-02", customer_id=2),
        rental(8, customer_id=3),
    ]
    payments = [payment(50, 5), payment(80, 8)]
    initial_source = make_source(
        spark, rental=rentals, payment=payments, rental_customer=accounts(1, 2)
    )
    # Delete customer 2, insert customer 3, and add a rental and payment with IDs below those loaded.
    updated_source = make_source(
        spark,
        rental=[*rentals, rental(1, "2023-03-03")],
        payment=[*payments, payment(9, 5, "2.00"), payment(60, 6)],
        rental_customer=accounts(1, 3, name="Renamed"),
    )
    refreshed, rebuilt = (Warehouse(spark, f"{tmp_path}/{name}") for name in "ab")
    star.refresh_star(initial_source, refreshed)
    with pytest.raises(SimulatedCrash), crash_at_move(3):
        star.refresh_star(updated_source, refreshed)
    star.refresh_star(updated_source, refreshed)
    star.build_star(updated_source, rebuilt)
    for name in (
        "fact_rental",
        "fact_rental_sql",
        "dim_customer",
        "dim_film",
        "dim_date",
    ):
        expected_df = rebuilt.read(name)
        assert collect_sorted(
            refreshed.read(name).select(expected_df.columns)
        ) == collect_sorted(expected_df)

    files = data_files(refreshed.root)
    with crash_after_publishing():
        star.refresh_star(updated_source, refreshed)
    assert data_files(refreshed.root) == files


@pytest.mark.parametrize("stopped_put", [0, 1])
def test_interrupted_publish_is_atomic_per_table(spark, tmp_path, stopped_put):
    def make_rental_source(*dates):
        rentals = [rental(i, rental_date) for i, rental_date in enumerate(dates)]
        return make_source(
            spark, rental=rentals, payment=[payment(i, i) for i in range(len(dates))]
        )

    def get_row_counts():
        published = publish.PublishedStar(spark, str(tmp_path))
        return [
            published.read(name).count()
            for name in ("fact_rental", "dim_store", "dim_date")
        ]

    updated_source = make_rental_source("2024-05-01", "2024-01-01")
    put_fns = iter([*[FileSystem.put] * stopped_put, None])

    def put_or_crash(*args):
        if not (original_put := next(put_fns)):
            raise SimulatedCrash()
        original_put(*args)

    # Crash on any move made by our code to verify that publishing does not rely on renames.
    with crash_at_move(0):
        publish.publish_star(make_rental_source(), str(tmp_path))
        with pytest.raises(SimulatedCrash), patch.object(
            FileSystem, "put", put_or_crash
        ):
            publish.publish_star(updated_source, str(tmp_path))
        assert get_row_counts() == [0, 1, 2 * stopped_put]
        publish.publish_star(updated_source, str(tmp_path))
    assert get_row_counts() == [2, 1, 2]
    (dim_date_file,) = (tmp_path / "dim_date").iterdir()
    assert dim_date_file.name == "dim_date.snappy.parquet"
    assert pq.read_table(dim_date_file)["date_id"].to_pylist() == [20240101, 20240501]


def test_interrupted_erasure_resumes_and_reports_all_files_to_purge(spark, warehouse):
    rentals = [rental(1), rental(2, customer_id=2), rental(3, customer_id=99)]
    customers = accounts(*range(1, 31))
    payments = [payment(i, i) for i in (1, 2, 3)]
    source = make_source(
        spark, rental=rentals, payment=payments, rental_customer=customers
    )
    for name in facts.FACTS:
        facts.load_fact(source, warehouse, name)
    # Customer 1 also has an older row version that is masked but still on disk.
    dimension = warehouse.with_masking().table("dim_customer")
    initial_df = dimensions.DIMENSIONS["dim_customer"].build(
        source.table("rental_customer")
    )
    dimension.append(initial_df.coalesce(1))
    updated_df = initial_df.withColumn(
        "store_id", when(col("customer_key") == 1, 7).cast("long")
    )
    synchronize(dimension, updated_df, ["customer_key"])
    assert dimension.masked_files()

    erasure_ids_df = spark.createDataFrame([(1,), (1,), (None,)], "customer_id long")
    with pytest.raises(SimulatedCrash), crash_after_publishing():
        erasure.erase_customers(warehouse, erasure_ids_df)
    report = erasure.erase_customers(warehouse, erasure_ids_df)
    assert report.rows == {"dim_customer": 0, "fact_rental": 1, "fact_rental_sql": 1}
    assert collect_sorted(warehouse.read("fact_rental").select("customer_id")) == [
        (None,),
        (2,),
        (99,),
    ]
    assert warehouse.read("dim_customer").count() == 29

    files_to_purge = {file for folder in report.to_purge for file in data_files(folder)}
    for file in data_files(warehouse.root) - files_to_purge:
        columns = pq.read_table(file).to_pydict()
        assert 1 not in columns.get("customer_id", []) + columns.get("customer_key", [])
    with crash_after_publishing():
        assert not any(erasure.erase_customers(warehouse, erasure_ids_df).rows.values())


def test_trial_erasure_purges_id_and_refresh_does_not_restore_it(spark):
    erased_id = 987_654_321
    warehouse = Warehouse.empty(spark)
    source = make_source(
        spark,
        rental=[rental(1), rental(2, customer_id=erased_id)],
        payment=[payment(1, 1), payment(2, 2)],
        rental_customer=accounts(1, erased_id),
    )
    star.refresh_star(source, warehouse)
    erasure_ids_df = spark.range(erased_id, erased_id + 1).toDF("customer_id")
    assert erasure.erase_customers(warehouse, erasure_ids_df).to_purge == []
    star.refresh_star(source, warehouse)
    assert collect_sorted(warehouse.read("fact_rental_sql").select("customer_id")) == [
        (None,),
        (1,),
    ]
    for file in data_files(warehouse.root):
        assert str(erased_id) not in str(pq.read_table(file).to_pydict())


def test_publish_supports_glob_characters_in_root_path(spark, tmp_path):
    source = make_source(spark, rental=[rental(1)], payment=[payment(1, 1)])
    root = f"{tmp_path}/p[1]"
    publish.publish_star(source, root)
    totals_df = star.control_totals(publish.PublishedStar(spark, root))
    assert [row.row_count for row in totals_df.collect()] == [1] * 6


def test_sketches_are_updated_by_month_and_read_without_sources(spark, warehouse):
    def make_rental_source(*visits):
        rentals = [
            rental(i, day, customer_id=customer_id)
            for i, (day, customer_id) in enumerate(visits)
        ]
        return make_source(
            spark, rental=rentals, payment=[payment(i, i) for i in range(len(visits))]
        )

    sketches.update_customer_sketches(
        make_rental_source(("2024-01-05", 1), ("2024-02-05", 9)), warehouse
    )
    corrected_source = make_rental_source(
        ("2024-01-05", 7), ("2024-01-06", 8), ("2024-02-05", 1), ("2024-02-06", 2)
    )
    sketches.update_customer_sketches(corrected_source, warehouse, [202402])
    totals_df = sketches.estimate_distinct_customers(
        Warehouse(spark, warehouse.root)
    ).where("store_id IS NULL")
    assert {
        row.month_id: (row.fact_rows, row.customers) for row in totals_df.collect()
    } == {
        202401: (1, 1),
        202402: (2, 2),
        None: (3, 2),
    }
