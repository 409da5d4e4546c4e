import logging
from decimal import Decimal
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from reelmart.jobs import (
    dimensions,
    facts,
    incremental,
    kiosk,
    late_customers,
    late_payments,
    maintenance,
    star,
)
from reelmart.plans.facts import PAID_FACT_TABLES, fact_rental
from reelmart.sources import FolderSource, FrameSource
from reelmart.storage.writers import write_partitioned_append
from reelmart.warehouse import Warehouse
from tests.compare import collect_sorted
from tests.faults import (
    SimulatedCrash,
    crash_at_each_step,
    crash_after_publishing,
    crash_at_move,
    data_files,
)
from tests.tables import parse_timestamp, make_source_df, payment, rental, make_source

ONE, TWO = Decimal("1.00"), Decimal("2.00")


def make_paid_rental_source(spark, *rental_ids, **tables):
    """Build a source where each rental has one payment whose amount equals the rental ID."""
    payments = [payment(i, i, f"{i}.00") for i in rental_ids]
    return make_source(
        spark, rental=[rental(i) for i in rental_ids], payment=payments, **tables
    )


def read_amounts(warehouse, table_name="fact_rental"):
    return [
        int(amount)
        for (amount,) in collect_sorted(warehouse.read(table_name).select("amount"))
    ]


def test_incremental_read_returns_new_rows_and_high_watermark(spark):
    new_df, watermark = incremental.incremental_read(spark.range(-2, 3), "id", 0)
    assert (collect_sorted(new_df), watermark) == ([(1,), (2,)], 2)
    new_df, watermark = incremental.incremental_read(
        spark.range(-2, 3), "id", watermark
    )
    assert (collect_sorted(new_df), watermark) == ([], 2)


@pytest.mark.parametrize("name", facts.FACTS)
def test_fact_load_appends_only_new_rentals(spark, warehouse, name):
    row_counts = [
        facts.load_fact(
            make_paid_rental_source(spark, *ids), warehouse, name, numbered=True
        ).rows
        for ids in ([], [1, 2], [1, 2], [1, 2, 3], [1, 2, 3])
    ]
    assert row_counts == [0, 2, 0, 1, 0]
    assert collect_sorted(warehouse.read(name).select("amount", "load_no")) == [
        (1, 1),
        (2, 1),
        (3, 2),
    ]
    partition_dirs = {
        file.parent for file in data_files(f"{warehouse.root}/facts/{name}")
    }
    assert [directory.name for directory in partition_dirs] == ["partition_date=static"]


def test_fact_load_recovers_from_crash_at_any_step(spark, tmp_path):
    def prepare_load(step):
        warehouse = Warehouse(spark, f"{tmp_path}/{step}")
        facts.load_fact(make_paid_rental_source(spark, 1), warehouse, "fact_rental")
        return lambda: facts.load_fact(
            make_paid_rental_source(spark, 1, 2), warehouse, "fact_rental"
        )

    for step in crash_at_each_step(prepare_load):
        warehouse = Warehouse(spark, f"{tmp_path}/{step}")
        facts.load_fact(
            make_paid_rental_source(spark, 1, 2, 3), warehouse, "fact_rental"
        )
        assert read_amounts(warehouse) == [1, 2, 3]


def test_failed_load_is_logged_and_does_not_advance_watermark(spark, warehouse, caplog):
    caplog.set_level(logging.INFO, "reelmart")
    facts.load_fact(make_paid_rental_source(spark, 1), warehouse, "fact_rental_sql")
    with pytest.raises(OSError), crash_at_move(0, OSError):
        facts.load_fact(
            make_paid_rental_source(spark, 1, 2), warehouse, "fact_rental_sql"
        )
    assert warehouse.table("fact_rental_sql").progress[incremental.WATERMARK] == 1
    assert "Wrote 1 rows" in caplog.text
    assert "fact_rental_sql failed" in caplog.text


def test_externally_populated_fact_requires_watermark(spark, warehouse):
    fact_df = fact_rental(*make_paid_rental_source(spark, 1).tables(*PAID_FACT_TABLES))
    write_partitioned_append(
        fact_df, warehouse.table("fact_rental").path, "partition_date"
    )
    with pytest.raises(ValueError, match="no mark"):
        facts.load_fact(make_paid_rental_source(spark, 1, 2), warehouse, "fact_rental")
    incremental.set_watermark(warehouse.table("fact_rental"), 1)
    facts.load_fact(make_paid_rental_source(spark, 1, 2), warehouse, "fact_rental")
    assert read_amounts(warehouse) == [1, 2]


def test_dimension_loads_overwrite_or_append_and_preserve_extra_columns(
    spark, warehouse
):
    def make_film_source(*film_ids):
        film_df = spark.createDataFrame(
            [(i, "35mm") for i in film_ids], "film_id long, format string"
        )
        return FrameSource(spark, {"film": film_df})

    for _ in range(2):
        dimensions.load_dimension(make_film_source(1, 2), warehouse, "dim_film")
    files_before = data_files(f"{warehouse.root}/dim_film")
    with pytest.raises(SimulatedCrash), crash_at_move(0):
        dimensions.append_new_members(make_film_source(1, 2, 3), warehouse, "dim_film")
    assert (
        dimensions.append_new_members(
            make_film_source(1, 2, 3), warehouse, "dim_film"
        ).rows
        == 1
    )
    assert collect_sorted(warehouse.read("dim_film")) == [
        (1, "35mm"),
        (2, "35mm"),
        (3, "35mm"),
    ]
    assert files_before < data_files(f"{warehouse.root}/dim_film")


def test_dimension_upsert_is_atomic(spark, tmp_path):
    change = {
        "change_id": 1,
        "customer_id": 1,
        "last_name": "New",
        "last_update": parse_timestamp("2024-01-01"),
    }
    changes_df = make_source_df(
        spark, "customer_update", [change, {**change, "change_id": 2, "customer_id": 2}]
    )

    def read_customer_names(warehouse):
        return collect_sorted(
            warehouse.read("dim_customer").select("customer_key", "full_name")
        )

    def prepare_upsert(step):
        warehouse = Warehouse(spark, f"{tmp_path}/{step}")
        dimensions.load_dimension(make_source(spark), warehouse, "dim_customer")
        return lambda: dimensions.apply_customer_changes(warehouse, changes_df)

    observed_states = set()
    for step in crash_at_each_step(prepare_upsert):
        with crash_at_move(0):
            observed_states.add(
                tuple(read_customer_names(Warehouse(spark, f"{tmp_path}/{step}")))
            )
    assert observed_states == {((1, "Ann"),), ((1, "New"), (2, "New"))}


def test_load_dim_date_writes_one_sorted_file_from_any_fact_directory(
    spark, warehouse, tmp_path
):
    for subdir, rental_date in (("a/_b", "2024-03-01"), ("c", "2024-01-01")):
        make_source_df(spark, "rental", [rental(1, rental_date)]).write.parquet(
            f"{tmp_path}/facts[1]/{subdir}"
        )
    (tmp_path / "facts[1]" / "notes.txt").write_text("not Parquet")
    for _ in range(2):
        report = dimensions.load_dim_date(
            warehouse, [f"{tmp_path}/facts[1]", f"{tmp_path}/none"]
        )
    (file,) = data_files(report.path)
    assert pq.read_table(file)["date_id"].to_pylist() == [20240101, 20240301]


def test_load_dim_date_reads_external_files_and_skips_uncommitted_or_replaced_files(
    spark, warehouse
):
    def make_fact_df(rental_date):
        return make_source_df(spark, "rental", [rental(1, rental_date)]).selectExpr(
            "*", "'static' partition_date"
        )

    table = warehouse.table("fact_rental")
    table.append(make_fact_df("2020-01-01"))
    (original_file,) = data_files(table.path)
    table_dir = original_file.parents[1]
    original_bytes = original_file.read_bytes()
    with pytest.raises(SimulatedCrash), crash_after_publishing():
        table.overwrite(make_fact_df("2021-01-01"))
    with pytest.raises(SimulatedCrash), crash_at_move(1):
        warehouse.table("fact_rental").append(make_fact_df("2022-01-01"))
    make_fact_df("2023-01-01").write.parquet(f"{table_dir}/_temporary/0")

    def reload_date_ids():
        dimensions.load_dim_date(warehouse)
        return [row.date_id for row in warehouse.read("dim_date").collect()]

    assert reload_date_ids() == [20210101]
    make_fact_df("2024-01-01").drop("partition_date").write.parquet(
        str(original_file.parent), mode="append"
    )
    spark.sql("SELECT DATE'2024-02-02' AS RENTAL_DATE").write.parquet(
        f"{table_dir}/a/_b/c.parquet"
    )
    spark.sql("SELECT '2024-03-03T23:59:59' AS rental_date").write.parquet(
        f"{table_dir}/text"
    )
    spark.sql("SELECT 'no date' AS amount").write.parquet(f"{table_dir}/other")
    (table_dir / "text" / original_file.name).write_bytes(original_bytes)
    assert reload_date_ids() == [20200101, 20210101, 20240101, 20240202, 20240303]


def test_star_build_recovers_from_crash_and_is_idempotent(spark, awkward_dir, tmp_path):
    source = FolderSource(spark, awkward_dir)
    expected = collect_sorted(
        star.build_star(source, Warehouse(spark, f"{tmp_path}/once"))
    )
    warehouse = Warehouse(spark, f"{tmp_path}/stopped")
    with pytest.raises(SimulatedCrash), crash_at_move(8):
        star.build_star(source, warehouse)
    for _ in range(2):
        assert collect_sorted(star.build_star(source, warehouse)) == expected

    dim_date = warehouse.table("dim_date")
    dim_date.append(dim_date.read().limit(1))
    with pytest.raises(star.IntegrityError, match="exactly once"):
        star.check_calendar(warehouse)


def test_rebuild_months_leaves_other_partitions_unchanged(spark, warehouse):
    rental_dates = [
        "2023-12-31 23:59:59",
        "2024-01-01",
        "2024-02-29",
        "2024-03-01",
        None,
    ]
    rentals = [rental(i, day) for i, day in enumerate(rental_dates)]
    initial_source = make_source(
        spark, rental=rentals, payment=[payment(i, i) for i in range(5)]
    )
    facts.load_fact(initial_source, warehouse, "fact_rental", monthly=True)
    path = warehouse.table("fact_rental").path
    rebuilt_months = ("2024-01", "2024-02")
    unaffected_files = {
        file
        for file in data_files(path)
        if not file.parent.name.endswith(rebuilt_months)
    }

    # February's payment has been deleted, and rental 5 is above the watermark.
    corrected_payments = [payment(i, i, "2.00") for i in (0, 1, 3, 4, 5)]
    updated_source = make_source(
        spark, rental=[*rentals, rental(5, "2024-01-05")], payment=corrected_payments
    )
    for _ in range(2):
        maintenance.rebuild_months(updated_source, warehouse, "2024-01", "2024-02")
    assert collect_sorted(
        warehouse.read("fact_rental").select("partition_date", "amount")
    ) == [
        ("2023-12", ONE),
        ("2024-01", TWO),
        ("2024-03", ONE),
        ("unknown", ONE),
    ]
    assert unaffected_files < data_files(path)
    with pytest.raises(ValueError, match="lies after"):
        maintenance.rebuild_months(updated_source, warehouse, "2024-02", "2024-01")


def test_rebuild_months_requires_monthly_partitions(spark, warehouse):
    facts.load_fact(make_paid_rental_source(spark, 1), warehouse, "fact_rental")
    with pytest.raises(ValueError, match="no monthly partitions"):
        maintenance.rebuild_months(
            make_paid_rental_source(spark, 1), warehouse, "2024-01", "2024-01"
        )


@pytest.mark.parametrize("name", facts.FACTS)
def test_repair_removes_duplicates_adds_late_rows_and_keeps_split_payments(
    spark, warehouse, name
):
    initial_payments = [payment(1, 1), payment(2, 1), payment(3, 3, "3.00")]
    facts.load_fact(
        make_source(spark, rental=[rental(1), rental(3)], payment=initial_payments),
        warehouse,
        name,
    )
    table = warehouse.table(name)
    table.append(table.read().where("amount = 3"))

    rentals = [rental(i) for i in (1, 2, 3, 4)]
    updated_source = make_source(
        spark,
        rental=rentals,
        payment=[*initial_payments, payment(4, 2, "2.00"), payment(5, 4)],
    )
    diff_df = maintenance.audit_and_repair(updated_source, warehouse, name)
    actual = collect_sorted(diff_df.select("amount", "stored_count", "expected_count"))
    assert actual == [(2, 0, 1), (3, 2, 1)]
    assert read_amounts(warehouse, name) == [1, 1, 2, 3]
    assert maintenance.audit_and_repair(updated_source, warehouse, name).isEmpty()


def merge_test_delivery(spark, warehouse, load_no, rentals, payments):
    batch_dfs = make_source_df(spark, "rental", rentals), make_source_df(
        spark, "payment", payments
    )
    return late_payments.merge_delivery(
        make_source(spark), warehouse, *batch_dfs, load_no
    )


def read_merged_rows(warehouse):
    fact_df = warehouse.read("fact_rental_payment")
    return collect_sorted(fact_df.select("rental_id", "payment_id", "first_load"))


FIRST_DELIVERY = (
    [rental(1), rental(2), rental(3)],
    [payment(10, 1), payment(40, 4), payment(90, None)],
)
SECOND_DELIVERY = [rental(4), rental(5)], [
    payment(11, 1),
    payment(20, 2),
    payment(60, 6),
]
EXPECTED_MERGED_ROWS = [
    (1, 10, 1),
    (1, 11, 2),
    (2, 20, 2),
    (3, None, 1),
    (4, 40, 2),
    (5, None, 2),
]


def test_late_payments_replace_placeholders_and_early_payments_are_held(
    spark, warehouse
):
    merge_test_delivery(spark, warehouse, 1, *FIRST_DELIVERY)
    assert read_merged_rows(warehouse) == [(1, 10, 1), (2, None, 1), (3, None, 1)]
    merge_test_delivery(spark, warehouse, 2, *SECOND_DELIVERY)
    files_before = data_files(warehouse.root)
    assert merge_test_delivery(spark, warehouse, 3, *SECOND_DELIVERY).rows == 0
    assert (read_merged_rows(warehouse), data_files(warehouse.root)) == (
        EXPECTED_MERGED_ROWS,
        files_before,
    )
    assert collect_sorted(warehouse.read("held_payments").select("payment_id")) == [
        (60,)
    ]


def test_merge_delivery_does_not_rebroadcast_keys_for_each_write(
    spark, warehouse, settings
):
    merge_test_delivery(spark, warehouse, 1, *FIRST_DELIVERY)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans = []
    original_write = late_payments.delete_and_insert

    def capture_plans_and_write(table, outgoing, on, incoming):
        plans.extend(
            str(df._jdf.queryExecution().sparkPlan()) for df in (outgoing, incoming)
        )
        return original_write(table, outgoing, on, incoming)

    with patch.object(late_payments, "delete_and_insert", capture_plans_and_write):
        merge_test_delivery(spark, warehouse, 2, *SECOND_DELIVERY)
    assert ["Broadcast" in plan for plan in plans] == [False] * 4
    assert read_merged_rows(warehouse) == EXPECTED_MERGED_ROWS


def test_merge_delivery_scans_payments_only_twice(spark, warehouse, settings):
    merge_test_delivery(spark, warehouse, 1, *FIRST_DELIVERY)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rentals, payments = SECOND_DELIVERY
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    payment_df = make_source_df(spark, "payment", payments)
    batch_dfs = make_source_df(spark, "rental", rentals), payment_df.mapInArrow(
        count_rows_read, payment_df.schema
    )
    late_payments.merge_delivery(make_source(spark), warehouse, *batch_dfs, 2)
    assert rows_read.value == 2 * len(payments)
    assert read_merged_rows(warehouse) == EXPECTED_MERGED_ROWS


def test_merge_delivery_handles_empty_batches_duplicate_ids_and_null_keys(
    spark, warehouse
):
    merge_test_delivery(spark, warehouse, 1, [], [])
    rentals = [
        rental(1),
        rental(1),
        rental(2, None),
        rental(None),
        rental(3, customer_id=None),
    ]
    merge_test_delivery(
        spark,
        warehouse,
        2,
        rentals,
        [payment(10, 1), payment(10, 1), payment(90, None)],
    )
    assert merge_test_delivery(spark, warehouse, 3, [], []).rows == 0
    late_payment_rows = [
        payment(20, 2, None, None),
        payment(20, 2, None, None),
        payment(30, 3),
    ]
    merge_test_delivery(
        spark, warehouse, 4, [rental(1, "2020-01-01"), rental(2**40)], late_payment_rows
    )
    assert read_merged_rows(warehouse) == [
        (None, None, 2),
        (1, 10, 2),
        (2, 20, 4),
        (2**40, None, 4),
    ]
    assert collect_sorted(warehouse.read("held_payments").select("payment_id")) == [
        (30,)
    ]


def test_merge_delivery_can_be_retried_after_crash_between_table_commits(
    spark, warehouse
):
    merge_test_delivery(spark, warehouse, 1, *FIRST_DELIVERY)
    with pytest.raises(SimulatedCrash), crash_after_publishing():
        merge_test_delivery(spark, warehouse, 2, *SECOND_DELIVERY)
    merge_test_delivery(spark, warehouse, 2, *SECOND_DELIVERY)
    assert read_merged_rows(warehouse) == EXPECTED_MERGED_ROWS
    assert collect_sorted(warehouse.read("held_payments").select("payment_id")) == [
        (60,)
    ]


@pytest.mark.parametrize("stops", [False, True])
def test_held_rentals_are_loaded_exactly_once(spark, warehouse, stops):
    unmatched_rentals = [
        rental(2, customer_id=2),
        rental(3, customer_id=3),
        rental(4, customer_id=None),
    ]
    source = make_source(
        spark,
        rental=[rental(1), *unmatched_rentals],
        payment=[payment(1, 2), payment(2, 2)],
    )
    late_customers.load_and_hold(source, warehouse)
    late_customers_df = make_source_df(
        spark, "rental_customer", [{"customer_id": 2}] * 2
    )

    def replay():
        payment_df = source.table("payment")
        return collect_sorted(
            late_customers.replay_held_rentals(warehouse, late_customers_df, payment_df)
        )

    pending_row = (3, 3, "waiting", 0, 0)
    if stops:
        with pytest.raises(SimulatedCrash), crash_after_publishing():
            replay()
    assert replay() == [
        (2, 2, "loaded", 0, 0) if stops else (2, 2, "loaded", 2, TWO),
        pending_row,
    ]
    assert replay() == [pending_row]
    assert collect_sorted(warehouse.read("fact_rental_sql").select("rental_id")) == [
        (1,),
        (2,),
        (2,),
    ]


def test_kiosk_merge_is_order_independent_and_idempotent(spark, tmp_path):
    def make_batch(batch_no, *rows):
        records = [
            {"rental_id": rental_id, "amount": amount, "batch_no": batch_no}
            for rental_id, amount in rows
        ]
        return make_source_df(spark, "rental_export", records)

    first_df = make_batch(1, (1, 9.0), (2, 1.0), (None, 1.0), (None, 1.0))
    second_df = make_batch(2, (1, None), (1, 2.0), (3, 3.0))
    for name, batches in {
        "a": [first_df, second_df, first_df],
        "b": [second_df, first_df, second_df],
    }.items():
        warehouse = Warehouse(spark, f"{tmp_path}/{name}")
        for batch_df in batches:
            kiosk.merge_deliveries(warehouse, batch_df)
        actual = collect_sorted(
            warehouse.read("kiosk_rentals").select("rental_id", "amount", "batch_no")
        )
        assert actual == [(1, 2.0, 2), (2, 1.0, 1), (3, 3.0, 2)]
        assert warehouse.read("kiosk_without_id").count() == 2


def test_validation_row_counts_reconcile(spark, warehouse):
    keys = {"rental_id": 1, "customer_id": 1, "film_id": 5}
    valid_row = {**keys, "rental_date": "2024-01-01", "amount": -1.0}
    rows = [
        valid_row,
        valid_row,
        {**valid_row, "rental_date": "soon", "amount": None},
        {**valid_row, "film_id": 6},
    ]
    counts = kiosk.validate_and_split(make_source(spark, rental_export=rows), warehouse)
    assert counts == kiosk.ValidationResult(delivered=4, accepted=2, rejected=2)
    reasons_df = warehouse.read("kiosk_rejected").select("reject_reason")
    assert collect_sorted(reasons_df) == [("bad_date",), ("unknown_film",)]
