"""Tests for key-range digests and digest-based corrections of mirrored and fact tables."""

from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, expr

from reelmart.jobs import (
    corrections,
    facts,
    incremental,
    keyed_facts,
    star,
    star_digests,
)
from reelmart.operators import digests
from reelmart.sources import FrameSource
from reelmart.storage.merge import RowDiffCounts
from tests.compare import collect_sorted
from tests.faults import (
    SimulatedCrash,
    crash_after_publishing,
    crash_at_move,
    data_files,
)
from tests.plans import sampled_keys
from tests.tables import parse_timestamp, payment, rental, make_source, make_df

NUM_RENTALS = 200


def make_baseline_tables() -> dict[str, list[dict]]:
    """Build tables where each rental has a distinct date and its own row in every lookup table."""
    ids = range(NUM_RENTALS)
    dates = [f"{2000 + i // 12}-{i % 12 + 1:02}-05" for i in ids]
    return {
        "rental": [
            rental(i, dates[i], inventory_id=i, customer_id=i, staff_id=i) for i in ids
        ],
        "payment": [
            payment(i, i % NUM_RENTALS)
            for i in range(2 * NUM_RENTALS)
            if i % NUM_RENTALS != 9
        ],
        "inventory": [{"inventory_id": i, "film_id": i} for i in ids],
        "film": [{"film_id": i} for i in ids],
        "rental_customer": [{"customer_id": i} for i in ids],
        "staff": [{"staff_id": i, "store_id": i} for i in ids],
        "store": [{"store_id": i} for i in ids],
    }


def make_modified_tables() -> dict[str, list[dict]]:
    """Return the baseline tables with one change of each kind applied."""
    tables = make_baseline_tables()
    tables["rental"][1]["rental_date"] = parse_timestamp("1999-12-31 23:59:59")
    tables["rental"][2]["rental_date"] = None
    tables["rental"][3]["customer_id"] = None
    tables["rental"][4] = rental(-4, "2003-03-03")
    tables["payment"][5]["amount"] = None
    tables["payment"][6]["rental_id"] = 9
    tables["payment"][7]["payment_date"] = None
    del tables["payment"][8]
    tables["inventory"][20]["film_id"] = 21
    tables["staff"][30]["store_id"] = 31
    del tables["film"][40], tables["rental_customer"][50], tables["store"][60]
    return tables


def add_dirty_rows(tables: dict[str, list[dict]]) -> dict[str, list[dict]]:
    """Return the tables with duplicate IDs, null keys and an undated rental added."""
    tables = {name: [*rows, rows[-1]] for name, rows in tables.items()}
    tables["rental"] += [rental(300, None), rental(301, customer_id=None)]
    tables["payment"] += [
        payment(900, None),
        payment(901, 300, None),
        payment(902, 301),
    ]
    return tables


def assert_equals_full_build(warehouse, source):
    """Assert that the facts, read as plain Parquet, and dim_date match a full rebuild."""
    date_ids = set()
    for name, (build, inputs) in facts.FACTS.items():
        table = warehouse.table(name)
        expected = build(
            *source.tables(*inputs), partition=facts.get_partition_value(table)
        )
        actual = collect_sorted(
            source.spark.read.parquet(table.path).select(expected.columns)
        )
        assert actual == collect_sorted(expected)
        date_ids |= {row[expected.columns.index("date_id")] for row in actual}
    assert [row.date_id for row in warehouse.read("dim_date").collect()] == sorted(
        date_ids - {None}
    )


def test_digests_detect_all_changes_and_ignore_row_order(spark):
    schema = "id long, a long, b long"
    ranges = digests.KeyRanges(col("id"), 4)
    old = [
        (0, 1, None),
        (16, 1, 2),
        (32, 5, 5),
        (48, 7, 7),
        (None, 1, 1),
        (-(2**63) + 80, 0, 0),
    ]
    new = [
        (0, None, 1),
        (16, 2, 1),
        (32, 5, 5),
        (32, 5, 5),
        (64, 7, 7),
        (None, 1, 2),
        old[-1],
    ]
    dfs = (make_df(spark, rows, schema) for rows in (old, new))
    digest_dfs = (digests.compute_table_digests({"": (df, ranges)}) for df in dfs)
    differing = digests.compare_digests(*digest_dfs).first().differing
    assert sorted(differing) == [0, 1, 2, 3, 4, digests.NULL_RANGE]
    assert (
        collect_sorted(make_df(spark, old, schema).where(~ranges.among(differing)))
        == old[-1:]
    )


def test_key_ranges_handle_offsets_gaps_outliers_and_skew(spark):
    key = expr(
        "CASE WHEN id % 3 = 0 THEN 5 WHEN id = 1 THEN -9e18BD ELSE 4e18BD + 1000 * id END"
    )
    old = spark.range(60_000).select(key.cast("long").alias("key"), "id")
    new = (
        old.where("id != 20000")
        .withColumn("id", expr("if(id = 50000, -1, id)"))
        .repartition(3)
    )
    left, right = digests.filter_differing_ranges(old, new, col("key"))
    assert {row.id for row in set(left.collect()) ^ set(right.collect())} == {
        20_000,
        50_000,
        -1,
    }
    assert left.count() < 200


@pytest.mark.parametrize(
    "broadcasts", [True, False], ids=["small tables", "large tables"]
)
def test_correction_reconciles_only_changed_ranges(
    spark, settings, warehouse, broadcasts
):
    if not broadcasts:
        settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    corrections.correct_facts(make_source(spark, **make_baseline_tables()), warehouse)
    source = make_source(spark, **make_modified_tables())
    row_counts = []
    reconcile = corrections.reconcile

    def reconcile_spy(table, stored_df, expected_df, *args):
        row_counts.extend([stored_df.count(), expected_df.count()])
        return reconcile(table, stored_df, expected_df, *args)

    with patch.object(corrections, "reconcile", reconcile_spy):
        diff_counts = corrections.correct_facts(source, warehouse)
        assert diff_counts["fact_rental"] == RowDiffCounts(removed=17, added=12)
        assert_equals_full_build(warehouse, source)
        # 16 rentals are compared: 14 changed and two near the new dates. One of them was unpaid.
        assert len(row_counts) == 4 and max(row_counts) == 2 * 16 - 1

        with crash_at_move(0):
            assert set(corrections.correct_facts(source, warehouse).values()) == {
                RowDiffCounts()
            }
        assert len(row_counts) == 4


def test_refresh_of_existing_star_recovers_from_crash_without_data_loss(
    spark, warehouse
):
    star.build_star(
        make_source(spark, rental=[rental(1), rental(2)], payment=[]),
        warehouse,
        monthly=True,
    )
    rentals = [rental(2, "2024-02-02"), rental(3), rental(4)]
    payments = [payment(1, 2), payment(2, 2), payment(3, 3), payment(4, 4)]
    source = make_source(spark, rental=rentals[:2], payment=payments)
    with pytest.raises(SimulatedCrash), crash_after_publishing():
        star.refresh_star(source, warehouse)
    star.refresh_star(source, warehouse)
    assert_equals_full_build(warehouse, source)

    # The watermarks already cover rental 3, so an incremental load adds only rental 4.
    source = make_source(spark, rental=rentals, payment=payments)
    star.build_star(source, warehouse, monthly=True)
    assert_equals_full_build(warehouse, source)


@pytest.mark.parametrize("monthly", [False, True])
def test_build_with_digests_limits_first_correction_to_changed_ranges(
    spark, warehouse, monthly
):
    star.build_star(
        make_source(spark, **make_baseline_tables()), warehouse, monthly, digests=True
    )
    source = make_source(spark, **make_modified_tables())
    row_counts = []
    reconcile = corrections.reconcile

    def reconcile_spy(table, stored_df, expected_df, *args):
        row_counts.extend([stored_df.count(), expected_df.count()])
        return reconcile(table, stored_df, expected_df, *args)

    with patch.object(corrections, "reconcile", reconcile_spy):
        with crash_at_move(0):
            corrections.correct_facts(
                make_source(spark, **make_baseline_tables()), warehouse
            )
        assert not row_counts
        corrections.correct_facts(source, warehouse)
    assert max(row_counts) == 2 * 16 - 1
    assert_equals_full_build(warehouse, source)


def test_incremental_build_does_not_mark_existing_facts_as_reconciled(spark, warehouse):
    star.build_star(
        make_source(spark, rental=[rental(1)], payment=[]), warehouse, digests=True
    )
    source = make_source(
        spark, rental=[rental(1), rental(2)], payment=[payment(1, 1), payment(2, 2)]
    )
    star.build_star(source, warehouse, digests=True)
    assert corrections.correct_facts(source, warehouse)["fact_rental"] == RowDiffCounts(
        added=1
    )
    assert_equals_full_build(warehouse, source)


def test_correction_removes_duplicates_appended_by_another_job(spark, warehouse):
    source = make_source(spark, **make_baseline_tables())
    corrections.correct_facts(source, warehouse)
    table = warehouse.table("fact_rental")
    table.append(table.read().where("film_id = 7").limit(1))
    diff_counts = corrections.correct_facts(source, warehouse)
    assert diff_counts == {
        "fact_rental": RowDiffCounts(removed=1),
        "fact_rental_sql": RowDiffCounts(),
    }
    assert_equals_full_build(warehouse, source)


def test_missing_source_column_fails_before_any_write(spark, warehouse):
    source = make_source(spark, rental=[rental(1)], payment=[])
    invalid_source = FrameSource(
        spark, {"staff": source.table("staff").drop("store_id")}, source
    )
    with pytest.raises(ValueError, match="staff lacks store_id"):
        star.refresh_star(invalid_source, warehouse)
    assert not data_files(warehouse.root)


def test_selective_filter_prunes_stored_ids_before_join(spark, settings, warehouse):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    source = make_source(spark, **make_baseline_tables())
    row_counts = []
    narrow_to = keyed_facts.narrow_to
    keyed_facts.load_paid_facts(source, warehouse, "film_id > 2")

    def narrow_to_spy(df, keys):
        row_counts.append(narrow_to(df, keys).count())
        return narrow_to(df, keys)

    with patch.object(keyed_facts, "narrow_to", narrow_to_spy):
        assert (
            keyed_facts.load_paid_facts(source, warehouse, "film_id IN (2, 3)").rows
            == 2
        )
    assert row_counts == [2]


def test_refresh_shares_pre_join_scans_between_fact_tables(spark, settings, warehouse):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for tables, watermark in (
        (make_baseline_tables(), NUM_RENTALS - 1),
        (add_dirty_rows(make_modified_tables()), 301),
    ):
        source = make_source(spark, **tables)
        with (
            sampled_keys(spark) as sampled,
            patch.object(facts, "new_keys", wraps=incremental.new_keys) as new_keys_spy,
        ):
            star.refresh_star(source, warehouse)
        assert sum(keys >= {"staff_id", "inventory_id"} for keys in sampled) == 1
        assert sampled.count({"rental_id"}) == 1
        assert new_keys_spy.call_count == 1
        assert {
            warehouse.table(name).progress[incremental.WATERMARK]
            for name in facts.FACTS
        } == {watermark}
        assert_equals_full_build(warehouse, source)


@pytest.mark.parametrize(
    "tables", [add_dirty_rows(make_baseline_tables()), {"rental": [], "payment": []}]
)
def test_dim_date_reuses_dates_from_digest_scan(spark, warehouse, tables):
    source = make_source(spark, **tables)
    input_files = []
    update_calendar = corrections.update_calendar

    def update_calendar_spy(warehouse, dates):
        input_files.append(dates.inputFiles())
        return update_calendar(warehouse, dates)

    with patch.object(corrections, "update_calendar", update_calendar_spy):
        star.refresh_star(source, warehouse)
        # Rolled-up daily digests equal directly computed ones, so this run detects no changes.
        star.refresh_star(source, warehouse)
    assert len(input_files) == 1 and warehouse.root not in str(input_files)
    assert warehouse.read("dim_date").count() == (
        NUM_RENTALS + 1 if tables["rental"] else 0
    )


def test_key_ranges_are_refitted_only_for_tables_that_outgrow_them(spark, warehouse):
    def make_source_with_customers(count: int) -> FrameSource:
        customers = [{"customer_id": i} for i in range(count)]
        return make_source(
            spark,
            rental=[rental(1)],
            payment=[payment(1, 1)],
            rental_customer=customers,
        )

    corrections.correct_facts(make_source_with_customers(500), warehouse)
    with patch.object(
        star_digests, "fit_shifts", wraps=digests.fit_shifts
    ) as fit_shifts_spy:
        corrections.correct_facts(make_source_with_customers(600), warehouse)
        assert not fit_shifts_spy.called
        corrections.correct_facts(make_source_with_customers(6_000), warehouse)
        assert [list(call.args[0]) for call in fit_shifts_spy.call_args_list] == [
            ["rental_customer"]
        ]
    assert (
        warehouse.table("star_digests").progress[star_digests.SHIFTS]["rental_customer"]
        == 3
    )
    with crash_at_move(0):
        corrections.correct_facts(make_source_with_customers(6_000), warehouse)


def test_build_and_full_correction_sample_only_source_keys_once(
    spark, settings, warehouse
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for job, tables in (
        (star.build_star, add_dirty_rows(make_baseline_tables())),
        (corrections.correct_facts, make_modified_tables()),
    ):
        source = make_source(spark, **tables)
        with sampled_keys(spark) as sampled:
            job(source, warehouse)
        rental_keys = ["customer_id", "inventory_id", "staff_id"]
        assert sorted(map(sorted, sampled)) == [rental_keys, ["film_id"], ["rental_id"]]
        assert_equals_full_build(warehouse, source)
