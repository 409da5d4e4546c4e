"""Test streams with restarts, out-of-order data, and failures between write and checkpoint."""

import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from reelmart.jobs.dimensions import load_dimension
from reelmart.jobs.facts import load_fact
from reelmart.plans import expected_sql as plans_sql
from reelmart.sources import FolderSource
from reelmart.streaming import dimensions, expected_sql, facts, kiosk
from reelmart.streaming.base import read_source_stream
from tests import tables
from tests.compare import assert_matches_sql, collect_sorted
from tests.faults import crash_after_publishing, data_files

NUM_RUNS = 3


@pytest.fixture(scope="module")
def rows():
    return tables.generate_edge_case_tables(seed=7, size=400)


@pytest.fixture(scope="module")
def source(spark, rows, tmp_path_factory):
    return FolderSource(spark, tables.write(rows, tmp_path_factory.mktemp("streamed")))


@pytest.fixture
def feed(spark, rows, warehouse, tmp_path):
    """Return a helper that lands tables in randomly ordered chunks and runs the stream after each.

    The second run fails after its write is logged, forcing Spark to replay the micro-batch.
    """

    def run(start_query, *table_names):
        shuffled = {
            name: random.Random(0).sample(rows[name], len(rows[name]))
            for name in table_names
        }

        def run_query():
            streams = [
                read_source_stream(spark, f"{tmp_path}/{name}", name)
                for name in table_names
            ]
            start_query(*streams).awaitTermination()

        for chunk_index in range(NUM_RUNS):
            for name in table_names:
                tables.write_landing_file(
                    tmp_path / name, name, shuffled[name][chunk_index::NUM_RUNS]
                )
            if chunk_index == 1:
                with pytest.raises(StreamingQueryException), crash_after_publishing(
                    OSError
                ):
                    run_query()
            run_query()

        files = data_files(warehouse.root)
        run_query()
        assert data_files(warehouse.root) == files

    return run


def test_fact_stream(feed, source, warehouse):
    feed(
        lambda rentals: facts.stream_all_rental_fact(rentals, source, warehouse),
        "rental",
    )
    assert_matches_sql(
        warehouse.read("fact_rental_sql"), plans_sql.ALL_RENTAL_FACTS, source.folder
    )
    with pytest.raises(ValueError, match="no mark"):
        load_fact(source, warehouse, "fact_rental_sql")


def test_calendar_stream(feed, source, warehouse):
    feed(lambda rentals: dimensions.stream_calendar(rentals, warehouse), "rental")
    assert_matches_sql(
        warehouse.read("dim_date"), expected_sql.RENTAL_CALENDAR, source.folder
    )
    assert len(list(Path(warehouse.root, "dim_date").glob("*.parquet"))) == 1


def test_store_revenue_stream(feed, source, warehouse):
    feed(
        lambda payments: facts.stream_store_revenue(payments, source, warehouse),
        "payment",
    )
    revenue_df = warehouse.read("fact_store_takings")
    assert_matches_sql(revenue_df, expected_sql.DAILY_REVENUE, source.folder)


def test_payment_match_stream(feed, source, warehouse):
    feed(
        lambda *streams: facts.stream_payment_match(*streams, warehouse),
        "rental",
        "payment",
    )
    matches_df = facts.read_payment_matches(warehouse)
    assert_matches_sql(matches_df, expected_sql.PAYMENT_MATCHES, source.folder)

    as_of_df = facts.read_payment_matches(warehouse, as_of=date(2024, 6, 20))
    unpaid_df = as_of_df.where("payment_id IS NULL").selectExpr(
        "rental_date >= '2024-06-13'", "status"
    )
    assert collect_sorted(unpaid_df.distinct()) == [(False, "overdue"), (True, "open")]


def test_customer_stream(feed, source, warehouse):
    load_dimension(source, warehouse, "dim_customer")
    feed(
        lambda changes: dimensions.stream_customer_changes(changes, warehouse),
        "customer_update",
    )
    customers_df = warehouse.read("dim_customer").drop("change_id")
    assert_matches_sql(customers_df, expected_sql.CURRENT_CUSTOMERS, source.folder)


def test_kiosk_stream(feed, source, warehouse):
    feed(
        lambda deliveries: kiosk.stream_deliveries(deliveries, warehouse),
        "rental_export",
    )
    received_df = warehouse.read("kiosk_received")
    assert_matches_sql(received_df, expected_sql.DISTINCT_DELIVERIES, source.folder)


def test_backlog_is_processed_in_micro_batches(
    spark, rows, source, warehouse, tmp_path
):
    for chunk_index in range(NUM_RUNS):
        tables.write_landing_file(
            tmp_path / "landing [1]", "rental", rows["rental"][chunk_index::NUM_RUNS]
        )
    rentals = read_source_stream(
        spark, f"{tmp_path}/landing [1]/", "rental", batch_files=1
    )
    facts.stream_all_rental_fact(rentals, source, warehouse).awaitTermination()
    assert warehouse.table("fact_rental_sql").progress == {
        facts.LAST_BATCH_KEY: NUM_RUNS - 1
    }
    assert_matches_sql(
        warehouse.read("fact_rental_sql"), plans_sql.ALL_RENTAL_FACTS, source.folder
    )
