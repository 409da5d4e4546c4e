from collections import Counter
from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import spark_partition_id

from reelmart.jobs import facts as fact_jobs
from reelmart.jobs import corrections, maintenance, star
from reelmart.plans import facts
from reelmart.sources import Connection, FolderSource, JdbcSource, open_source
from reelmart.sources.catalog import registered
from reelmart.sources.files import scan_parquet_prefix
from reelmart.sources.jdbc import JdbcPartitioning, scan_jdbc_query, scan_jdbc_table
from reelmart.warehouse import Warehouse
from tests import database, tables
from tests.compare import collect_sorted


@pytest.fixture(scope="module")
def rows():
    rows_by_table = tables.generate_edge_case_tables(seed=5, size=300)
    return {name: rows_by_table[name] for name in facts.ALL_FACT_TABLES}


@pytest.fixture(scope="module")
def connection(spark, rows):
    return database.create(spark, rows)


def test_prefix_scan_merges_schemas_and_skips_non_parquet_files(spark, tmp_path):
    spark.createDataFrame([(1,)], "a int").write.parquet(f"{tmp_path}/load=old")
    spark.createDataFrame([("x", 2)], "b string, a int").write.parquet(
        f"{tmp_path}/new/deeper"
    )
    (tmp_path / "notes.csv").write_text("a\n3\n")
    (tmp_path / "READY").touch()
    result_df = scan_parquet_prefix(spark, str(tmp_path))
    assert sorted(result_df.columns) == ["a", "b"]
    assert collect_sorted(result_df.select("a", "b")) == [(1, None), (2, "x")]


def test_prefix_without_parquet_files_requires_schema(spark, tmp_path):
    (tmp_path / "notes.csv").write_text("a\n3\n")
    assert scan_parquet_prefix(spark, str(tmp_path), "a int").collect() == []
    with pytest.raises(AnalysisException):
        scan_parquet_prefix(spark, str(tmp_path))


def test_prefix_scan_reads_hidden_directories_and_rejects_hidden_files(spark, tmp_path):
    prefix = tmp_path / "q[1]"
    assert scan_parquet_prefix(spark, str(prefix), "id long").collect() == []
    for i, folder in enumerate(["a", "_old", "a/.b/_c", "_key=1"]):
        spark.range(i, i + 1).coalesce(1).write.parquet(f"{prefix}/{folder}")
    assert collect_sorted(scan_parquet_prefix(spark, str(prefix))) == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]

    (prefix / "a" / "_z.parquet").write_bytes(
        next(prefix.glob("a/*.parquet")).read_bytes()
    )
    with pytest.raises(ValueError, match="_z.parquet"):
        scan_parquet_prefix(spark, str(prefix))


def test_load_fails_on_missing_column_instead_of_filling_nulls(
    spark, tmp_path, warehouse
):
    folder = tables.write({"rental": [tables.rental(1)]}, tmp_path)
    spark.createDataFrame([(1,)], "staff_id long").write.parquet(
        f"{folder}/clerks.parquet"
    )
    source = open_source(spark, folder, {"staff": "clerks"}, verify=True)
    with pytest.raises(AnalysisException, match="store_id"):
        fact_jobs.load_fact(source, warehouse, "fact_rental")
    assert not warehouse.table("fact_rental").exists()


def test_catalog_tables_are_read_by_name_and_unregistered_without_data_loss(
    spark, awkward_dir
):
    folder_source = FolderSource(spark, awkward_dir)
    with registered(folder_source, "store") as catalog:
        result_df = open_source(spark, f"catalog:{catalog.database}").table("store")
        assert collect_sorted(result_df) == collect_sorted(folder_source.table("store"))
    assert not spark.catalog.databaseExists(catalog.database)
    assert folder_source.table("store").count() == 6


def test_connection_loads_from_spark_conf_and_hides_secrets(spark, monkeypatch):
    # The URL and password are dummy test values.
    monkeypatch.setenv("SHOP_PASSWORD", "not-a-real-password")
    options = {
        "url": "jdbc:none:shop",
        "user": "etl",
        "passwordVariable": "SHOP_PASSWORD",
    }
    for option, value in {**options, "slices": "3"}.items():
        spark.conf.set(f"spark.reelmart.connection.made_up.{option}", value)
    conn = Connection.named(spark, "made_up")
    assert conn.properties == {"user": "etl", "password": "not-a-real-password"}
    assert conn.slices == 3
    assert repr(conn) == "Connection(name='made_up')"
    with pytest.raises(ValueError, match="Unknown connection 'other'"):
        Connection.named(spark, "other")


@pytest.mark.parametrize(
    "slicing",
    [
        None,
        JdbcPartitioning("customer_id", 1),
        JdbcPartitioning("customer_id", 5),
        JdbcPartitioning("customer_id", 40, bounds=(10, 12)),
        JdbcPartitioning("customer_id", 3, bounds=(900, -900)),
        JdbcPartitioning("customer_id", 60, spread_by="rental_id"),
    ],
    ids=str,
)
def test_jdbc_partitioning_does_not_drop_or_duplicate_rows(
    spark, connection, rows, slicing
):
    result_df = scan_jdbc_table(spark, connection, "rental", slicing)
    expected = rows["rental"]
    assert result_df.schema == tables.make_source_df(spark, "rental", []).schema
    assert collect_sorted(result_df) == collect_sorted(
        tables.make_source_df(spark, "rental", expected)
    )


@pytest.mark.parametrize("hot", [1, None])
def test_jdbc_scan_spreads_hot_key_across_partitions(spark, hot):
    skewed_rentals = [
        tables.rental(i, customer_id=hot if i % 2 else i) for i in range(200)
    ]
    partitioning = JdbcPartitioning("customer_id", 8, spread_by="rental_id")
    result_df = scan_jdbc_table(
        spark,
        database.create(spark, {"rental": skewed_rentals}),
        "rental",
        partitioning,
    )
    partition_counts = Counter(
        row[0] for row in result_df.select(spark_partition_id()).collect()
    )
    assert sum(partition_counts.values()) == 200
    assert max(partition_counts.values()) <= 30


def test_timestamps_are_independent_of_jvm_time_zone(spark):
    time_zone_cls = spark._jvm.java.util.TimeZone
    original_zone = time_zone_cls.getDefault()
    # In New York, DST makes the first timestamp nonexistent and the last one ambiguous.
    timestamps = [
        "2024-03-10 02:30:01.5",
        "2024-06-30 23:59:59.999999",
        "2024-11-03 01:30",
    ]
    rentals = [tables.rental(i, timestamp) for i, timestamp in enumerate(timestamps)]
    time_zone_cls.setDefault(time_zone_cls.getTimeZone("America/New_York"))
    try:
        result_df = scan_jdbc_table(
            spark, database.create(spark, {"rental": rentals}), "rental"
        )
        actual = collect_sorted(result_df.select("rental_date"))
    finally:
        time_zone_cls.setDefault(original_zone)
    assert actual == [(row["rental_date"],) for row in rentals]


def test_jdbc_scan_pushes_down_predicate(spark, connection, rows):
    condition = "payment_date >= '2024-01-01 00:00:00' AND amount > 0"
    result_df = scan_jdbc_table(
        spark, connection, "payment", JdbcPartitioning("payment_id", 3), condition
    )
    expected_df = tables.make_source_df(spark, "payment", rows["payment"]).where(
        condition
    )
    assert collect_sorted(result_df) == collect_sorted(expected_df)
    assert "Filter (" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_join_pushdown_matches_spark_join(spark, connection):
    query = facts.build_paid_rentals_sql()
    joined_df = scan_jdbc_query(
        spark, connection, query, JdbcPartitioning("rental_id", 2)
    )
    expected_df = facts.fact_rental(
        *JdbcSource(spark, connection).tables(*facts.PAID_FACT_TABLES)
    )
    assert len(joined_df.columns) == 8
    assert (
        collect_sorted(facts.build_paid_fact_rows(joined_df))
        == collect_sorted(expected_df)
        != []
    )


def test_spark_join_and_pushdown_loads_resume_from_watermarks(spark, rows, tmp_path):
    rentals = sorted(rows["rental"], key=lambda row: row["rental_id"])
    connection = database.create(spark, {**rows, "rental": rentals[:150]})
    source = JdbcSource(spark, replace(connection, slices=2))
    spark_target, pushdown_target = (
        Warehouse(spark, f"{tmp_path}/{name}") for name in ("here", "there")
    )
    for new_rentals in (rentals[150:], []):
        fact_jobs.load_fact(source, spark_target, "fact_rental")
        fact_jobs.load_fact_rental_joined(source, pushdown_target)
        database.insert_rows(spark, connection, "rental", new_rentals)
    expected = collect_sorted(
        facts.fact_rental(*source.tables(*facts.PAID_FACT_TABLES))
    )
    assert (
        collect_sorted(spark_target.read("fact_rental"))
        == collect_sorted(pushdown_target.read("fact_rental"))
        == expected
    )


def test_jdbc_snapshot_ignores_later_inserts_and_prunes_columns(spark):
    connection = database.create(spark, {"rental": [tables.rental(1)]})
    with JdbcSource(spark, connection).frozen({"rental": ["rental_id"]}) as snapshot:
        rental_df = snapshot.table("rental")
        database.insert_rows(spark, connection, "rental", [tables.rental(2)])
        assert collect_sorted(rental_df) == [(1,)]


def test_jdbc_snapshot_is_reused_across_reads(spark):
    connection = database.create(spark, {"rental": [tables.rental(1)]})
    with JdbcSource(spark, connection).frozen() as snapshot:
        snapshot.table("rental")
        database.insert_rows(spark, connection, "rental", [tables.rental(2)])
        assert (
            snapshot.table("rental").count()
            == snapshot.table("rental", "rental_id > 0").count()
            == 1
        )


def test_correct_facts_reads_each_jdbc_table_once(spark, connection, warehouse):
    source = JdbcSource(spark, connection)
    star.build_star(source, warehouse, digests=True)
    with patch.object(source, "table", wraps=source.table) as table_spy:
        results = corrections.correct_facts(source, warehouse)
    assert not any(
        correction.added or correction.removed for correction in results.values()
    )
    assert sorted(call.args[0] for call in table_spy.call_args_list) == sorted(
        facts.SOURCE_COLUMNS
    )


def test_star_schema_matches_for_jdbc_and_file_sources(
    spark, connection, rows, tmp_path
):
    sources = {
        "database": open_source(spark, f"connection:{connection.name}"),
        "files": FolderSource(spark, tables.write(rows, tmp_path)),
    }
    totals, rejected = {}, {}
    for name, source in sources.items():
        warehouse = Warehouse(spark, f"{tmp_path}/{name}")
        totals[name] = collect_sorted(star.build_star(source, warehouse))
        rejected[name] = maintenance.quarantine_rejected(source, warehouse).rows
        assert maintenance.audit_and_repair(
            source, warehouse, "fact_rental_sql"
        ).isEmpty()
    assert (totals["database"], rejected["database"]) == (
        totals["files"],
        rejected["files"],
    )
