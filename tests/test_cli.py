"""End-to-end tests that run each CLI command against a small warehouse."""

import shutil

import pytest
from pyspark.errors import AnalysisException

from reelmart import cli
from reelmart.jobs import expected_sql as jobs_sql
from reelmart.plans import expected_sql as plans_sql
from reelmart.quality.expected_sql import KEY_AUDIT
from reelmart.reports.expected_sql import REVENUE_ROLLUP
from reelmart.reports.queries import revenue_rollup
from reelmart.sources import FolderSource
from reelmart.sources.catalog import registered, trial_database
from reelmart.streaming import expected_sql as streams_sql
from tests import tables
from tests.compare import assert_matches_sql


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tables.write(
        tables.generate_edge_case_tables(seed=8, size=100),
        tmp_path_factory.mktemp("source"),
    )


@pytest.fixture
def run(folder, warehouse):
    def run_command(command: str) -> None:
        cli.main([*command.format(folder=folder).split(), "--target", warehouse.root])

    return run_command


@pytest.mark.parametrize(
    ("lines", "table", "sql"),
    [
        (
            [
                "fact-rental --source {folder} --job-name nightly",
                "repair --source {folder}",
                "compact-table",
                "dim-date",
                "dim-customer --source {folder}",
                "dim-film --source {folder} --only-new",
                "dim-store --source {folder}",
                "export-wide",
            ],
            "wide_rentals",
            jobs_sql.WIDE_RENTALS,
        ),
        (
            [
                "fact-rental-where --source {folder} --where amount>3",
                "refresh-star --source {folder}",
                "sketch-customers --source {folder} --month 202401",
                "list-expired --table dim_date",
                "export-wide",
            ],
            "wide_rentals",
            jobs_sql.WIDE_RENTALS,
        ),
        (
            [
                "build-star --source {folder} --monthly",
                "rebuild-months --source {folder} --fact fact_rental_sql"
                " --first 2024-01 --last 2024-06",
                "apply-customer-changes --source {folder}",
            ],
            "dim_customer",
            jobs_sql.LATEST_CUSTOMERS,
        ),
        (
            [
                "fact-rental-sql --source {folder} --hold",
                "dim-customer --source {folder}",
                "replay-held --source {folder}",
            ],
            "fact_rental_sql",
            plans_sql.ALL_RENTAL_FACTS,
        ),
        (
            [
                "fact-rental-where --source {folder} --where amount>3",
                "correct-facts --source {folder} --mask",
                "cluster-table --table fact_rental_sql --by date_id --by customer_id",
                "fold-masks --table fact_rental_sql",
                "show-loads --table fact_rental_sql",
            ],
            "fact_rental_sql",
            plans_sql.ALL_RENTAL_FACTS,
        ),
        (
            ["stream-takings --source {folder} --landing {folder}/payment.parquet"],
            "fact_store_takings",
            streams_sql.DAILY_REVENUE,
        ),
    ],
    ids=["job by job", "by key", "whole star", "held rentals", "corrections", "stream"],
)
def test_command_sequence_produces_expected_table(
    run, folder, warehouse, lines, table, sql
):
    for command in lines:
        run(command)
    assert_matches_sql(warehouse.read(table), sql, folder)


@pytest.mark.parametrize(
    ("line", "table"),
    [
        ("customer-history --source {folder}", "dim_customer_history"),
        (
            "copies-out --source {folder} --start 2024-01-01 --end 2024-01-02",
            "fact_copies_out",
        ),
        ("rental-lifecycle --source {folder}", "fact_rental_lifecycle"),
        ("merge-payments --source {folder} --load-no 1", "fact_rental_payment"),
        ("quarantine-rejected --source {folder}", "rejected_rentals"),
        ("validate-kiosk --source {folder}", "kiosk_rejected"),
        ("merge-kiosk --source {folder}", "kiosk_rentals"),
        (
            "stream-facts --source {folder} --landing {folder}/rental.parquet",
            "fact_rental_sql",
        ),
        ("stream-calendar --landing {folder}/rental.parquet", "dim_date"),
        ("stream-customers --landing {folder}/customer_update.parquet", "dim_customer"),
        ("stream-kiosk --landing {folder}/rental_export.parquet", "kiosk_received"),
        (
            "stream-payment-match --landing {folder}/rental.parquet"
            " --payment-landing {folder}/payment.parquet",
            "fact_payment_match",
        ),
    ],
    ids=lambda value: value.split()[0],
)
def test_command_populates_target_table(run, warehouse, line, table):
    run(line)
    assert not warehouse.read(table).isEmpty()


def test_catalog_source_supports_table_name_overrides(spark, run, folder, warehouse):
    with registered(
        FolderSource(spark, folder, {"shops": "store"}), "shops"
    ) as catalog:
        run(f"dim-store --source catalog:{catalog.database} --source-table store shops")
    assert_matches_sql(warehouse.read("dim_store"), jobs_sql.STORE_DIMENSION, folder)


def test_registers_star_schema_built_from_bucketed_tables(spark, run, folder, tmp_path):
    with trial_database(spark) as staging, trial_database(spark) as reporting:
        command = f"stage-buckets --source {folder} --database {staging} --folder {tmp_path}/staged"
        cli.main([*command.split(), "--buckets", "2"])
        run(f"build-star --source buckets:{staging}")
        run(
            f"hand-over-star --source {folder} --database {reporting} --job-name nightly"
        )
        assert_matches_sql(
            spark.table(f"{reporting}.fact_rental"), plans_sql.PAID_FACTS, folder
        )


def test_mirrored_table_supports_key_lookups(spark, folder, tmp_path):
    payments = spark.read.parquet(f"{folder}/payment.parquet")
    payments.select("payment_id").write.parquet(f"{tmp_path}/keys")
    for command in (
        f"mirror-table --source {folder} --of payment --folder {tmp_path}/payment.parquet",
        f"write-for-lookups --source {tmp_path} --of payment --folder {tmp_path}/sorted",
        f"look-up --folder {tmp_path}/sorted --keys {tmp_path}/keys --output {tmp_path}/found",
        f"migrate-fact --folder {tmp_path}/found",
    ):
        cli.main(command.split())
    expected = "SELECT *, 'static' AS partition_date FROM payment"
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/found"), expected, folder)


def test_erasure_fails_until_stale_files_are_deleted(run, capsys):
    run("dim-customer --source {folder}")
    command = "erase-customers --accounts {folder}/rental_customer.parquet"
    with pytest.raises(SystemExit, match="not complete"):
        run(command)
    for stale_path in capsys.readouterr().out.split():
        shutil.rmtree(stale_path.removeprefix("file:"))
    run(command)


def test_report_is_written_as_parquet(spark, folder, tmp_path):
    cli.main(
        [
            "report",
            "source_key_audit",
            "--source",
            folder,
            "--output",
            f"{tmp_path}/audit",
        ]
    )
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/audit"), KEY_AUDIT, folder)


def test_report_parameters_can_be_set(spark, folder, tmp_path):
    def run_report(name, *extra_args):
        cli.main(
            [
                "report",
                name,
                "--source",
                folder,
                "--output",
                f"{tmp_path}/{name}",
                *extra_args,
            ]
        )
        return spark.read.parquet(f"{tmp_path}/{name}")

    assert run_report("idle_inventory", "--set", "since", "2099-01-01").count() == 200
    statement = "SELECT count(*) AS accounts FROM rental_customer"
    extra_args = ["--set", "statement", statement, "--set", "tables", "rental_customer"]
    assert_matches_sql(run_report("sql_over_frames", *extra_args), statement, folder)
    with pytest.raises(SystemExit, match="no parameter since"):
        run_report("revenue_rollup", "--set", "since", "2099-01-01")


def test_report_supports_table_name_overrides_and_fails_on_missing_column(
    spark, folder, tmp_path
):
    source_dir = tables.write(
        tables.generate_edge_case_tables(seed=8, size=100), tmp_path
    )
    payment = FolderSource(spark, folder).table("payment")
    payment.write.parquet(f"{source_dir}/charges.parquet")
    payment.drop("amount").write.parquet(f"{source_dir}/broken.parquet")

    def run_report(table: str) -> None:
        command = f"report revenue_rollup --source {source_dir} --source-table payment {table}"
        cli.main([*command.split(), "--output", f"{tmp_path}/from_{table}"])

    run_report("charges")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/from_charges"), REVENUE_ROLLUP, folder
    )
    with pytest.raises(AnalysisException, match="amount"):
        run_report("broken")
    with pytest.raises(AnalysisException, match="amount"):
        revenue_rollup(
            spark, FolderSource(spark, source_dir, {"payment": "broken"})
        ).collect()
