"""Run a warehouse job, a stream or a report. See `<command> --help` for each one's options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelmart.filesystem import escape_pattern
from reelmart.identity import queries as identity_queries
from reelmart.jobs import (
    calendar_index,
    corrections,
    dimensions,
    erasure,
    facts,
    incremental,
    keyed_facts,
    kiosk,
    late_customers,
    late_payments,
    maintenance,
    publish,
    sketches,
    star,
)
from reelmart.models import queries as model_queries
from reelmart.plans import queries as table_queries
from reelmart.plans.facts import SOURCE_COLUMNS
from reelmart.quality import queries as audit_queries
from reelmart.reports import queries as report_queries
from reelmart.scratch import tidy_run
from reelmart.session import get_spark_session
from reelmart.sources import JdbcSource, Source, open_source
from reelmart.sources.bucketed import stage_bucketed_tables
from reelmart.storage import clustering, lookups, merge, migration
from reelmart.storage.compaction import DEFAULT_FILE_BYTES, compact
from reelmart.storage.table import FileState, Table
from reelmart.storage.writers import write_parquet_snappy
from reelmart.streaming import dimensions as dimension_streams
from reelmart.streaming import facts as fact_streams
from reelmart.streaming import kiosk as kiosk_streams
from reelmart.streaming.base import read_source_stream
from reelmart.warehouse import TABLE_LAYOUTS, Warehouse

REPORTS = {
    name: function
    for module in (
        table_queries,
        audit_queries,
        report_queries,
        identity_queries,
        model_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# argparse option definitions, keyed by flag. Each command declares the flags it accepts.
OPTIONS = {
    "--source": {
        "required": True,
        "help": "a folder, or catalog:, buckets: or connection:<name>",
    },
    "--target": {"required": True, "help": "the warehouse's root folder"},
    "--monthly": {"action": "store_true", "help": "partition a new fact by month"},
    "--digests": {
        "action": "store_true",
        "help": "make a new star's first correction cheap too",
    },
    "--only-new-files": {
        "action": "store_true",
        "help": "keep each file's days in an index",
    },
    "--join-in-database": {
        "action": "store_true",
        "help": "let the source database do the join",
    },
    "--where": {
        "help": "a SQL condition; a later run still loads the facts that it leaves out"
    },
    "--month": {
        "action": "append",
        "type": int,
        "metavar": "YYYYMM",
        "help": "default: all",
    },
    "--accounts": {
        "required": True,
        "help": "Parquet data with the column customer_id",
    },
    "--hold": {
        "action": "store_true",
        "help": "keep rentals of unknown customers for a replay",
    },
    "--only-new": {
        "action": "store_true",
        "help": "append new members and replace nothing",
    },
    "--fact-folder": {
        "action": "append",
        "help": "default: the warehouse's paid-rental fact",
    },
    "--fact": {"choices": list(facts.FACTS), "default": "fact_rental"},
    "--load-no": {"required": True, "type": int, "help": "the number of this delivery"},
    "--first": {"required": True, "metavar": "YYYY-MM"},
    "--last": {"required": True, "metavar": "YYYY-MM"},
    "--start": {"required": True, "type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "--end": {"required": True, "type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "--table": {
        "choices": list(TABLE_LAYOUTS),
        "default": "fact_rental",
        "metavar": "TABLE",
    },
    "--file-bytes": {
        "type": int,
        "default": DEFAULT_FILE_BYTES,
        "help": "the file size to aim at",
    },
    "--database": {
        "required": True,
        "help": "a catalog database; it is created if need be",
    },
    "--folder": {"required": True, "help": "the folder of the Parquet files"},
    "--of": {
        "required": True,
        "choices": list(SOURCE_COLUMNS),
        "help": "a source table",
    },
    "--buckets": {"type": int, "help": "default: as many as the payments' size needs"},
    "--by": {
        "action": "append",
        "metavar": "COLUMN",
        "help": "default: date_id and store_id",
    },
    "--everything": {
        "action": "store_true",
        "help": "also take files that are clustered already",
    },
    "--also": {
        "action": "append",
        "metavar": "COLUMN",
        "help": "a further column to look up by",
    },
    "--keys": {
        "required": True,
        "help": "Parquet data with one column, named as in the files",
    },
    "--mask": {
        "action": "store_true",
        "help": "write less, but leave old rows for plain readers",
    },
    "--landing": {"required": True, "help": "the folder in which new files appear"},
    "--payment-landing": {
        "required": True,
        "help": "the folder in which payment files appear",
    },
    "--every": {
        "help": "keep running, e.g. '5 minutes'; default: take what has landed and end"
    },
    "--batch-files": {"type": int, "help": "the most files to take in one batch"},
    "--output": {"required": True, "help": "a new folder for the result"},
    "--set": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "VALUE"),
        "help": "give one of the report's parameters, which are shown in brackets below",
    },
    "report": {
        "choices": sorted(REPORTS),
        "metavar": "REPORT",
        "help": "one of those below",
    },
}
_LOAD_OPTIONS = ("--source", "--target")
_STREAM_OPTIONS = ("--landing", "--target", "--every", "--batch-files")

_COMMANDS: dict[str, tuple[Callable, Sequence[str]]] = {}


class Run:
    """Parsed options for a command invocation, with access to its source and warehouse."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options

    @property
    def source(self) -> Source:
        table_names = dict(self.options.source_table)
        return open_source(self.spark, self.options.source, table_names, verify=True)

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(
            self.spark, self.options.target, getattr(self.options, "mask", False)
        )

    def landing(self, table: str, path: str | None = None) -> DataFrame:
        return read_source_stream(
            self.spark, path or self.options.landing, table, self.options.batch_files
        )


def command(*flags: str) -> Callable:
    """Register a function as a subcommand named after it, using its docstring as help text."""

    def register(handler: Callable) -> Callable:
        _COMMANDS[handler.__name__.replace("_", "-")] = (handler, flags)
        return handler

    return register


@command(*_LOAD_OPTIONS, "--monthly", "--digests")
def build_star(run: Run) -> None:
    """Load and validate both fact tables and all four dimensions, then show control totals."""
    totals = star.build_star(
        run.source, run.warehouse, run.options.monthly, run.options.digests
    )
    totals.show(truncate=False)


@command(*_LOAD_OPTIONS, "--mask")
def refresh_star(run: Run) -> None:
    """Incrementally refresh all six tables to match a full rebuild."""
    star.refresh_star(run.source, run.warehouse)
    star.control_totals(run.warehouse).show(truncate=False)


@command(*_LOAD_OPTIONS, "--mask")
def correct_facts(run: Run) -> None:
    """Apply source inserts, updates and deletes to both fact tables, regardless of row age."""
    for name, correction in corrections.correct_facts(
        run.source, run.warehouse
    ).items():
        print(name, correction)


@command(*_LOAD_OPTIONS, "--output")
def restate_revenue(run: Run) -> None:
    """Correct both fact tables and write before and after totals by store and month."""
    restated = corrections.restate_revenue(run.source, run.warehouse)
    write_parquet_snappy(restated, run.options.output, "errorifexists")


@command(*_LOAD_OPTIONS, "--database")
def hand_over_star(run: Run) -> None:
    """Refresh the star schema, including account changes, and register it in a catalog for BI."""
    star.refresh_and_register_star(run.source, run.warehouse, run.options.database)


@command("--folder")
def migrate_fact(run: Run) -> None:
    """Migrate fact files with inconsistent column types to one schema and a partitioned layout."""
    print(migration.migrate_fact(run.spark, run.options.folder))


@command("--source", "--of", "--folder")
def mirror_table(run: Run) -> None:
    """Sync a Parquet replica of a source table, applying inserts, updates and deletes."""
    name = run.options.of
    replica = Table(run.spark, run.options.folder)
    with run.source.frozen() as snapshot:
        incremental.sync_table(replica, snapshot.table(name), SOURCE_COLUMNS[name][0])


@command("--source", "--database", "--folder", "--buckets")
def stage_buckets(run: Run) -> None:
    """Stage bucketed sources for shuffle-free rental-payment joins. Read via buckets:<database>."""
    options = run.options
    stage_bucketed_tables(
        run.source, options.database, options.folder, buckets=options.buckets
    )


@command("--target", "--table", "--by", "--file-bytes", "--everything")
def cluster_table(run: Run) -> None:
    """Cluster a table's new files to enable data skipping on any of the clustering columns."""
    table = run.warehouse.table(run.options.table)
    columns = run.options.by or clustering.FACT_CLUSTERING_COLUMNS
    print(
        clustering.cluster(
            table, columns, run.options.file_bytes, run.options.everything
        )
    )


@command("--source", "--of", "--folder", "--also")
def write_for_lookups(run: Run) -> None:
    """Write a source table sorted by id, with Bloom filters for fast point lookups."""
    name, options = run.options.of, run.options
    with run.source.frozen() as snapshot:
        df = snapshot.table(name)
        key = SOURCE_COLUMNS[name][0]
        lookups.write_for_lookups(df, options.folder, key, options.also or ())


@command("--folder", "--keys", "--output")
def look_up(run: Run) -> None:
    """Look up rows by key in Parquet files, scanning as little data as possible."""
    paths = map(escape_pattern, (run.options.folder, run.options.keys))
    matches = lookups.look_up(*map(run.spark.read.parquet, paths))
    write_parquet_snappy(matches, run.options.output, "errorifexists")


@command("--target", "--table")
def fold_masks(run: Run) -> None:
    """Rewrite files to purge masked rows, so plain Parquet readers see the current table state."""
    merge.purge_masked_rows(run.warehouse.table(run.options.table))


@command("--target", "--table")
def audit_folder(run: Run) -> None:
    """List mismatches between a table's files and its commit log; fail if any file is missing."""
    table = run.warehouse.table(run.options.table)
    states = table.file_states()
    for name, state in states.items():
        if state is not FileState.LISTED:
            print(state.value, name, sep="\t")
    if FileState.MISSING in states.values():
        raise SystemExit(f"{table.path} has lost files")


@command("--target", "--table")
def show_loads(run: Run) -> None:
    """Show a table's recent commits with their job names, row counts and totals."""
    history = run.warehouse.table(run.options.table).history()
    history.orderBy("version", ascending=False).show(truncate=False)


@command(*_LOAD_OPTIONS)
def publish_star(run: Run) -> None:
    """Publish all six tables atomically to storage that does not support atomic renames."""
    publish.publish_star(run.source, run.options.target)
    star.control_totals(publish.PublishedStar(run.spark, run.options.target)).show(
        truncate=False
    )


@command(*_LOAD_OPTIONS, "--where")
def fact_rental_where(run: Run) -> None:
    """Append paid-rental facts that match a predicate and have not been loaded yet."""
    keyed_facts.load_paid_facts(
        run.source, run.warehouse, run.options.where, numbered=True
    )


@command("--target", "--accounts")
def erase_customers(run: Run) -> None:
    """Erase accounts from the star schema. If old files remain, list their directories and fail."""
    accounts = run.spark.read.parquet(run.options.accounts)
    if dirs_to_purge := erasure.erase_customers(run.warehouse, accounts).to_purge:
        print(*dirs_to_purge, sep="\n")
        raise SystemExit(
            "The erasure is not complete until the folders above have been removed"
        )


@command(*_LOAD_OPTIONS, "--month")
def sketch_customers(run: Run) -> None:
    """Update the stored sketches of paying customers per store for selected or all months."""
    sketches.update_customer_sketches(
        run.source, run.warehouse, run.options.month or ()
    )


@command("--target", "--output")
def count_customers(run: Run) -> None:
    """Estimate distinct customers by store and month, with all totals, from the stored sketches."""
    totals = sketches.estimate_distinct_customers(run.warehouse)
    write_parquet_snappy(totals, run.options.output, "errorifexists")


@command("--target", "--table")
def list_expired(run: Run) -> None:
    """List the directories of a table's superseded and orphaned files, which are safe to delete."""
    for directory in run.warehouse.table(run.options.table).expired():
        print(directory)


@command(*_LOAD_OPTIONS, "--monthly", "--join-in-database")
def fact_rental(run: Run) -> None:
    """Append new rentals to the paid-rental fact table."""
    source = run.source
    if not run.options.join_in_database:
        facts.load_fact(source, run.warehouse, "fact_rental", run.options.monthly)
    elif isinstance(source, JdbcSource):
        facts.load_fact_rental_joined(source, run.warehouse, run.options.monthly)
    else:
        raise SystemExit("--join-in-database needs --source connection:<name>")


@command(*_LOAD_OPTIONS, "--monthly", "--hold")
def fact_rental_sql(run: Run) -> None:
    """Append new rentals, paid or unpaid, to the all-rental fact table."""
    if run.options.hold:
        late_customers.load_and_hold(run.source, run.warehouse, run.options.monthly)
    else:
        facts.load_fact(
            run.source, run.warehouse, "fact_rental_sql", run.options.monthly
        )


@command(*_LOAD_OPTIONS, "--only-new")
def dim_customer(run: Run) -> None:
    """Load the customer dimension."""
    _load_dimension(run, "dim_customer")


@command(*_LOAD_OPTIONS, "--only-new")
def dim_film(run: Run) -> None:
    """Load the film dimension."""
    _load_dimension(run, "dim_film")


@command(*_LOAD_OPTIONS, "--only-new")
def dim_store(run: Run) -> None:
    """Load the store dimension."""
    _load_dimension(run, "dim_store")


@command("--target", "--fact-folder", "--only-new-files")
def dim_date(run: Run) -> None:
    """Rebuild the date dimension from the dates in the stored facts."""
    options = run.options
    load = (
        calendar_index.refresh_dim_date
        if options.only_new_files
        else dimensions.load_dim_date
    )
    load(run.warehouse, options.fact_folder or ())


@command(*_LOAD_OPTIONS, "--mask")
def apply_customer_changes(run: Run) -> None:
    """Upsert the account change feed into the customer dimension."""
    dimensions.apply_customer_changes(
        run.warehouse, run.source.table("customer_update")
    )


@command(*_LOAD_OPTIONS)
def customer_history(run: Run) -> None:
    """Rebuild the SCD Type 2 customer dimension."""
    dimensions.load_customer_history(run.source, run.warehouse)


@command(*_LOAD_OPTIONS, "--start", "--end")
def copies_out(run: Run) -> None:
    """Rebuild the daily snapshot of outstanding rentals per store."""
    facts.load_copies_out(run.source, run.warehouse, run.options.start, run.options.end)


@command(*_LOAD_OPTIONS)
def rental_lifecycle(run: Run) -> None:
    """Rebuild the accumulating snapshot fact table: one row per rental, with its milestones."""
    facts.load_lifecycle(run.source, run.warehouse)


@command("--target")
def export_wide(run: Run) -> None:
    """Denormalize the stored star schema into one wide table."""
    star.export_wide(run.warehouse)


@command(*_LOAD_OPTIONS, "--load-no", "--mask")
def merge_payments(run: Run) -> None:
    """Merge source rentals and payments into one fact table, regardless of arrival order."""
    with run.source.frozen() as snapshot:
        batch = snapshot.tables("rental", "payment")
        late_payments.merge_delivery(
            snapshot, run.warehouse, *batch, run.options.load_no
        )


@command(*_LOAD_OPTIONS)
def replay_held(run: Run) -> None:
    """Replay held rentals into the all-rental fact table if dim_customer now has their customer."""
    customers = run.warehouse.read("dim_customer").selectExpr(
        "customer_key AS customer_id"
    )
    payment = run.source.table("payment")
    result = late_customers.replay_held_rentals(run.warehouse, customers, payment)
    result.groupBy("status").count().show()


@command(*_LOAD_OPTIONS, "--fact", "--first", "--last")
def rebuild_months(run: Run) -> None:
    """Rebuild a range of partitions in a fact table partitioned by month."""
    options = run.options
    maintenance.rebuild_months(
        run.source, run.warehouse, options.first, options.last, options.fact
    )


@command(*_LOAD_OPTIONS, "--fact")
def repair(run: Run) -> None:
    """Reconcile a fact table with its sources and repair duplicate or missing rows."""
    differences = maintenance.audit_and_repair(
        run.source, run.warehouse, run.options.fact
    )
    differences.groupBy().sum("stored_count", "expected_count").show()


@command(*_LOAD_OPTIONS)
def quarantine_rejected(run: Run) -> None:
    """Quarantine the rentals rejected by the fact jobs, with their rejection reasons."""
    maintenance.quarantine_rejected(run.source, run.warehouse)


@command("--target", "--table", "--file-bytes")
def compact_table(run: Run) -> None:
    """Compact a table's small files and rewrite files that contain masked rows."""
    table = run.warehouse.table(run.options.table)
    amount_col = "amount" if ("amount", "decimal(9,2)") in table.read().dtypes else None
    print(compact(table, run.options.file_bytes, amount_col))


@command(*_LOAD_OPTIONS)
def validate_kiosk(run: Run) -> None:
    """Validate kiosk exports and split them into accepted and quarantined rows."""
    kiosk.validate_and_split(run.source, run.warehouse)


@command(*_LOAD_OPTIONS, "--mask")
def merge_kiosk(run: Run) -> None:
    """Upsert kiosk exports, keeping one row per rental."""
    kiosk.merge_deliveries(run.warehouse, run.source.table("rental_export"))


@command(*_STREAM_OPTIONS, "--source")
def stream_facts(run: Run) -> None:
    """Stream incoming rental files into the all-rental fact table."""
    fact_streams.stream_all_rental_fact(
        run.landing("rental"), run.source, run.warehouse, run.options.every
    ).awaitTermination()


@command(*_STREAM_OPTIONS, "--source")
def stream_takings(run: Run) -> None:
    """Update daily revenue per store from a stream of payment files."""
    fact_streams.stream_store_revenue(
        run.landing("payment"), run.source, run.warehouse, run.options.every
    ).awaitTermination()


@command(*_STREAM_OPTIONS, "--payment-landing")
def stream_payment_match(run: Run) -> None:
    """Join the rental stream with the payment stream."""
    payments = run.landing("payment", run.options.payment_landing)
    fact_streams.stream_payment_match(
        run.landing("rental"), payments, run.warehouse, every=run.options.every
    ).awaitTermination()


@command(*_STREAM_OPTIONS)
def stream_calendar(run: Run) -> None:
    """Extend the date dimension from a stream of rental files."""
    dimension_streams.stream_calendar(
        run.landing("rental"), run.warehouse, run.options.every
    ).awaitTermination()


@command(*_STREAM_OPTIONS)
def stream_customers(run: Run) -> None:
    """Apply a stream of account changes to the customer dimension."""
    dimension_streams.stream_customer_changes(
        run.landing("customer_update"), run.warehouse, run.options.every
    ).awaitTermination()


@command(*_STREAM_OPTIONS)
def stream_kiosk(run: Run) -> None:
    """Ingest a stream of kiosk exports, dropping exact duplicate rows."""
    kiosk_streams.stream_deliveries(
        run.landing("rental_export"), run.warehouse, run.options.every
    ).awaitTermination()


@command("report", "--source", "--output", "--set")
def report(run: Run) -> None:
    """Compute a report, audit or model from the source tables, and write it as Parquet."""
    report_fn = REPORTS[run.options.report]
    parsers = _get_parameter_parsers(report_fn)
    if unknown := {name for name, _ in run.options.set} - parsers.keys():
        raise SystemExit(
            f"{run.options.report} has no parameter {', '.join(sorted(unknown))}"
        )
    params = {name: parsers[name](value) for name, value in run.options.set}
    with run.source.frozen() as snapshot:
        write_parquet_snappy(
            report_fn(run.spark, snapshot, **params),
            run.options.output,
            "errorifexists",
        )


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("reelmart").setLevel(logging.INFO)
    spark = get_spark_session(options.job_name)
    with tidy_run(spark):
        options.handler(Run(spark, options))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelmart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, flags) in _COMMANDS.items():
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        if "report" in flags:
            subparser.formatter_class = argparse.RawDescriptionHelpFormatter
            subparser.epilog = "\n".join(map(_describe, REPORTS))
        subparser.add_argument(
            "--job-name", default=name, help="shown by Spark and in table logs"
        )
        for flag in flags:
            subparser.add_argument(flag, **OPTIONS[flag])
        if "--source" in flags:
            subparser.add_argument(
                "--source-table",
                nargs=2,
                action="append",
                default=[],
                metavar=("TABLE", "NAME"),
                help="what the source calls a table, if not the usual",
            )
    return parser


def _get_parameter_parsers(report_fn: Callable) -> dict[str, Callable[[str], object]]:
    """Return a string parser for each optional report parameter that can be set from the CLI."""
    parsers = {date: date.fromisoformat, float: float, str: str}
    return {
        name: parsers[type(parameter.default)]
        for name, parameter in inspect.signature(report_fn).parameters.items()
        if type(parameter.default) in parsers
    }


def _describe(name: str) -> str:
    parameters = "".join(
        f" [{parameter}]" for parameter in _get_parameter_parsers(REPORTS[name])
    )
    return f"{name:30}{REPORTS[name].__doc__}{parameters}"


def _load_dimension(run: Run, name: str) -> None:
    load = (
        dimensions.append_new_members
        if run.options.only_new
        else dimensions.load_dimension
    )
    load(run.source, run.warehouse, name)
