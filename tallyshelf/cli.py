"""Command-line interface.

A command exits with code 3 if it completed but a delivery was rejected, failed validation or was rolled back.
Invalid arguments exit with code 2, and unhandled errors with code 1.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Collection, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyshelf.functions.encoding import FEED_ENCODING, validate_encoding
from tallyshelf.jobs import load
from tallyshelf.jobs.audit_log import RunStamp, purge_log
from tallyshelf.jobs.ingest import ingest_feeds_and_refresh_reports, processed_drops
from tallyshelf.jobs.publish import publish
from tallyshelf.jobs.withdraw import withdraw_batches
from tallyshelf.operators.audit import log_entries
from tallyshelf.operators.deliveries import is_in_ids
from tallyshelf.operators.generate import generate_books, generate_sales
from tallyshelf.operators.lines import inspect_files
from tallyshelf.plans import (
    analytics,
    audit,
    catalogue,
    estimates,
    fact,
    feeds,
    predictions,
    reports,
    runs,
    streams,
    validation,
)
from tallyshelf.schemas import BOOKS, DROPS_SCHEMA, SALES, Feed
from tallyshelf.session import build_session, create_control_df
from tallyshelf.sources.feed_files import (
    find_drops,
    read_lines,
    unknown_files,
    write_feed,
)
from tallyshelf.sources.warehouse import FACT, LOG_DETAILS, LOG_HEADERS, Warehouse
from tallyshelf.sources.xml_files import write_reports

DELIVERY_FAILED = 3

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], bool]

QUERIES = {
    name: function
    for module in (
        analytics,
        audit,
        catalogue,
        estimates,
        fact,
        feeds,
        predictions,
        reports,
        runs,
        streams,
        validation,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


class _Inbox:
    """The drops selected by ``--input`` and ``--drop-id``, minus ``exclude_ids``, timestamped with ``--run-date``."""

    def __init__(
        self, spark: SparkSession, options: Options, exclude_ids: Collection[int] = ()
    ):
        self._spark = spark
        drop_folders = find_drops(spark, options.input, options.drop_id)
        self._folders = {
            drop_id: folder
            for drop_id, folder in drop_folders.items()
            if drop_id not in exclude_ids
        }
        self.unknown_files = unknown_files(spark, self._folders)
        rows = [
            {"drop_id": drop_id, "delivered_at": options.run_date}
            for drop_id in self._folders
        ]
        self.drops = create_control_df(spark, rows, DROPS_SCHEMA)

    def lines(self, feed: Feed) -> DataFrame:
        return read_lines(self._spark, self._folders, feed)


def _build_run_stamp(options: Options) -> RunStamp:
    return RunStamp(user=options.user, host=options.host)


def _build_load_options(inputs: _Inbox, options: Options) -> dict:
    return {
        "encoding": options.encoding,
        "stamp": _build_run_stamp(options),
        "unknown_files": inputs.unknown_files,
    }


def _report(result: load.DropResult, failure_reason: str | None = None) -> bool:
    details = [
        f"{check.staged_rows} {feed.name} staged"
        for feed, check in result.intakes.items()
    ]
    details += dict.fromkeys(
        reason for check in result.intakes.values() for reason in check.objections
    )
    details += [
        f"broke {rule}"
        for rule in (result.findings.books_rule, result.findings.sales_rule)
        if rule
    ]
    details += [f"not in the fact: {failure_reason}"] if failure_reason else []
    print(f"drop {result.drop_id}: {result.status()} ({', '.join(details)})")
    return result.status() == "loaded" and not failure_reason


def _generate(spark: SparkSession, options: Options) -> bool:
    """Generate one drop of valid catalogue and sales test data, encoded as UTF-8."""
    sales_df = generate_sales(
        spark,
        options.sales,
        options.books,
        options.clients,
        options.run_date,
        options.seed,
    )
    write_feed(
        generate_books(spark, options.books, options.seed),
        BOOKS,
        f"{options.output}/books",
    )
    write_feed(sales_df, SALES, f"{options.output}/sales")
    return True


def _check(spark: SparkSession, options: Options) -> bool:
    """Profile the input files and quarantine the lines that a load would reject, without loading anything."""
    inputs = _Inbox(spark, options)
    lines = {feed: inputs.lines(feed) for feed in (BOOKS, SALES)}
    inspect_files(lines[BOOKS], BOOKS).union(inspect_files(lines[SALES], SALES)).show(
        options.rows, truncate=False
    )
    rejected_df = load.quarantine_lines(
        Warehouse(spark, options.warehouse), lines, options.encoding
    )
    rejected_df.drop("line_bytes").show(options.rows, truncate=False)
    for drop_id, file_names in inputs.unknown_files.items():
        print(f"drop {drop_id}: {', '.join(file_names)} belongs to neither feed")
    return rejected_df.isEmpty() and not inputs.unknown_files


def _load_books(spark: SparkSession, options: Options) -> bool:
    """Stage and validate catalogue files."""
    inputs = _Inbox(spark, options)
    warehouse = Warehouse(spark, options.warehouse)
    results = load.load_books(
        warehouse,
        inputs.drops,
        inputs.lines(BOOKS),
        **_build_load_options(inputs, options),
    )
    return all([_report(result) for result in results])


def _load_sales(spark: SparkSession, options: Options) -> bool:
    """Stage sales files and validate them against the staged catalogue."""
    inputs = _Inbox(spark, options)
    warehouse = Warehouse(spark, options.warehouse)
    results = load.load_sales(
        warehouse,
        inputs.drops,
        inputs.lines(SALES),
        **_build_load_options(inputs, options),
    )
    return all([_report(result) for result in results])


def _publish(spark: SparkSession, options: Options) -> bool:
    """Purge the audit log, validate and upsert the unpublished staged drops, and write the reports."""
    warehouse = Warehouse(spark, options.warehouse)
    result = publish(
        warehouse,
        load.get_staged_deliveries(warehouse.snapshot()),
        options.gate,
        _build_run_stamp(options),
    )
    batches_df = result.batches.filter(is_in_ids("batch_id", result.new_batch_ids))
    batches_df.orderBy("batch_id").show(len(result.new_batch_ids), truncate=False)
    print(f"reports: {warehouse.current_reports()}")
    return batches_df.filter("NOT committed OR log_details > 0").isEmpty()


def _run(spark: SparkSession, options: Options) -> bool:
    """Run the full pipeline, from feed files to the fact table, audit log and XML reports."""
    inputs = _Inbox(
        spark,
        options,
        (
            processed_drops(Warehouse(spark, options.warehouse))
            if options.only_new
            else ()
        ),
    )
    warehouse = Warehouse(spark, options.warehouse)
    kwargs = {
        "gate": options.gate,
        "clear_staging": options.clear_staging,
        **_build_load_options(inputs, options),
    }
    results = ingest_feeds_and_refresh_reports(
        warehouse, inputs.drops, inputs.lines(BOOKS), inputs.lines(SALES), **kwargs
    )
    print(f"reports: {warehouse.current_reports()}")
    return all([_report(result, failure_reason) for result, failure_reason in results])


def _withdraw(spark: SparkSession, options: Options) -> bool:
    """Roll back published drops from the fact table. All published drops must still be staged."""
    warehouse = Warehouse(spark, options.warehouse)
    changes_df = withdraw_batches(
        warehouse, load.get_staged_deliveries(warehouse.snapshot()), options.drop_ids
    )
    changes_df.groupBy("withdrawn_batch", "action").count().orderBy(
        "withdrawn_batch", "action"
    ).show(options.rows)
    return True


def _clear_staging(spark: SparkSession, options: Options) -> bool:
    """Remove drops that are committed to the fact table from the staging tables."""
    load.clear_published_drops(Warehouse(spark, options.warehouse))
    return True


def _drop_table(spark: SparkSession, options: Options) -> bool:
    """Drop a warehouse table if it exists. If sales_fact is dropped, the next publish rebuilds it."""
    Warehouse(spark, options.warehouse).drop_table(options.table)
    return True


def _compact(spark: SparkSession, options: Options) -> bool:
    """Compact the fact table's monthly partitions that have accumulated files from many loads."""
    with Warehouse(spark, options.warehouse).update() as update:
        update.compact(FACT, options.most_writes)
    return True


def _reports(spark: SparkSession, options: Options) -> bool:
    """Write the four XML reports from the stored fact table."""
    warehouse = Warehouse(spark, options.warehouse)
    print(f"reports: {write_reports(warehouse.read(FACT), warehouse.reports_folder)}")
    return True


def _show_log(spark: SparkSession, options: Options) -> bool:
    """Show the most recent audit log entries."""
    snapshot = Warehouse(spark, options.warehouse).snapshot()
    entries_df = log_entries(snapshot.read(LOG_HEADERS), snapshot.read(LOG_DETAILS))
    entries_df.orderBy(["error_log_id", "bad_value"], ascending=[False, True]).show(
        options.rows, truncate=False
    )
    return True


def _purge_log(spark: SparkSession, options: Options) -> bool:
    """Delete all audit log entries, or only those older than a given timestamp."""
    with Warehouse(spark, options.warehouse).update() as update:
        purge_log(update, options.before)
    return True


def _sql(spark: SparkSession, options: Options) -> bool:
    """Run a Spark SQL query against the warehouse tables."""
    Warehouse(spark, options.warehouse).register_views()
    spark.sql(options.statement).show(options.rows, truncate=False)
    return True


def _list_obsolete(spark: SparkSession, options: Options) -> bool:
    """List the folders of superseded table and report versions. They are safe to delete while no job is running."""
    for folder in Warehouse(spark, options.warehouse).obsolete_folders():
        print(folder)
    return True


def _query(spark: SparkSession, options: Options) -> bool:
    """Run a predefined query on a folder of Parquet tables."""
    query = QUERIES[options.name]
    writes_tables = (
        options.output and "output_dir" in inspect.signature(query).parameters
    )
    result_df = (
        query(spark, options.input, output_dir=options.output)
        if writes_tables
        else query(spark, options.input)
    )
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.show(options.rows, truncate=False)
    return True


def _encoding(name: str) -> str:
    try:
        validate_encoding(name)
    except (LookupError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return name


def _build_parser() -> argparse.ArgumentParser:
    warehouse_args, input_args, audit_args, gate_args, display_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    warehouse_args.add_argument(
        "--warehouse",
        "--output",
        required=True,
        help="the folder of the tables and reports",
    )
    input_args.add_argument(
        "--input",
        required=True,
        help="a folder of drop folders that are named by their ids",
    )
    input_args.add_argument(
        "--drop-id", type=int, help="read --input itself as the one drop with this id"
    )
    input_args.add_argument(
        "--encoding", type=_encoding, default=FEED_ENCODING, help="default: %(default)s"
    )
    input_args.add_argument(
        "--run-date",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="sales must be older; default: now",
    )
    audit_args.add_argument("--user", help="the user to name in the audit log")
    audit_args.add_argument("--host", help="the host to name in the audit log")
    gate_args.add_argument(
        "--gate",
        action="store_true",
        help="keep drops that fail validation out of the fact",
    )
    display_args.add_argument(
        "--rows",
        type=int,
        default=50,
        help="how many rows to print; default: %(default)s",
    )

    parser = argparse.ArgumentParser(prog="tallyshelf", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    run_parser = add_command(
        "run", _run, input_args, warehouse_args, audit_args, gate_args
    )
    run_parser.add_argument(
        "--only-new",
        action="store_true",
        help="pass over the drops that earlier runs processed",
    )
    run_parser.add_argument(
        "--clear-staging",
        action="store_true",
        help="keep only each feed's last accepted drop staged",
    )
    add_command("check", _check, input_args, warehouse_args, display_args)
    add_command("load-books", _load_books, input_args, warehouse_args, audit_args)
    add_command("load-sales", _load_sales, input_args, warehouse_args, audit_args)
    add_command("publish", _publish, warehouse_args, audit_args, gate_args)
    add_command("withdraw", _withdraw, warehouse_args, display_args).add_argument(
        "drop_ids", type=int, nargs="+", metavar="DROP_ID"
    )
    add_command("clear-staging", _clear_staging, warehouse_args)
    add_command("drop-table", _drop_table, warehouse_args).add_argument("table")
    add_command("compact", _compact, warehouse_args).add_argument(
        "--most-writes", type=int, default=8, help="default: %(default)s"
    )
    add_command("reports", _reports, warehouse_args)
    add_command("show-log", _show_log, warehouse_args, display_args)
    add_command("sql", _sql, warehouse_args, display_args).add_argument("statement")
    add_command("list-obsolete", _list_obsolete, warehouse_args)
    add_command("purge-log", _purge_log, warehouse_args).add_argument(
        "--before", type=datetime.fromisoformat
    )

    generate_parser = add_command("generate", _generate)
    generate_parser.add_argument(
        "--output", required=True, help="the folder of the drop"
    )
    generate_parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )
    for option, default in (
        ("--books", 10),
        ("--sales", 10),
        ("--clients", 5),
        ("--seed", 1),
    ):
        generate_parser.add_argument(
            option, type=int, default=default, help="default: %(default)s"
        )

    query_parser = add_command("query", _query, display_args)
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s"
    )
    query_parser.add_argument("--input", required=True, help="the folder of the tables")
    query_parser.add_argument(
        "--output",
        help="where a query that stores tables or files keeps them; default: scratch",
    )
    query_parser.add_argument(
        "--result",
        help="a new folder for the result as Parquet, instead of printing it",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = SparkSession.getActiveSession() or build_session(options.master)
    try:
        return 0 if options.command(spark, options) else DELIVERY_FAILED
    except FileNotFoundError as error:
        parser.error(str(error))
