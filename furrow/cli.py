"""Clean farm-survey exports by rules and load them into a database."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.audits import queries as audits
from furrow.dataset import Dataset
from furrow.form import read_database_catalog
from furrow.functions.serials import DEFAULT_EPOCH, SPREADSHEET_EPOCH
from furrow.matching import queries as matching
from furrow.models import queries as models
from furrow.plans import entity_queries, export, load_queries, survey_queries
from furrow.plans.load import Load, StagingError
from furrow.plans.retry import export_rejects, retry_rejects
from furrow.plans.translate import COUNTS_LOG, Settings, translate_folder
from furrow.reports import queries as reports
from furrow.rules import RuleBook, RuleError
from furrow.schema import LOAD_ORDER, MAIN_TAB, TABLE_SCHEMAS
from furrow.session import build_session
from furrow.sources.database import Database, ParquetDatabase, reset_tables
from furrow.sources.jdbc import JdbcDatabase
from furrow.sources.rule_workbooks import Configuration, read_rule_workbooks
from furrow.sources.staging import LOGS, StagingArea
from furrow.streaming.inbox import WorkbookInbox

_QUERY_MODULES = (
    entity_queries,
    survey_queries,
    load_queries,
    export,
    audits,
    matching,
    reports,
    models,
)


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("furrow").setLevel(logging.INFO)
    try:
        options.run(options)
    except (RuleError, StagingError) as error:
        print(f"furrow: {error}", file=sys.stderr)
        return 1
    return 0


def dataset_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The jobs that run on a dataset folder, by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "folder"]
    }


def _init(options: argparse.Namespace) -> None:
    """Start a Parquet database from the stored tables of a dataset folder."""
    database = ParquetDatabase(build_session(), options.database)
    snapshot = Dataset(database.spark, options.dataset)
    for table in TABLE_SCHEMAS:
        if (rows := snapshot.stored(table)) is not None:
            database.append(table, rows, "snapshot")


def _translate(options: argparse.Namespace) -> None:
    """Turn a folder of workbooks into a new run of the staging area."""
    database = _open_database(options)
    setup = _read_configuration(options)
    settings = Settings(
        options.format,
        options.prefer,
        options.merge,
        options.epoch,
        options.keep_invalid,
        options.split_multiple,
        options.main_sheet,
    )
    run = translate_folder(
        options.inputs,
        setup.rules,
        database,
        options.staging,
        settings,
        setup.layout,
        setup.questions,
    )
    print(f"staged in {run.path}")
    if run.fields(LOGS, [COUNTS_LOG]):
        totals = (
            F.sum(F.col(name).cast("long")).alias(name)
            for name in ("n_new", "n_updates", "n_rejected")
        )
        run.table(LOGS, COUNTS_LOG).groupBy("table_name").agg(*totals).orderBy(
            "table_name"
        ).show(100, False)


def _load(options: argparse.Namespace) -> None:
    """Append the staging area's new records to the database."""
    load = _build_load(options)
    report = load.run()
    print(f"written: {', '.join(report.written) or 'nothing'}")
    if report.already_loaded:
        print(
            f"already loaded as {options.load_id}: {', '.join(report.already_loaded)}"
        )
    rejects = export_rejects(
        load, f"{options.staging.rstrip('/')}/rejects/{options.load_id}"
    )
    print(f"rejects are in {rejects.path}")


def _retry(options: argparse.Namespace) -> None:
    """Load the mended reject files of an earlier load."""
    folder = f"{options.staging.rstrip('/')}/rejects/{options.rejects_of}"
    retry = retry_rejects(_build_load(options), folder, options.load_id)
    print(
        f"{retry.rejects().count()} rejects are left in {StagingArea(retry.spark, folder).current().path}"
    )


def _build_load(options: argparse.Namespace) -> Load:
    database = _open_database(options)
    return Load(
        StagingArea(database.spark, options.staging).current(),
        _read_configuration(options).rules,
        database,
        logs=f"{options.staging.rstrip('/')}/load_logs",
        load_id=options.load_id,
        run_time=options.run_time,
        order=options.tables,
        ids_in_staged_order=not options.any_id_order,
        strict=options.strict,
    )


def _import(options: argparse.Namespace) -> None:
    """Translate, then load."""
    _translate(options)
    _load(options)


def _reset(options: argparse.Namespace) -> None:
    """Empty the loaded tables. The form tables stay."""
    reset_tables(_open_database(options), options.tables)


def _catalog(options: argparse.Namespace) -> None:
    """Write every form's questions as CSV, to fill the survey rules from."""
    catalog = read_database_catalog(_open_database(options))
    print(
        f"written to {export.export_csv(catalog, ['form_id', 'question'], options.output)}"
    )


def _watch(options: argparse.Namespace) -> None:
    """Append the sheets of each workbook that arrives in a folder to raw tables, once."""
    job = WorkbookInbox(
        build_session(), options.output, options.inputs, interval=options.every
    )
    job.start().awaitTermination()
    job.read().groupBy("status").count().show()


def _queries(options: argparse.Namespace) -> None:
    """List the audits, reports, models and trial runs."""
    for name, function in sorted(dataset_queries().items()):
        print(f"{name:34}{function.__doc__}")


def _query(options: argparse.Namespace) -> None:
    """Run one of them on a dataset folder."""
    result = dataset_queries()[options.name](build_session(), options.dataset)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _open_database(options: argparse.Namespace) -> Database:
    if not options.database.startswith("jdbc:"):
        return ParquetDatabase(build_session(), options.database)
    lines = (
        options.jdbc_properties.read_text().splitlines()
        if options.jdbc_properties
        else []
    )
    properties = dict(line.split("=", 1) for line in lines if "=" in line)
    return JdbcDatabase(build_session(), options.database, properties)


def _read_configuration(options: argparse.Namespace) -> Configuration:
    spark = build_session()
    if options.rules[0].endswith(".xlsx"):
        return read_rule_workbooks(spark, options.rules, options.main_sheet)
    return Configuration(RuleBook.from_table(spark.read.parquet(*options.rules)))


def _build_parser() -> argparse.ArgumentParser:
    database, rules, translate, tables, load = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    database.add_argument("--database", required=True, help="a folder, or a JDBC URL")
    database.add_argument(
        "--jdbc-properties", type=Path, help="a file of lines like user=..."
    )

    rules.add_argument(
        "--rules", required=True, nargs="+", help="a Parquet table, or .xlsx files"
    )
    rules.add_argument(
        "--main-sheet", default=MAIN_TAB, help="the exports' tab of events"
    )
    rules.add_argument("--staging", required=True, help="the staging area")

    translate.add_argument(
        "--inputs", required=True, help="the folder of exported workbooks"
    )
    translate.add_argument("--format", choices=["csv", "parquet"], default="csv")
    translate.add_argument(
        "--prefer",
        choices=["earliest", "latest"],
        default="earliest",
        help="the export that wins",
    )
    translate.add_argument(
        "--merge", action="store_true", help="keep what is already staged"
    )
    translate.add_argument(
        "--epoch",
        type=date.fromisoformat,
        default=DEFAULT_EPOCH,
        help=f"day 0 of date cells; {SPREADSHEET_EPOCH} gives the dates that a spreadsheet shows",
    )
    translate.add_argument(
        "--keep-invalid", action="store_true", help="stage invalid answers too"
    )
    translate.add_argument(
        "--split-multiple", action="store_true", help="match each choice"
    )

    tables.add_argument("--tables", nargs="+", default=LOAD_ORDER, help="parents first")
    load.add_argument(
        "--load-id", required=True, help="repeat it to resume an interrupted load"
    )
    load.add_argument("--run-time", type=datetime.fromisoformat, default=datetime.now())
    load.add_argument(
        "--any-id-order", action="store_true", help="save a sort per table"
    )
    load.add_argument(
        "--strict", action="store_true", help="stop at an ambiguous reference"
    )

    parser = argparse.ArgumentParser(prog="furrow", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, parents=parents
        )
        added.set_defaults(run=run)
        return added

    init = command(_init)
    init.add_argument("--dataset", required=True)
    init.add_argument("--database", required=True, help="a new folder")
    command(_translate, translate, rules, database)
    command(_load, rules, database, tables, load)
    retry = command(_retry, rules, database, tables, load)
    retry.add_argument(
        "--rejects-of",
        required=True,
        help="the id of the load whose rejects were mended",
    )
    command(_import, translate, rules, database, tables, load)
    command(_reset, database, tables)
    command(_catalog, database).add_argument("--output", required=True)
    watch = command(_watch)
    watch.add_argument(
        "--inputs", required=True, help="the folder that workbooks arrive in"
    )
    watch.add_argument("--output", required=True, help="the folder of the raw tables")
    watch.add_argument(
        "--every", help="such as '5 minutes'; else it ends when it has caught up"
    )
    command(_queries)
    query = command(_query)
    query.add_argument("name", choices=dataset_queries(), metavar="name")
    query.add_argument("--dataset", required=True)
    query.add_argument(
        "--output", help="a new Parquet folder; else the first rows are shown"
    )
    return parser
