"""The command line: one subcommand per job, and ``query`` for the ready-made queries."""

from __future__ import annotations

import inspect
import logging
import uuid
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillvine.jobs.retail_etl import SALES_TABLE, load_sales
from tillvine.jobs.retail_updates import CustomerTotals, IncrementalSales, MonthlySales
from tillvine.jobs.retail_validation import ValidatedLines
from tillvine.jobs.scoring import (
    PREDICTIONS_TABLE,
    PublishedPredictions,
    store_and_score,
)
from tillvine.jobs.sweep import SweepSettings
from tillvine.jobs.wine_data import ingest_wines
from tillvine.jobs.wine_flow import flow_records, released_models, run_model_flow
from tillvine.models.search import TRIAL_COUNT
from tillvine.plans import landing, retail, scoring, streams, tracking, training, wine
from tillvine.retail.revenue import sales_report
from tillvine.session import build_session
from tillvine.sources.datasets import read_table
from tillvine.sources.files import CSV_GLOB, list_tree, read_lines
from tillvine.streaming.sinks import Schedule
from tillvine.tracking.registry import MODEL_NAME, ModelSource
from tillvine.tracking.versions import PRODUCTION, STAGES
from tillvine.wine.lab_files import infer_column_types
from tillvine.wine.samples import read_wines

Command = Callable[[SparkSession, Namespace], DataFrame]

QUERIES = {
    name: function
    for module in (retail, landing, wine, training, scoring, tracking, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one subcommand, and show its result or write it to ``--output``."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:34}{inspect.getdoc(query)}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    settings = dict(setting.split("=", 1) for setting in args.conf)
    result = args.run(
        spark or build_session(f"tillvine {args.command}", settings=settings), args
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=40)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query over a data folder."""
    return QUERIES[args.name](spark, args.data_dir)


def _list_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """List a folder at every depth, with sizes."""
    return list_tree(spark, args.source_dir).orderBy("entry_path")


def _validate_sales(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store the retail files' good records and bad lines apart, and show the bad ones."""
    validated = ValidatedLines(spark, args.table_dir)
    validated.store(read_lines(spark, args.source_dir, CSV_GLOB))
    return validated.quarantined()


def _load_sales(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean all retail files into a catalog table, and report from it."""
    sales = load_sales(
        spark, args.source_dir, args.table_dir, args.table_name, args.format
    )
    return sales_report(sales).orderBy("report", "position")


def _load_new_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append the retail files that have not been loaded yet."""
    sales = IncrementalSales(spark, args.table_dir)
    sales.load_new_files(args.source_dir)
    return sales.summary()


def _store_months(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store the sales of a data folder divided by month, as the base for backfills."""
    sales = MonthlySales(spark, args.table_dir)
    sales.store(read_table(spark, args.data_dir, "retail_lines"))
    return sales.summary()


def _backfill_month(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild one month of the stored sales with late retail files."""
    sales = MonthlySales(spark, args.table_dir)
    return sales.summary(rebuilt=sales.backfill(args.source_dir, args.month))


def _merge_totals(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add new retail files to the stored customer totals."""
    totals = CustomerTotals(spark, args.table_dir)
    totals.merge_new_files(args.source_dir)
    return totals.summary()


def _infer_wine_types(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the name and type of every column of every wine file."""
    columns = infer_column_types(read_lines(spark, args.source_dir, CSV_GLOB))
    return columns.orderBy("file_path", "position")


def _ingest_wines(spark: SparkSession, args: Namespace) -> DataFrame:
    """Combine and label the red and white wine files."""
    return ingest_wines(spark, args.red_dir, args.white_dir)


def _model_flow(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run or resume the flow from graded wines to predictions."""
    return run_model_flow(
        read_wines(spark, args.data_dir),
        read_table(spark, args.data_dir, "wine_batches"),
        args.work_dir,
        args.model_name,
        SweepSettings(trial_count=args.trials, adaptive=args.adaptive),
    )


def _move_version(spark: SparkSession, args: Namespace) -> DataFrame:
    """Move a version that a model-flow registered to another stage, as in a rollback."""
    _, registry = flow_records(spark, args.work_dir)
    change = registry.move(
        args.model_name, args.version, uuid.uuid4().hex, args.stage, args.archive_others
    )
    return registry.versions(change).orderBy("model_name", "model_version")


def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store the new wines as a table and score them with a registered model."""
    new_wines = read_table(spark, args.data_dir, "wine_batches")
    models = _models(spark, args)
    return store_and_score(
        new_wines,
        args.table_dir,
        models,
        args.model_name,
        args.stage,
        args.table_name,
        args.format,
    )


def _publish_scores(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the new wines' scores as a plain folder and catalog table, or rescore that table."""
    model = _models(spark, args).load(args.model_name, args.stage)
    published = PublishedPredictions(
        spark, args.table_dir, args.table_name, args.format
    )
    if args.rescore:
        published.rescore(model)
    else:
        published.publish(read_table(spark, args.data_dir, "wine_batches"), model)
    return published.read()


def _models(spark: SparkSession, args: Namespace) -> ModelSource:
    if args.flow_dir:
        return released_models(spark, args.flow_dir)
    return ModelSource.from_data_folder(spark, args.data_dir)


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run or resume a stream with its own table and checkpoint folders."""
    schedule = Schedule(args.checkpoint_dir, args.interval)
    return QUERIES[args.name](spark, args.data_dir, args.table_dir, schedule)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillvine")
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")
    commands.add_parser("list", help="Name the ready-made queries.")

    def add(
        name: str, run: Command, *folders: str, names: Sequence[str] = ()
    ) -> ArgumentParser:
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        if names:
            command.add_argument(
                "name", choices=names, metavar="name", help="see 'list'"
            )
        for folder in folders:
            command.add_argument(folder)
        command.add_argument("--output", help="a new folder for the result, as Parquet")
        command.add_argument(
            "--rows", type=int, default=50, help="rows to show without --output"
        )
        command.add_argument(
            "--conf", action="append", default=[], metavar="SETTING=VALUE"
        )
        return command

    add("query", _query, "data_dir", names=list(QUERIES))
    add("list-files", _list_files, "source_dir")
    add("validate-sales", _validate_sales, "source_dir", "table_dir")

    command = add("load-sales", _load_sales, "source_dir", "table_dir")
    command.add_argument("--table-name", default=SALES_TABLE)
    command.add_argument("--format", default="parquet")

    add("load-new-files", _load_new_files, "source_dir", "table_dir")
    add("merge-totals", _merge_totals, "source_dir", "table_dir")
    add("store-months", _store_months, "data_dir", "table_dir")

    command = add("backfill-month", _backfill_month, "source_dir", "table_dir")
    command.add_argument(
        "--month", type=date.fromisoformat, help="any day of it; else the latest"
    )

    add("infer-wine-types", _infer_wine_types, "source_dir")
    add("ingest-wines", _ingest_wines, "red_dir", "white_dir")

    command = add("model-flow", _model_flow, "data_dir", "work_dir")
    command.add_argument("--model-name", default=MODEL_NAME)
    command.add_argument("--trials", type=int, default=TRIAL_COUNT)
    command.add_argument("--adaptive", action="store_true")

    command = add("move-version", _move_version, "work_dir")
    command.add_argument("version", type=int)
    command.add_argument("stage", type=str.lower, choices=STAGES)
    command.add_argument("--model-name", default=MODEL_NAME)
    command.add_argument(
        "--archive-others", action="store_true", help="clear the stage for it"
    )

    def add_scoring(name: str, run: Command, table_name: str | None) -> ArgumentParser:
        command = add(name, run, "data_dir", "table_dir")
        command.add_argument("--model-name", default=MODEL_NAME)
        command.add_argument("--stage", default=PRODUCTION)
        command.add_argument(
            "--flow-dir", help="take the model from a model-flow's work folder"
        )
        command.add_argument("--table-name", default=table_name)
        command.add_argument("--format", default="parquet")
        return command

    add_scoring("score", _score, None)
    command = add_scoring("publish-scores", _publish_scores, PREDICTIONS_TABLE)
    command.add_argument(
        "--rescore", action="store_true", help="score the published wines anew"
    )

    names = [
        name for name, query in QUERIES.items() if query.__module__ == streams.__name__
    ]
    command = add(
        "stream", _stream, "data_dir", "table_dir", "checkpoint_dir", names=names
    )
    command.add_argument(
        "--interval", help="such as '1 minute'; else it ends when up to date"
    )
    return parser
