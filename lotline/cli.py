"""Command-line interface. Run ``python -m lotline --help`` to list the commands."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lotline.erp.extract import extract_batch_master, land_batch_master
from lotline.functions.dates import Calendar
from lotline.governance.apply import apply_governance, list_active_policies
from lotline.plans.daily import DailyJobFailed, run_daily_job, build_task_report
from lotline.plans.named_jobs import REPORTS
from lotline.plans.refresh import LAYERS, Layout, refresh, stored_row_counts
from lotline.plans.side_feeds import SideFeedsFailed, run_side_feeds
from lotline.plans.withdrawal import withdraw_day
from lotline.quality.gate import QualityGateFailed, enforce_quality
from lotline.registry.landing import land_documents, read_downloads
from lotline.serving.export import export_for_viewers, export_gold
from lotline.serving.measures import MEASURES, evaluate_measure
from lotline.serving.slicers import Slicers
from lotline.serving.views import publish_views
from lotline.session import build_session
from lotline.sources.database import Connection
from lotline.streaming import monitors
from lotline.warehouse import Warehouse

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if a quality check or a side feed failed."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("lotline").setLevel(logging.INFO)
    # Use the cluster's Hive metastore so that tables, views and group memberships persist across runs.
    spark = SparkSession.getActiveSession() or build_session(
        {"spark.sql.catalogImplementation": "hive"}
    )
    try:
        options.run(spark, options)
    except (DailyJobFailed, QualityGateFailed, SideFeedsFailed):
        return 1
    return 0


def _daily(spark: SparkSession, options: Options) -> None:
    """Refresh, check, govern and export."""
    try:
        tasks = run_daily_job(
            spark,
            options.schema,
            options.landing_root,
            options.export_root,
            options.export_schema,
            warehouse_root=options.warehouse_root,
            layout=options.layout,
            extend_facts=options.extend_facts,
            admins=options.admins,
            calendar=Calendar(*options.calendar),
        )
    except DailyJobFailed as exc:
        build_task_report(spark, exc.tasks).show(truncate=False)
        raise
    build_task_report(spark, tasks).show(truncate=False)


def _refresh(spark: SparkSession, options: Options) -> None:
    """Load new files into bronze and silver, and recompute gold."""
    warehouse = _open_warehouse(spark, options)
    refresh(
        warehouse,
        options.landing_root,
        options.layout,
        options.extend_facts,
        Calendar(*options.calendar),
    )
    stored_row_counts(warehouse).orderBy("table_name").show(len(LAYERS), truncate=False)


def _check(spark: SparkSession, options: Options) -> None:
    """Run and log the quality checks."""
    enforce_quality(_open_warehouse(spark, options))


def _govern(spark: SparkSession, options: Options) -> None:
    """Apply the mask, the row filter and the tags."""
    warehouse = _open_warehouse(spark, options)
    apply_governance(warehouse, options.admins)
    list_active_policies(warehouse).show(truncate=False)


def _export(spark: SparkSession, options: Options) -> None:
    """Copy gold to named folders."""
    export = export_for_viewers if options.for_viewers else export_gold
    export(
        spark,
        _open_warehouse(spark, options),
        options.export_root,
        options.export_schema or f"{options.schema}_gold",
    )


def _monitor(spark: SparkSession, options: Options) -> None:
    """Bring the live figures and alerts up to date with silver."""
    monitors.update_all_monitors(_open_warehouse(spark, options))


def _report(spark: SparkSession, options: Options) -> None:
    """Run a report, an investigation or a model over the stored tables."""
    job = REPORTS[options.name]
    job_params = inspect.signature(job).parameters
    job_kwargs = (
        {"calendar": Calendar(*options.calendar)} if "calendar" in job_params else {}
    )
    if "as_of" in job_params:
        job_kwargs["as_of"] = (
            options.as_of.date()
            if job_params["as_of"].annotation is date
            else options.as_of
        )
    _write_or_show(job(spark, _open_warehouse(spark, options), **job_kwargs), options)


def _measure(spark: SparkSession, options: Options) -> None:
    """Evaluate a measure by any attributes and under any slicers."""
    slicers = Slicers(
        options.product,
        options.center,
        options.site,
        options.first_day,
        options.last_day,
        options.severities,
    )
    calendar = Calendar(*options.calendar)
    _write_or_show(
        evaluate_measure(
            spark,
            _open_warehouse(spark, options),
            options.name,
            options.by,
            slicers,
            calendar,
        ),
        options,
    )


def _views(spark: SparkSession, options: Options) -> None:
    """Store the 14 serving views in a schema."""
    publish_views(
        _open_warehouse(spark, options),
        options.landing_root,
        Warehouse.open(spark, options.export_schema),
    )


def _sql(spark: SparkSession, options: Options) -> None:
    """Answer a SQL statement, such as one over the serving views."""
    _write_or_show(spark.sql(options.statement), options)


def _withdraw(spark: SparkSession, options: Options) -> None:
    """Take one day's lines out of bronze, and repair silver and gold."""
    withdraw_day(spark, options.schema, options.day, options.warehouse_root)


def _side_feeds(spark: SparkSession, options: Options) -> None:
    """Update the batch master, reconciliation, studies and site matches from the landed files."""
    run_side_feeds(
        spark,
        options.schema,
        options.landing_root,
        warehouse_root=options.warehouse_root,
    )


def _copy_erp(spark: SparkSession, options: Options) -> None:
    """Copy the batch master from the ERP database to the landing area as CSV."""
    jdbc_options = json.loads(options.connection.read_text(encoding="utf-8"))
    connection = Connection(jdbc_options.pop("url"), jdbc_options)
    batch_master = extract_batch_master(
        spark, connection, options.table, readers=options.readers
    )
    land_batch_master(batch_master, options.landing_root)


def _land_registry(spark: SparkSession, options: Options) -> None:
    """Land saved registry responses as JSON lines, in one folder per day."""
    land_documents(read_downloads(spark, options.downloads), options.landing_root)


def _open_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return Warehouse.open(spark, options.schema, options.warehouse_root)


def _write_or_show(df: DataFrame, options: Options) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=False)


def _parse_utc_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def _build_parser() -> argparse.ArgumentParser:
    table_args, landing_args, load_args, admin_args, export_args, output_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    table_args.add_argument(
        "--schema", required=True, help="schema, or catalog.schema, of the tables"
    )
    table_args.add_argument(
        "--warehouse-root", help="folder of the tables (default: the schema's location)"
    )
    landing_args.add_argument(
        "--landing-root", required=True, help="folder with one folder of files per feed"
    )
    load_args.add_argument(
        "--layout",
        type=Layout,
        choices=list(Layout),
        default=Layout.PLAIN,
        help=Layout.__doc__,
    )
    load_args.add_argument(
        "--extend-facts",
        action="store_true",
        help="write only the new rows of the gold facts",
    )
    admin_args.add_argument(
        "--admins",
        nargs="*",
        metavar="USER",
        help="who sees everything (default: as before)",
    )
    export_args.add_argument(
        "--export-root",
        default="",
        help="folder for the copies of gold (default: no export)",
    )
    export_args.add_argument(
        "--export-schema", help="schema of the copies (default: SCHEMA_gold)"
    )
    output_args.add_argument(
        "--output",
        help="new folder for the whole result as Parquet (default: show its first rows)",
    )
    calendar_args = argparse.ArgumentParser(add_help=False)
    calendar_args.add_argument(
        "--calendar",
        type=date.fromisoformat,
        nargs=2,
        default=Calendar(),
        metavar=("FIRST", "LAST"),
        help="first and last day of the reporting calendar (default: {} {})".format(
            *Calendar()
        ),
    )

    parser = argparse.ArgumentParser(prog="lotline")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command(
        "daily",
        _daily,
        table_args,
        landing_args,
        load_args,
        admin_args,
        export_args,
        calendar_args,
    )
    add_command("refresh", _refresh, table_args, landing_args, load_args, calendar_args)
    add_command("check", _check, table_args)
    add_command("govern", _govern, table_args, admin_args)
    add_command("monitor", _monitor, table_args)
    add_command("side-feeds", _side_feeds, table_args, landing_args)

    subparser = add_command("withdraw", _withdraw, table_args)
    subparser.add_argument(
        "day", type=date.fromisoformat, help="the UTC day on which the bad files landed"
    )

    subparser = add_command("export", _export, table_args, export_args)
    subparser.add_argument(
        "--for-viewers",
        action="store_true",
        help="mask and filter the files themselves",
    )

    subparser = add_command("report", _report, table_args, output_args, calendar_args)
    subparser.add_argument(
        "name", choices=REPORTS, metavar="NAME", help="one of: %(choices)s"
    )
    subparser.add_argument(
        "--as-of",
        type=_parse_utc_timestamp,
        default=datetime.now(UTC),
        help="day or time (default: now, in UTC)",
    )

    subparser = add_command("measure", _measure, table_args, output_args, calendar_args)
    subparser.add_argument(
        "name", choices=MEASURES, metavar="NAME", help="one of: %(choices)s"
    )
    subparser.add_argument(
        "--by",
        nargs="+",
        default=(),
        metavar="COLUMN",
        help="such as carrier or dim_site.region",
    )
    for dimension in ("product", "center", "site"):
        subparser.add_argument(
            f"--{dimension}",
            metavar="CONDITION",
            help=f"SQL condition on the {dimension} dimension",
        )
    for date_flag in ("--first-day", "--last-day"):
        subparser.add_argument(date_flag, type=date.fromisoformat, metavar="YYYY-MM-DD")
    subparser.add_argument("--severities", nargs="+", metavar="SEVERITY")

    subparser = add_command("views", _views, table_args, landing_args)
    subparser.add_argument(
        "--export-schema", required=True, help="schema of the copies of gold"
    )

    subparser = add_command("sql", _sql, output_args)
    subparser.add_argument("statement")

    subparser = add_command("copy-erp", _copy_erp, landing_args)
    subparser.add_argument(
        "--connection",
        type=Path,
        required=True,
        help="JSON file with url and other JDBC options",
    )
    subparser.add_argument(
        "--table", required=True, help="table or view of the batch master"
    )
    subparser.add_argument(
        "--readers",
        type=int,
        default=8,
        help="parallel connections (default: %(default)s)",
    )

    subparser = add_command("land-registry", _land_registry, landing_args)
    subparser.add_argument(
        "--downloads", required=True, help="folder with one response per file"
    )
    return parser
