"""Command-line interface. Scheduling and failure alerting are left to the calling scheduler."""

from __future__ import annotations

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from chainring.entities import ENTITIES, ORDERS
from chainring.functions.money import DiscountMode
from chainring.plans.adhoc import run_sql
from chainring.plans.bronze import get_raw_feed_table
from chainring.plans.compaction import compact
from chainring.plans.corrections import Corrections
from chainring.plans.erasure import erase_inactive
from chainring.plans.gold import REPORTS, run_report
from chainring.plans.loads import MAX_BAD_ROW_RATIO, load_files
from chainring.plans.migration import (
    MigrationError,
    migrate,
    compute_warehouse_column_totals,
)
from chainring.plans.refresh import RefreshError, compute_control_totals, refresh
from chainring.plans.update import update
from chainring.registry import JOBS
from chainring.session import build_session
from chainring.sources.inbox import Inbox
from chainring.sources.raw import Source
from chainring.sources.warehouse import Warehouse
from chainring.streaming.inboxes import STREAMS


def _list_jobs(_: Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")


def _refresh(args: Namespace) -> None:
    spark = build_session()
    source = Source(spark, args.source, dict(args.csv_option))
    warehouse = Warehouse(spark, args.warehouse, args.format)
    corrections = Corrections(
        args.keep_required_date, args.discount_mode, args.null_discount_as_zero
    )
    refresh(source, warehouse, corrections, args.resume, args.quarantine)
    compute_control_totals(warehouse).show(truncate=False)


def _update(args: Namespace) -> None:
    spark = build_session()
    source = Source(spark, args.source)
    warehouse = Warehouse.at(spark, args.warehouse)
    inbox = Inbox(spark, args.inbox) if args.inbox else None
    run_no = update(source, warehouse, inbox, args.until, args.max_bad_share)
    print(f"merged the change log up to run {run_no}")


def _report(args: Namespace) -> None:
    _output_result(
        run_report(Warehouse.at(build_session(), args.warehouse), args.report), args
    )


def _load(args: Namespace) -> None:
    warehouse = Warehouse.at(build_session(), args.warehouse)
    _output_result(
        load_files(Inbox(warehouse.spark, args.inbox), warehouse, args.max_bad_share),
        args,
    )


def _compact(args: Namespace) -> None:
    days = compact(
        get_raw_feed_table(Warehouse.at(build_session(), args.warehouse)), args.before
    )
    print(f"rewrote {len(days)} days of the change log")


def _erase(args: Namespace) -> None:
    warehouse = Warehouse.at(build_session(), args.warehouse)
    orders_df = (
        Source(warehouse.spark, args.source).raw(ORDERS) if args.source else None
    )
    erase_inactive(warehouse, args.inactive_since, orders_df)


def _migrate(args: Namespace) -> None:
    spark = build_session()
    target = Warehouse(spark, args.target, args.format)
    migrate(Warehouse.at(spark, args.warehouse), target)
    _output_result(compute_warehouse_column_totals(target), args)


def _run(args: Namespace) -> None:
    job = JOBS[args.job]
    flag_params = {
        "--warehouse": ("output_dir", args.warehouse),
        "--as-of": ("as_of", args.as_of),
    }
    options = {}
    for flag, (parameter, value) in flag_params.items():
        if value is None:
            continue
        if parameter not in inspect.signature(job).parameters:
            sys.exit(f"{args.job} does not take {flag}")
        options[parameter] = value
    _output_result(job(build_session(), args.source, **options), args)


def _sql(args: Namespace) -> None:
    warehouse = Warehouse.at(build_session(), args.warehouse)
    entities = [entity for entity in ENTITIES if warehouse.silver(entity).exists()]
    reports = [warehouse.gold(report.name) for report in REPORTS]
    tables = {
        entity.name: df for entity, df in zip(entities, warehouse.clean(*entities))
    }
    tables |= {report.name: report.read() for report in reports if report.exists()}
    _output_result(run_sql(warehouse.spark, tables, args.statement), args)


def _stream(args: Namespace) -> None:
    job, stream = STREAMS[args.job](
        Warehouse.at(build_session(), args.warehouse), args.inbox
    )
    job.start(stream, args.every).awaitTermination()
    _output_result(job.read(), args)


def _output_result(result_df: DataFrame, args: Namespace) -> None:
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.rows, truncate=40)


def _build_parser() -> ArgumentParser:
    output_args = ArgumentParser(add_help=False)
    output_args.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )
    output_args.add_argument(
        "--rows", type=int, default=20, help="rows to print if it is not saved"
    )

    parser = ArgumentParser(
        prog="chainring", description="A retail sales warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action, summary: str, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("list", _list_jobs, "list the batch jobs")

    refresh_cmd = add_command(
        "refresh", _refresh, "rebuild all clean tables and reports"
    )
    refresh_cmd.add_argument("source", help="folder of raw input")
    refresh_cmd.add_argument("warehouse", help="folder of the stored tables")
    refresh_cmd.add_argument(
        "--format", default="parquet", help="parquet, orc or, if installed, delta"
    )
    refresh_cmd.add_argument(
        "--resume", action="store_true", help="finish the latest refresh"
    )
    refresh_cmd.add_argument(
        "--quarantine", action="store_true", help="store the rejected rows too"
    )
    refresh_cmd.add_argument(
        "--keep-required-date", action="store_true", help="keep the promised day"
    )
    refresh_cmd.add_argument(
        "--discount-mode",
        type=DiscountMode,
        choices=list(DiscountMode),
        help="read discounts this way in all reports",
    )
    refresh_cmd.add_argument(
        "--null-discount-as-zero",
        action="store_true",
        help="count such lines at full price",
    )
    refresh_cmd.add_argument(
        "--csv-option",
        nargs=2,
        metavar=("NAME", "VALUE"),
        action="append",
        default=[],
        help="an option for Spark's CSV reader; may be repeated",
    )

    update_cmd = add_command(
        "update", _update, "carry order changes and line files into the reports"
    )
    update_cmd.add_argument("source", help="folder with order_feed.parquet")
    update_cmd.add_argument("warehouse", help="folder of a refreshed warehouse")
    update_cmd.add_argument(
        "--inbox", help="folder with new CSV files in its subfolder order_items"
    )
    update_cmd.add_argument(
        "--until", metavar="TIME", help="leave out the records that landed later"
    )
    threshold_kwargs = {
        "type": float,
        "help": "hold back the files with a greater share of bad rows",
    }
    update_cmd.add_argument("--max-bad-share", default=1.0, **threshold_kwargs)

    warehouse_args = ArgumentParser(add_help=False)
    warehouse_args.add_argument("warehouse", help="folder of the stored tables")
    date_kwargs = {"type": date.fromisoformat, "required": True, "metavar": "DAY"}

    report_cmd = add_command(
        "report",
        _report,
        "publish one report from the stored tables",
        warehouse_args,
        output_args,
    )
    report_cmd.add_argument("report", choices=[report.name for report in REPORTS])

    load_cmd = add_command(
        "load",
        _load,
        "load sound CSV files and hold back the rest",
        warehouse_args,
        output_args,
    )
    load_cmd.add_argument(
        "inbox", help="folder with the subfolders orders, order_items, customers"
    )
    load_cmd.add_argument(
        "--max-bad-share", default=MAX_BAD_ROW_RATIO, **threshold_kwargs
    )

    compact_cmd = add_command(
        "compact",
        _compact,
        "drop superseded records from the change log",
        warehouse_args,
    )
    compact_cmd.add_argument(
        "--before", help="the first day to leave as it is", **date_kwargs
    )

    erase_cmd = add_command(
        "erase",
        _erase,
        "erase the personal details of inactive customers",
        warehouse_args,
    )
    erase_cmd.add_argument(
        "--inactive-since", help="an order from this day on protects", **date_kwargs
    )
    erase_cmd.add_argument(
        "--source", help="folder of raw input, if the orders come as CSV"
    )

    migrate_cmd = add_command(
        "migrate",
        _migrate,
        "copy the warehouse into another format",
        warehouse_args,
        output_args,
    )
    migrate_cmd.add_argument("target", help="folder of the new warehouse")
    migrate_cmd.add_argument(
        "--format", required=True, help="parquet, orc or, if installed, delta"
    )

    run_cmd = add_command("run", _run, "run one batch job", output_args)
    run_cmd.add_argument(
        "job", choices=JOBS, metavar="job", help="a name that 'list' shows"
    )
    run_cmd.add_argument("source", help="folder of raw input, or a refreshed warehouse")
    run_cmd.add_argument(
        "--warehouse", help="where a job that stores tables keeps them"
    )
    run_cmd.add_argument(
        "--as-of", type=date.fromisoformat, help="the day of a stock count or model"
    )

    sql_cmd = add_command(
        "sql", _sql, "query the stored clean tables and reports", output_args
    )
    sql_cmd.add_argument("warehouse", help="folder of the stored tables")
    sql_cmd.add_argument("statement")

    stream_cmd = add_command("stream", _stream, "run one streaming job", output_args)
    stream_cmd.add_argument("job", choices=STREAMS)
    stream_cmd.add_argument(
        "inbox", help="folder with the subfolders order_feed, orders, order_items"
    )
    stream_cmd.add_argument("warehouse", help="folder of the stored tables")
    stream_cmd.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    try:
        args.action(args)
    except RefreshError as error:
        print(
            f"{error}\nRepair the cause, then run again with --resume.", file=sys.stderr
        )
        return 1
    except (AnalysisException, FileNotFoundError, MigrationError) as error:
        print(str(error).strip().splitlines()[0], file=sys.stderr)
        return 1
    return 0
