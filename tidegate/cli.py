"""The jobs as commands, for a scheduler. Tables are named as ``database.table`` in the session's catalog."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import SparkSession

from tidegate import schemas
from tidegate.functions.instants import require_timezone
from tidegate.jobs import housekeeping, merge, publish, quarantine, stage
from tidegate.jobs.load import Loader, LoadReport
from tidegate.operators.audit import DEFAULT_LIMITS, AuditLimits, audit_windows
from tidegate.operators.defects import DEFECTS
from tidegate.plans import Plan, all_plans
from tidegate.reports.partitions import summarize_partitions
from tidegate.session import build_session
from tidegate.sources import layouts
from tidegate.sources.pieces import SegmentedTable
from tidegate.sources.raw import DEFAULT_CHUNK_ROWS, RAW_TABLE
from tidegate.sources.tables import AppendOnlyTable
from tidegate.sources.warehouse import DEFAULT_TABLES, Warehouse
from tidegate.streaming.micro_batches import StreamConfig
from tidegate.streaming.staging import for_streaming, publish_stream, raw_to_prod_stream

_DEFAULT_HELP = "default: %(default)s"


def instant(text: str) -> datetime:
    """Parse an ISO-8601 timestamp argument, which must include a time zone."""
    return require_timezone(datetime.fromisoformat(text))


def plan(name: str) -> Plan:
    """Look up a plan by name, raising ``ValueError`` if it is unknown."""
    if matched_plan := all_plans().get(name):
        return matched_plan
    raise ValueError(name)


def _get_raw_table(spark: SparkSession, args: Namespace) -> AppendOnlyTable:
    return AppendOnlyTable(spark, args.raw, layouts.RAW)


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse.named(
        spark, **{role: getattr(args, role) for role in DEFAULT_TABLES}
    )


def _get_audit_limits(args: Namespace) -> AuditLimits:
    return AuditLimits(args.min_distinct_ids, args.max_empty_messages)


def _format_load_report(report: LoadReport) -> str:
    return f"{report.rows_written} rows appended, ids {report.first_id} to {report.last_id}"


def _load(spark: SparkSession, args: Namespace) -> None:
    """Append the pending records of all load requests to the raw table."""
    requests_df = spark.read.schema(schemas.LOAD_REQUEST).parquet(args.requests)
    records_df = spark.read.schema(schemas.PENDING_RECORD).parquet(args.records)
    loader = Loader(spark, args.raw, args.chunk_rows)
    if args.defect_seed is None:
        report = loader.load(requests_df, records_df)
    else:
        report = loader.load_with_defects(requests_df, records_df, args.defect_seed)
    print(f"{args.raw}: {_format_load_report(report)}")


def _load_run(spark: SparkSession, args: Namespace) -> None:
    """Append records to the raw table as one new batch, injecting any requested defects."""
    records_df = spark.read.schema(schemas.PENDING_RECORD).parquet(args.records)
    defects = {
        defect: count
        for defect in DEFECTS
        if (count := getattr(args, defect)) is not None
    }
    batch_id, report = Loader(spark, args.raw, args.chunk_rows).load_run(
        records_df, args.defect_seed, **defects
    )
    print(f"{args.raw}: batch {batch_id}, {_format_load_report(report)}")


def _stage(spark: SparkSession, args: Namespace) -> None:
    """Stage or replay the windows in a time range."""
    run = partial(stage.run_window, atomic=True) if args.atomic else stage.run_range
    run(
        _get_raw_table(spark, args), _get_warehouse(spark, args), args.start, args.end
    ).show(args.show, truncate=False)


def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Stage the windows that have raw rows and whose latest run is missing or unsuccessful."""
    stage.catch_up(
        _get_raw_table(spark, args), _get_warehouse(spark, args), args.since
    ).show(args.show, truncate=False)


def _replay_late(spark: SparkSession, args: Namespace) -> None:
    """Replay the windows that received late-arriving raw rows after their last successful run."""
    stage.replay_late(
        _get_raw_table(spark, args), _get_warehouse(spark, args), args.since
    ).show(args.show, truncate=False)


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Show audit results for the staged windows, failures first. Nothing is written."""
    audit_df = audit_windows(
        _get_warehouse(spark, args).staging.read(), limits=_get_audit_limits(args)
    )
    audit_df.orderBy("passed", "job_run_id").show(args.show, truncate=False)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Audit the staged windows whose run succeeded, and promote those that pass to prod."""
    warehouse = _get_warehouse(spark, args)
    ready = publish.get_ready_windows(warehouse)
    if args.drop_retries:
        publish.drop_retry_duplicates(warehouse.staging, ready)
    published = publish.promote(warehouse, ready, _get_audit_limits(args))
    print(
        f"{args.prod}: {len(published)} windows published, {len(ready - published)} held back"
    )


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Stream the statistics table, auditing and publishing each window when its run succeeds."""
    warehouse = _get_warehouse(spark, args)
    config = StreamConfig(args.progress, args.interval)
    publish_stream(
        warehouse.statistics.ensure().stream(),
        warehouse,
        config,
        _get_audit_limits(args),
    ).awaitTermination()


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Stream the raw table, staging, auditing and publishing each window as its rows arrive."""
    warehouse = for_streaming(_get_warehouse(spark, args))
    config = StreamConfig(args.progress, args.interval)
    raw_to_prod_stream(
        _get_raw_table(spark, args).stream(),
        warehouse,
        config,
        _get_audit_limits(args),
        args.raw,
    ).awaitTermination()


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small segments that the stream command wrote to the quarantine and statistics tables."""
    warehouse = for_streaming(_get_warehouse(spark, args))
    committed = StreamConfig(args.progress).last_committed(spark)
    compacted = housekeeping.compact_tables(
        [warehouse.quarantine, warehouse.statistics], committed
    )
    for table, partitions in compacted.items():
        print(f"{table}: {len(partitions)} partitions compacted")


def _retire(spark: SparkSession, args: Namespace) -> None:
    """Vacuum the superseded versions of staged and published windows."""
    count = housekeeping.vacuum_versions(
        _get_warehouse(spark, args),
        datetime.now(UTC),
        timedelta(hours=args.grace_hours),
    )
    print(f"{count} versions retired")


def _partitions(spark: SparkSession, args: Namespace) -> None:
    """Show how many partitions each table has, and how many of them are overdue, held back or empty."""
    warehouse = _get_warehouse(spark, args)
    tables = {
        "raw": _get_raw_table(spark, args),
        **{role: getattr(warehouse, role) for role in DEFAULT_TABLES},
    }
    partitions = {role: table.ensure().partitions() for role, table in tables.items()}
    dfs = {role: table.read() for role, table in tables.items()}
    summarize_partitions(
        dfs, args.now, timedelta(days=args.days), partitions, _get_audit_limits(args)
    ).show(truncate=False)


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Merge quarantined rows into a monthly archive to keep them beyond the retention period."""
    df = _get_warehouse(spark, args).quarantine.read()
    archive = SegmentedTable(spark, args.archive, layouts.QUARANTINE_ARCHIVE)
    merge.archive_quarantine(
        archive, df.filter(df["quarantined_at"] >= args.since) if args.since else df
    )


def _expire(spark: SparkSession, args: Namespace) -> None:
    """Drop the quarantined windows that are past the retention period."""
    retention_df = quarantine.expire_windows(
        _get_warehouse(spark, args).quarantine, args.now, args.days
    )
    print(
        f"{args.quarantine}: {retention_df.filter('dropped').count()} windows dropped"
    )


def _redrive(spark: SparkSession, args: Namespace) -> None:
    """Move the quarantined rows that now pass validation to staging."""
    quarantine.redrive(_get_warehouse(spark, args), args.windows).filter(
        "released > 0"
    ).show(args.show, truncate=False)


def _recover(spark: SparkSession, args: Namespace) -> None:
    """Repair quarantined rows where possible, then audit all valid rows and publish them to prod."""
    quarantine.recover(
        _get_warehouse(spark, args), args.windows, _get_audit_limits(args)
    ).show(args.show, truncate=False)


def _run_plan(spark: SparkSession, args: Namespace) -> None:
    """Run a report or dry-run a job on a snapshot. No live table is touched."""
    result_df = args.plan(spark, args.snapshot)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tidegate", description="Write-audit-publish jobs for batched JSON events."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    table_opts, show_opts, load_opts, since_opts, audit_opts = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    checkpoint_opts, trigger_opts, retention_opts, window_opts = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    for role, table in {"raw": RAW_TABLE, **DEFAULT_TABLES}.items():
        table_opts.add_argument(
            f"--{role}", default=table, metavar="DB.TABLE", help=_DEFAULT_HELP
        )
    show_opts.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help=f"rows to print; {_DEFAULT_HELP}",
    )
    load_opts.add_argument(
        "--records", required=True, help="Parquet path of the pending records"
    )
    load_opts.add_argument(
        "--chunk-rows",
        type=int,
        default=DEFAULT_CHUNK_ROWS,
        help=f"most rows in a file; {_DEFAULT_HELP}",
    )
    since_opts.add_argument(
        "--since", type=instant, help="ignore windows that ended by this time"
    )
    audit_opts.add_argument(
        "--min-distinct-ids",
        type=float,
        default=DEFAULT_LIMITS.min_distinct_id_ratio,
        help=_DEFAULT_HELP,
    )
    audit_opts.add_argument(
        "--max-empty-messages",
        type=float,
        default=DEFAULT_LIMITS.max_empty_message_ratio,
        help=_DEFAULT_HELP,
    )
    checkpoint_opts.add_argument(
        "--progress", required=True, help="a shared folder for the stream's progress"
    )
    trigger_opts.add_argument(
        "--interval", help="such as '1 minute'; default: take what has arrived and end"
    )
    retention_opts.add_argument(
        "--now",
        type=instant,
        default=datetime.now(UTC),
        help="default: the current time",
    )
    retention_opts.add_argument(
        "--days",
        type=int,
        default=quarantine.DEFAULT_RETENTION_DAYS,
        help=_DEFAULT_HELP,
    )
    window_opts.add_argument(
        "--windows",
        nargs="+",
        metavar="JOB_RUN_ID",
        help="default: all that are in quarantine",
    )

    def add_command(
        name: str,
        run: Callable[[SparkSession, Namespace], None],
        *parents: ArgumentParser,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        return subparser

    load_parser = add_command("load", _load, load_opts, table_opts)
    load_parser.add_argument(
        "--requests", required=True, help="Parquet path of the load requests"
    )
    load_parser.add_argument(
        "--defect-seed",
        type=int,
        help="inject the requested defects, drawn with this seed",
    )
    load_run_parser = add_command("load-run", _load_run, load_opts, table_opts)
    load_run_parser.add_argument(
        "--defect-seed", type=int, default=0, help=_DEFAULT_HELP
    )
    for defect in DEFECTS:
        load_run_parser.add_argument(
            f"--{defect.replace('_', '-')}",
            metavar="ROWS",
            help="a number of rows, or ALL",
        )
    stage_parser = add_command("stage", _stage, show_opts, table_opts)
    stage_parser.add_argument(
        "--start",
        type=instant,
        required=True,
        help="included, such as 2026-10-31T14:20:00Z",
    )
    stage_parser.add_argument("--end", type=instant, required=True, help="excluded")
    stage_parser.add_argument(
        "--atomic",
        action="store_true",
        help="swap in a single window, so that readers see no gap",
    )
    add_command("catch-up", _catch_up, since_opts, show_opts, table_opts)
    add_command("replay-late", _replay_late, since_opts, show_opts, table_opts)
    add_command("audit", _audit, audit_opts, show_opts, table_opts)
    publish_parser = add_command("publish", _publish, audit_opts, table_opts)
    publish_parser.add_argument(
        "--drop-retries",
        action="store_true",
        help="remove retry copies before the audit",
    )
    add_command(
        "follow", _follow, checkpoint_opts, trigger_opts, audit_opts, table_opts
    )
    add_command(
        "stream", _stream, checkpoint_opts, trigger_opts, audit_opts, table_opts
    )
    add_command("compact", _compact, checkpoint_opts, table_opts)
    retire_parser = add_command("retire", _retire, table_opts)
    grace_hours = housekeeping.DEFAULT_GRACE / timedelta(hours=1)
    retire_parser.add_argument(
        "--grace-hours",
        type=float,
        default=grace_hours,
        help=f"for running readers; {_DEFAULT_HELP}",
    )
    add_command("partitions", _partitions, retention_opts, audit_opts, table_opts)
    archive_parser = add_command("archive", _archive, table_opts)
    archive_parser.add_argument(
        "--archive",
        default="quarantine.archive",
        metavar="DB.TABLE",
        help=_DEFAULT_HELP,
    )
    archive_parser.add_argument(
        "--since", type=instant, help="ignore rows quarantined before this time"
    )
    add_command("expire", _expire, retention_opts, table_opts)
    add_command("redrive", _redrive, window_opts, show_opts, table_opts)
    add_command("recover", _recover, window_opts, audit_opts, show_opts, table_opts)
    plan_parser = add_command("plan", _run_plan, show_opts)
    plan_parser.formatter_class = RawDescriptionHelpFormatter
    plan_parser.epilog = "plans:" + "".join(
        f"\n  {name}\n      {run.__doc__}" for name, run in all_plans().items()
    )
    plan_parser.add_argument("plan", type=plan, help="one of the plans listed below")
    plan_parser.add_argument(
        "snapshot", help="a folder with one <table>.parquet for each table read"
    )
    plan_parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of printing it",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Errors exit the process with a non-zero status so that the scheduler retries."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("tidegate").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)


if __name__ == "__main__":
    main()
