"""Command-line interface with one subcommand per scheduled or manual job."""

from __future__ import annotations

import argparse
import logging
import re
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pkgutil import resolve_name

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from millrace import schemas
from millrace.jobs.backfill import backfill_messages
from millrace.jobs.claims import import_claims, release_claims
from millrace.jobs.daily import process_new_days
from millrace.jobs.dead_letters import dead_letter_permanent_failures
from millrace.jobs.ingest import ingest_lines
from millrace.jobs.monitoring import monitor_worker
from millrace.jobs.parking import park_ids
from millrace.jobs.publish import DEFAULT_SOURCE, build_envelope, publish
from millrace.jobs.recovery import recover
from millrace.jobs.replay import replay_ids
from millrace.jobs.trim import trim
from millrace.operators.dead_letters import get_oldest_entries
from millrace.plans import QUERIES
from millrace.session import get_session
from millrace.settings import (
    DEDUP_TTL_S,
    DEFAULT_RETRY,
    DEFAULT_STREAM,
    DEFAULT_WORKER,
    RetryPolicy,
    Settings,
)
from millrace.sources.line_files import read_line_files, read_shipped_lines
from millrace.sources.log import read_log
from millrace.sources.sinks import Sink, function_sink
from millrace.sources.warehouse import Warehouse
from millrace.streaming.worker import OutOfOrderError, redrive, run_worker

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def _read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return schemas.require_schema(spark.read.parquet(path), schema)


def _require_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    """Return the warehouse, raising if it is missing so a mistyped path is not mistaken for an empty queue."""
    warehouse = Warehouse(spark, args.warehouse)
    if not warehouse.root.exists():
        raise FileNotFoundError(f"there is no warehouse at {args.warehouse}")
    return warehouse


def _read_messages(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.messages:
        return _read_parquet(spark, args.messages, schemas.MESSAGES)
    return _require_warehouse(spark, args).messages.read()


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append the rows of a Parquet table to a stream as messages."""
    source_df = spark.read.parquet(args.table)
    fields = build_envelope(
        source_df, args.source, args.id_column, args.type_column, args.time_column
    )
    return (
        publish(source_df, Warehouse(spark, args.warehouse), args.stream, fields)
        .groupBy("stream_name")
        .count()
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load JSON-lines files onto a stream, and quarantine unreadable lines."""
    lines = (read_shipped_lines if args.shipped else read_line_files)(spark, args.files)
    return (
        ingest_lines(lines, Warehouse(spark, args.warehouse), args.stream)
        .groupBy("status")
        .count()
    )


def _log_import(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy a table of messages, stored in any order, to the warehouse's log."""
    message_log = Warehouse(spark, args.warehouse).messages
    batch_id = message_log.append_unseen(
        _read_parquet(spark, args.table, schemas.MESSAGES), "msg_id"
    )
    return message_log.read(batch_id).groupBy("stream_name").count()


def _worker_settings(
    args: argparse.Namespace, poll_interval_s: int | None = None
) -> Settings:
    return Settings(
        retry=RetryPolicy(args.max_attempts),
        dedup_ttl_s=args.ttl,
        files_per_batch=args.files_per_batch,
        poll_interval_s=poll_interval_s,
        accept_late=args.accept_late,
        worker=args.worker,
        flat_output=args.flat_output,
    )


def _start(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the worker on the message log, from where it last stopped."""
    warehouse = Warehouse(spark, args.warehouse)
    settings = _worker_settings(args, None if args.catch_up else args.poll)
    if args.messages:
        message_log = read_log(spark, args.messages, schemas.MESSAGES, settings)
    else:
        message_log = warehouse.messages.stream(settings)
    run_worker(message_log, warehouse, settings, args.sink)


def _redrive(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replay the whole dead-letter queue and process it, while the worker is stopped."""
    return (
        redrive(_require_warehouse(spark, args), _worker_settings(args), args.sink)
        .groupBy("outcome")
        .count()
    )


def _monitor(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store the metrics and alerts that follow from the worker's own records."""
    metrics = monitor_worker(
        _read_messages(spark, args), _require_warehouse(spark, args)
    )
    return (
        metrics.filter("le = ''")
        .groupBy("metric")
        .sum("metric_value")
        .toDF("metric", "total")
        .orderBy("metric")
    )


def _trim(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Move the finished beginning of each stream from the log to the archive."""
    warehouse = _require_warehouse(spark, args)
    attempts = (
        _read_parquet(spark, args.attempts, schemas.ATTEMPTS)
        if args.attempts
        else warehouse.attempts.read()
    )
    return trim(attempts, warehouse, RetryPolicy(args.max_attempts))


def _backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Process the whole message log in one run."""
    warehouse = Warehouse(spark, args.warehouse)
    settings = Settings(dedup_ttl_s=args.ttl)
    return (
        backfill_messages(_read_messages(spark, args), warehouse, settings)
        .groupBy("outcome")
        .count()
    )


def _daily(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Process each whole day of the message log that is not done yet."""
    warehouse = Warehouse(spark, args.warehouse)
    settings = Settings(dedup_ttl_s=args.ttl)
    daily_summaries = process_new_days(
        _read_messages(spark, args), warehouse, settings, args.before
    )
    return daily_summaries.orderBy("arrival_day", ascending=False)


def _recover(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """From a log of attempts, dead-letter what failed for good and finish what was abandoned."""
    warehouse = Warehouse(spark, args.warehouse)
    settings = Settings(dedup_ttl_s=args.ttl, retry=RetryPolicy(args.max_attempts))
    messages = _read_messages(spark, args)
    attempts = _read_parquet(spark, args.attempts, schemas.ATTEMPTS)
    dead_letter_permanent_failures(attempts, messages, warehouse, settings.retry)
    return recover(messages, attempts, warehouse, settings).groupBy("outcome").count()


def _dlq_list(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the entries that have waited longest in the dead-letter queue."""
    warehouse = _require_warehouse(spark, args)
    oldest_entries = get_oldest_entries(
        warehouse.dead_letters.read(), warehouse.replays.read(), args.count
    )
    return oldest_entries.select(
        "dlq_id", "raw_event_type", "error_message", "retry_count", "dead_lettered_at"
    )


def _dlq_replay(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Republish entries of the dead-letter queue and take them out of it."""
    results = replay_ids(args.dlq_ids, _require_warehouse(spark, args), args.stream)
    return results.orderBy("request_id").select(
        "dlq_id", "status", "target_stream", "new_id"
    )


def _dlq_park(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Put messages into the dead-letter queue by hand."""
    results = park_ids(
        args.msg_ids,
        args.reason,
        _read_messages(spark, args),
        Warehouse(spark, args.warehouse),
    )
    return results.orderBy("request_id").select("msg_id", "status", "dlq_id")


def _claims_import(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Start an empty deduplication store from a table of existing claims."""
    warehouse = Warehouse(spark, args.warehouse)
    import_claims(_read_parquet(spark, args.table, schemas.CLAIMS), warehouse)
    return warehouse.claims.read().selectExpr("count(*) AS claims")


def _claims_release(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply a table of releases to the deduplication store."""
    releases = _read_parquet(spark, args.table, schemas.RELEASES)
    return release_claims(releases, _require_warehouse(spark, args)).selectExpr(
        "count(*) AS claims"
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a ready-made query over a folder of input tables."""
    result = QUERIES[args.name](spark, args.data_dir)
    if args.output is None:
        return result
    result.write.parquet(args.output)
    return None


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text!r} is not a positive whole number")
    return int(text)


def _sink(name: str) -> Sink:
    try:
        return function_sink(resolve_name(name))
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parent_parser(
    *name_or_flags: str, **kwargs: object
) -> argparse.ArgumentParser:
    """Build a single-argument parent parser for subcommands to inherit."""
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(*name_or_flags, **kwargs)
    return parser


def _build_commands() -> dict[str, tuple[Command, list[argparse.ArgumentParser]]]:
    warehouse = _build_parent_parser(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    messages = _build_parent_parser(
        "--messages", help="the message log, if it is not the warehouse's own"
    )
    ttl = _build_parent_parser(
        "--ttl", type=_positive, default=DEDUP_TTL_S, help="seconds that a claim lasts"
    )
    stream = _build_parent_parser(
        "--stream", default=DEFAULT_STREAM, help="the stream to append to"
    )
    table = _build_parent_parser("table", help="a Parquet file or folder")
    envelope_options = [
        _build_parent_parser(
            "--source", default=DEFAULT_SOURCE, help="the producer's name"
        ),
        _build_parent_parser("--id-column", default="event_id"),
        _build_parent_parser("--type-column", default="event_type"),
        _build_parent_parser("--time-column", default="ts"),
    ]
    max_attempts = _build_parent_parser(
        "--max-attempts", type=_positive, default=DEFAULT_RETRY.max_attempts
    )
    ingest_options = [
        _build_parent_parser("files", help="a file, folder or pattern"),
        _build_parent_parser(
            "--shipped",
            action="store_true",
            help="each line is wrapped in a record with its id and origin",
        ),
    ]
    worker_options = [
        max_attempts,
        _build_parent_parser(
            "--files-per-batch", type=_positive, help="default: one per core"
        ),
        _build_parent_parser(
            "--sink",
            type=_sink,
            metavar="MODULE:FUNCTION",
            help="sends a batch of events, returns their errors",
        ),
        _build_parent_parser(
            "--worker",
            default=DEFAULT_WORKER,
            help="the name in the worker's own records",
        ),
        _build_parent_parser(
            "--flat-output",
            action="store_true",
            help="also write accepted events as all-text messages",
        ),
        _build_parent_parser(
            "--accept-late",
            action="store_true",
            help="judge messages read out of order as arriving now",
        ),
    ]
    trigger_options = [
        _build_parent_parser(
            "--poll",
            type=_positive,
            default=5,
            help="seconds between looks for new files",
        ),
        _build_parent_parser(
            "--catch-up", action="store_true", help="stop once the log has been read"
        ),
    ]
    today = datetime.now(UTC).date()
    before = _build_parent_parser(
        "--before",
        type=date.fromisoformat,
        default=today,
        help="the first day to leave",
    )
    recover_options = [
        _build_parent_parser("attempts", help="the workers' log, as Parquet"),
        max_attempts,
    ]
    trim_options = [
        _build_parent_parser(
            "--attempts", help="the workers' log, if it is not the warehouse's own"
        ),
        max_attempts,
    ]
    replay_options = [
        _build_parent_parser("dlq_ids", nargs="+"),
        _build_parent_parser("--stream", help="default: where each came from"),
    ]
    park_options = [
        _build_parent_parser("msg_ids", nargs="+"),
        _build_parent_parser("--reason", required=True),
    ]
    query_options = [
        _build_parent_parser(
            "name", choices=QUERIES, metavar="name", help=", ".join(QUERIES)
        ),
        _build_parent_parser("data_dir", help="the folder of the input tables"),
        _build_parent_parser(
            "--output", help="a new folder to write the whole result to, as Parquet"
        ),
    ]
    return {
        "publish": (_publish, [warehouse, table, stream, *envelope_options]),
        "ingest": (_ingest, [warehouse, *ingest_options, stream]),
        "log-import": (_log_import, [warehouse, table]),
        "start": (
            _start,
            [warehouse, messages, ttl, *worker_options, *trigger_options],
        ),
        "monitor": (_monitor, [warehouse, messages]),
        "trim": (_trim, [warehouse, *trim_options]),
        "backfill": (_backfill, [warehouse, messages, ttl]),
        "daily": (_daily, [warehouse, messages, ttl, before]),
        "recover": (_recover, [warehouse, messages, ttl, *recover_options]),
        "dlq-list": (_dlq_list, [warehouse]),
        "dlq-replay": (_dlq_replay, [warehouse, *replay_options]),
        "dlq-redrive": (_redrive, [warehouse, ttl, *worker_options]),
        "dlq-park": (_dlq_park, [warehouse, messages, *park_options]),
        "claims-import": (_claims_import, [warehouse, table]),
        "claims-release": (_claims_release, [warehouse, table]),
        "query": (_query, query_options),
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all subcommands. Parsed arguments expose the subcommand's handler as ``run``."""
    parser = argparse.ArgumentParser(
        prog="millrace", description="Clean and monitor event streams."
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")
    count = _build_parent_parser(
        "--count", type=_positive, default=10, help="the rows to show"
    )
    for name, (handler, options) in _build_commands().items():
        subcommand = subcommands.add_parser(
            name,
            parents=[*options, count],
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subcommand.set_defaults(run=handler)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one subcommand, show its result, and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    try:
        result = args.run(spark or get_session(), args)
    except (schemas.SchemaError, FileNotFoundError, AnalysisException) as error:
        print(f"millrace: {str(error).splitlines()[0]}", file=sys.stderr)
        return 1
    except StreamingQueryException as error:
        if not (
            out_of_order_match := re.search(
                rf"{OutOfOrderError.__name__}: (.*)", str(error)
            )
        ):
            raise
        print(f"millrace: {out_of_order_match[1]}", file=sys.stderr)
        return 1
    if result is not None:
        result.show(args.count, truncate=False)
    return 0
