"""Validate, store, report on and monitor the logs of a server fleet."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from fleetsight.jobs import fleet, loading, publishing, quarantine, registry, retention
from fleetsight.jobs.lookups import search_logs
from fleetsight.plans.catalog import get_all_plans
from fleetsight.session import build_session
from fleetsight.sources.inputs import has_input, read_input, read_inputs
from fleetsight.sources.seeds import seed_dimensions
from fleetsight.sources.store import LogStore
from fleetsight.sources.workspace import releasing_staged_tables
from fleetsight.streaming.inbox import Inbox
from fleetsight.streaming.monitor import MONITORED_LOGS, start_fleet_monitor
from fleetsight.streaming.queries import TRIGGER_AVAILABLE_NOW
from fleetsight.tables import EVENT_TYPES, LOGS, NEW_SERVERS, SERVERS

Options = argparse.Namespace


def init(options: Options) -> None:
    """Create a store with the servers and event types from --input, or with seed data."""
    store = LogStore(build_session(), options.store)
    if options.input:
        dimensions = read_inputs(
            store.spark, options.input, [SERVERS, EVENT_TYPES]
        ).values()
    else:
        dimensions = seed_dimensions(store.spark)
    registry.create_store(store, *dimensions)


def load(options: Options) -> None:
    """Validate and load the log tables found in the input directory as one batch."""
    store = _open_store(options)
    log_tables = [
        table for table in LOGS if has_input(store.spark, options.input, table)
    ]
    if not log_tables:
        raise SystemExit(f"{options.input} holds no logs")
    deliveries = read_inputs(store.spark, options.input, log_tables)
    loading.load_batches(store, {options.batch: deliveries}, options.on_error)


def onboard(options: Options) -> None:
    """Register servers from the new_servers table in the input directory."""
    store = _open_store(options)
    new_servers_df = read_input(store.spark, options.input, NEW_SERVERS)
    registry.onboard_servers(store, new_servers_df, options.batch)


def readmit(options: Options) -> None:
    """Reprocess quarantined rows whose servers have since been registered."""
    quarantine.reprocess_unknown_server_rows(_open_store(options), options.batch)


def maintain(options: Options) -> None:
    """Recompute the hourly rollup, alert on new brute-force bursts and compact small files."""
    store = _open_store(options)
    fleet.run_maintenance(store)
    retention.compact_store(store)


def monitor(options: Options) -> None:
    """Stream logs from an inbox, updating last-seen times, the hourly rollup and alerts."""
    store = _open_store(options)
    streams = map(Inbox(store.spark, options.inbox).stream, MONITORED_LOGS)
    start_fleet_monitor(store, *streams, every=options.every).await_termination()


def expire(options: Options) -> None:
    """Delete expired rows from the four child log tables and compact small files."""
    dropped_df = retention.maintain_store(
        _open_store(options), options.as_of, options.keep_days
    )
    _output_result(dropped_df.orderBy("table_name", "server_id"), options)


def unused(options: Options) -> None:
    """List the store's unreferenced files and directories for manual deletion."""
    for path in retention.find_unreferenced_paths(_open_store(options)):
        print(path)


def lookup(options: Options) -> None:
    """Show one server's log rows, optionally filtered by client IP or time range."""
    store = _open_store(options)
    matches_df = search_logs(
        store, options.server_id, options.address, options.since, options.until
    )
    _output_result(matches_df.orderBy("event_time", "table_name", "row_id"), options)


def status(options: Options) -> None:
    """Show each server's last-seen time, traffic and alerts."""
    _output_result(
        fleet.get_fleet_status(_open_store(options)).orderBy("server_id"), options
    )


def refusals(options: Options) -> None:
    """Summarize quarantined rows by rejection reason."""
    summary_df = quarantine.summarize_quarantine(_open_store(options))
    _output_result(summary_df.orderBy("row_count", ascending=False), options)


def report(options: Options) -> None:
    """Run one standard report or quick check on the store."""
    store = _open_store(options)
    reports = publishing.build_standard_reports(
        store, *_resolve_cost_period(options), options.server
    )
    reports |= publishing.build_quick_checks(
        store, options.server, options.method, options.cpu_above
    )
    if options.name not in reports:
        raise SystemExit(f"Choose one of: {', '.join(reports)}")
    _output_result(reports[options.name], options)


def publish(options: Options) -> None:
    """Write all standard reports to a new directory."""
    store = _open_store(options)
    publishing.publish_report_pack(
        store, options.folder, *_resolve_cost_period(options)
    ).show()


def sql(options: Options) -> None:
    """Run a Spark SQL query on the store's nine tables."""
    store = _open_store(options)
    store.register_views()
    _output_result(store.spark.sql(options.query), options)


def plans(options: Options) -> None:
    """List the plans that `run` accepts."""
    for name, plan in get_all_plans().items():
        print(f"{name:30}{_get_docstring_summary(plan)}")


def run(options: Options) -> None:
    """Run a plan directly on a directory of input tables."""
    if options.name not in get_all_plans():
        raise SystemExit(f"There is no plan named {options.name}; `plans` lists them")
    _output_result(
        get_all_plans()[options.name](build_session(), options.input), options
    )


_ARGUMENTS = {
    "store": {"help": "root folder of the store"},
    "input": {"help": "folder with a <table>.parquet for each delivered table"},
    "inbox": {"help": "folder with a subfolder of Parquet files for each log"},
    "name": {"help": "name of the report or plan"},
    "folder": {"help": "where to write; must not hold an earlier edition"},
    "query": {"help": "text of the query"},
    "server_id": {"type": int, "help": "the server to look at"},
    "--address": {"help": "only rows from this client address"},
    "--since": {"type": datetime.fromisoformat, "help": "only rows dated from then on"},
    "--until": {"type": datetime.fromisoformat, "help": "only rows dated before then"},
    "--method": {"default": "GET", "help": "HTTP method for requests_by_method"},
    "--cpu-above": {
        "type": int,
        "default": 90,
        "help": "percentage for high_cpu_readings",
    },
    "--input": {"help": "folder with servers.parquet and event_types.parquet"},
    "--batch": {
        "required": True,
        "help": "name of this delivery; a finished one is skipped",
    },
    "--on-error": {
        "choices": ["quarantine", "refuse-delivery", "fail"],
        "default": "quarantine",
        "help": "set aside a bad row, or its whole delivery, or refuse the whole batch",
    },
    "--every": {
        "default": TRIGGER_AVAILABLE_NOW,
        "help": "interval such as '1 minute'; by default, stop when the inbox is drained",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "date to count from",
    },
    "--keep-days": {"type": int, "required": True, "help": "days of logs to keep"},
    "--start": {
        "type": datetime.fromisoformat,
        "help": "costs from; the month before --end",
    },
    "--end": {
        "type": datetime.fromisoformat,
        "help": "costs until; the start of this month",
    },
    "--server": {
        "type": int,
        "action": "append",
        "help": "read only this server; may repeat",
    },
    "--output": {"help": "write the whole result to this new Parquet folder"},
    "--rows": {
        "type": int,
        "default": 40,
        "help": "rows to show when there is no --output",
    },
}
_PERIOD = ("--start", "--end")
_RESULT = ("--output", "--rows")
_COMMANDS = {
    init: ("store", "--input"),
    load: ("store", "input", "--batch", "--on-error"),
    onboard: ("store", "input", "--batch"),
    readmit: ("store", "--batch"),
    maintain: ("store",),
    monitor: ("store", "inbox", "--every"),
    expire: ("store", "--as-of", "--keep-days", *_RESULT),
    unused: ("store",),
    lookup: ("store", "server_id", "--address", "--since", "--until", *_RESULT),
    status: ("store", *_RESULT),
    refusals: ("store", *_RESULT),
    report: (
        "store",
        "name",
        "--server",
        "--method",
        "--cpu-above",
        *_PERIOD,
        *_RESULT,
    ),
    publish: ("store", "folder", *_PERIOD),
    sql: ("store", "query", *_RESULT),
    plans: (),
    run: ("name", "input", *_RESULT),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (the process arguments by default) and run the selected command."""
    parser = argparse.ArgumentParser(prog="fleetsight", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arg_names in _COMMANDS.items():
        summary = _get_docstring_summary(command)
        subparser = subparsers.add_parser(
            command.__name__, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for name in arg_names:
            subparser.add_argument(name, **_ARGUMENTS[name])
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("fleetsight").setLevel(logging.INFO)
    with releasing_staged_tables():
        options.command(options)


def _open_store(options: Options) -> LogStore:
    store = LogStore(build_session(), options.store)
    if not store.exists():
        raise SystemExit(f"There is no store at {options.store}; `init` creates one")
    return store


def _resolve_cost_period(options: Options) -> tuple[datetime, datetime]:
    """Return the requested cost period, defaulting to the last full calendar month."""

    def truncate_to_month(timestamp: datetime) -> datetime:
        return datetime(timestamp.year, timestamp.month, 1)

    end = options.end or truncate_to_month(datetime.now())
    return options.start or truncate_to_month(end - timedelta(days=1)), end


def _output_result(result_df: DataFrame, options: Options) -> None:
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=False)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
