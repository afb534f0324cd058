"""Command-line interface with one subcommand per job, for scheduled or manual runs. Exits non-zero on any failure."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from adfunnel.catalog import QUERIES
from adfunnel.operators.funnel import DEFAULT_SOURCE
from adfunnel.plans.ingest.publishing import (
    ChangePublisher,
    import_and_publish,
    publish_raw_events,
)
from adfunnel.plans.ingest.raw_events import import_exports
from adfunnel.plans.ingest.retention import archive_expired_events
from adfunnel.plans.performance.billing import close_billing
from adfunnel.plans.reports.funnel_report import load_and_refresh, rebuild_report
from adfunnel.schemas import REPORT
from adfunnel.session import build_session
from adfunnel.sources.append_table import AppendTable
from adfunnel.sources.database import Database
from adfunnel.sources.exports import (
    read_export_files,
    stream_export_files,
    parse_latest_rows,
)
from adfunnel.sources.job_file import read_job_file
from adfunnel.sources.raw_store import CassandraStore, set_up_raw_store
from adfunnel.sources.tables import read_tables
from adfunnel.sources.topics import FolderTopic, KafkaTopic
from adfunnel.sources.warehouse import Warehouse
from adfunnel.streaming.landing import MessageRouter, start_export_ingest
from adfunnel.streaming.live_totals import start_hourly_totals
from adfunnel.streaming.report import (
    ReportRules,
    exports_to_report,
    start_warehouse_report,
)
from adfunnel.streaming.runtime import DEFAULT_TRIGGER_SECONDS, StreamSettings
from adfunnel.streaming.spend import DEFAULT_THRESHOLDS, SpendAlerts
from adfunnel.streaming.watermark import WAIT


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (the process arguments by default) and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("adfunnel").setLevel(logging.INFO)
    options.run(options)


def _import_exports(options: Namespace) -> None:
    """Upsert export files into the raw event table."""
    warehouse = _build_warehouse(options)
    import_exports(
        _read_export_lines(options), warehouse.raw_events, warehouse.rejected_lines
    )


def _watch_exports(options: Namespace) -> None:
    """Upsert export files into the raw event table as they appear in a folder."""
    warehouse = Warehouse.at(_get_session(options), options.warehouse)
    files = stream_export_files(warehouse.spark, options.exports, options.export_names)
    settings = _build_stream_settings(options, warehouse.path("checkpoints/exports"))
    start_export_ingest(
        files, warehouse.raw_events, warehouse.rejected_lines, settings, options.indexed
    ).wait()


def _import_jobs(options: Namespace) -> None:
    """Import the job file, unless the job table exists."""
    imported = _build_warehouse(options).jobs.create(
        read_job_file(_get_session(options), options.job_file)
    )
    print("job table imported" if imported else "job table exists; nothing imported")


def _publish(options: Namespace) -> None:
    """Publish every raw event to the topic."""
    publish_raw_events(_build_warehouse(options), options.run_name)


def _publish_changes(options: Namespace) -> None:
    """Publish only the exported events that are new or have changed since this command last sent them."""
    warehouse = _build_warehouse(options)
    publisher = ChangePublisher(
        warehouse.spark, warehouse.path("change_feed"), warehouse.topic
    )
    publisher.publish(parse_latest_rows(_read_export_lines(options)))


def _daily(options: Namespace) -> None:
    """Import export files, then publish the raw event table."""
    import_and_publish(
        _read_export_lines(options), _build_warehouse(options), options.run_name
    )


def _stream_report(options: Namespace) -> None:
    """Stream the topic into the funnel report."""
    warehouse = _build_warehouse(options)
    start_warehouse_report(
        warehouse,
        _build_stream_settings(options, warehouse.report_checkpoint),
        _build_report_rules(options),
    ).wait()


def _route_messages(options: Namespace) -> None:
    """Stream the topic into a table of valid events and a table of rejected messages with their reasons."""
    warehouse = _build_warehouse(options)
    router = MessageRouter(
        warehouse.topic.read_stream(),
        warehouse.path("events"),
        warehouse.path("rejects"),
    )
    router.start(
        _build_stream_settings(options, warehouse.path("checkpoints/routing"))
    ).wait()


def _stream_hourly_totals(options: Namespace) -> None:
    """Maintain hourly totals per job, including all late-arriving messages."""
    warehouse = _build_warehouse(options)
    settings = _build_stream_settings(
        options, warehouse.path("checkpoints/hourly_totals")
    )
    start_hourly_totals(
        warehouse.topic.read_stream(), warehouse.dated_table("hourly_totals"), settings
    ).wait()


def _stream_spend_alerts(options: Namespace) -> None:
    """Append an alert whenever a campaign's spend for the day reaches a threshold."""
    warehouse = _build_warehouse(options)
    alerts = SpendAlerts(warehouse.spark, warehouse.path("spend"), options.thresholds)
    alerts.start(
        warehouse.topic.read_stream(),
        _build_stream_settings(options, warehouse.path("checkpoints/spend")),
    ).wait()


def _run_all(options: Namespace) -> None:
    """Run the pipeline end to end, from export files and the job file to the funnel report."""
    jobs = read_job_file(_get_session(options), options.job_file)
    exports_to_report(
        _read_export_lines(options),
        jobs,
        _build_warehouse(options),
        options.run_name,
        _build_report_rules(options),
    )


def _backfill(options: Namespace) -> None:
    """Rebuild the batch report from the raw event table."""
    warehouse = _build_warehouse(options)
    rebuild_report(
        warehouse,
        warehouse.jobs.read(),
        options.dates and [str(day) for day in options.dates],
    )


def _refresh(options: Namespace) -> None:
    """Import export files and rebuild the batch report for the affected dates."""
    warehouse = _build_warehouse(options)
    print(
        "rebuilt:",
        *sorted(
            load_and_refresh(
                _read_export_lines(options), warehouse, warehouse.jobs.read()
            )
        ),
    )


def _archive_expired_events(options: Namespace) -> None:
    """Archive expired raw events and print the folders that can then be deleted."""
    warehouse = Warehouse.at(_get_session(options), options.warehouse)
    for folder in archive_expired_events(
        warehouse.raw_events, warehouse.archive, options.before
    ):
        print(folder)


def _close_billing(options: Namespace) -> None:
    """Overwrite the click ledger and the weekly company statements."""
    warehouse = Warehouse.at(_get_session(options), options.warehouse)
    tables = read_tables(
        warehouse.spark, options.data, "tracking", "jobs", "job_changes"
    )
    close_billing(*tables, *warehouse.billing_tables())


def _run_query(options: Namespace) -> None:
    """Run a built-in query on a folder of input tables."""
    result = QUERIES[options.name](_get_session(options), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _list_queries(_: Namespace) -> None:
    """List the built-in queries."""
    width = max(map(len, QUERIES))
    for name, query in QUERIES.items():
        print(f"{name:{width}}  {inspect.getdoc(query).splitlines()[0]}")


def _get_session(options: Namespace) -> SparkSession:
    return build_session(options.master)


def _read_export_lines(options: Namespace) -> DataFrame:
    return read_export_files(
        _get_session(options), options.exports, options.export_names, options.indexed
    )


def _build_stream_settings(
    options: Namespace, default_checkpoint: str
) -> StreamSettings:
    return StreamSettings(
        options.checkpoint or default_checkpoint,
        None if options.once else options.trigger_seconds,
    )


def _build_report_rules(options: Namespace) -> ReportRules:
    watermark_delay = timedelta(seconds=options.wait_seconds)
    return ReportRules(
        watermark_delay, options.drop_replays, options.source_label, options.unique_jobs
    )


def _build_warehouse(options: Namespace) -> Warehouse:
    """Build the Parquet warehouse, applying any store overrides from the options."""
    spark, overrides = _get_session(options), {}
    warehouse = Warehouse.at(spark, options.warehouse)
    if options.cassandra:
        overrides["raw_events"] = set_up_raw_store(
            CassandraStore(spark), *options.cassandra
        )
    if options.kafka:
        overrides["topic"] = KafkaTopic(spark, *options.kafka, options.kafka_options)
    if options.topic_folder:
        overrides["topic"] = FolderTopic(spark, options.topic_folder)
    if options.jdbc_url:
        warehouse = warehouse.with_database(
            Database(spark, options.jdbc_url, options.jdbc_options)
        )
    if options.report_folder:
        overrides["report"] = AppendTable(spark, options.report_folder, REPORT)
    return replace(warehouse, **overrides)


def _read_json_file(path: str) -> dict[str, str]:
    """Read connection options from a JSON file, which keeps passwords out of process lists and logs."""
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _required_option(flag: str, help_text: str) -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument(flag, required=True, help=help_text)
    return options


def _store_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    store_group = options.add_argument_group("stores outside the warehouse")
    store_group.add_argument(
        "--cassandra",
        nargs=2,
        metavar=("KEYSPACE", "TABLE"),
        help="raw events; created if absent",
    )
    topic_group = store_group.add_mutually_exclusive_group()
    topic_group.add_argument(
        "--topic-folder", help="the topic, as a folder of Parquet files"
    )
    topic_group.add_argument(
        "--kafka", nargs=2, metavar=("SERVERS", "TOPIC"), help="the topic, in Kafka"
    )
    store_group.add_argument(
        "--kafka-options",
        type=_read_json_file,
        metavar="FILE",
        help="JSON with connector options",
    )
    store_group.add_argument(
        "--jdbc-url", help="the database that holds the tables job and result"
    )
    store_group.add_argument(
        "--jdbc-options",
        type=_read_json_file,
        metavar="FILE",
        help="JSON with the login",
    )
    store_group.add_argument(
        "--report-folder", help="the streamed report, as a folder of Parquet files"
    )
    return options


def _stream_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument(
        "--checkpoint",
        help="where the stream keeps its progress (default: in the warehouse)",
    )
    trigger_group = options.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--trigger-seconds",
        type=int,
        default=DEFAULT_TRIGGER_SECONDS,
        help="default: %(default)s",
    )
    trigger_group.add_argument(
        "--once", action="store_true", help="work off what is waiting, then stop"
    )
    return options


def _rule_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument(
        "--wait-seconds",
        type=int,
        default=WAIT.seconds,
        help="for stragglers; default: %(default)s",
    )
    options.add_argument(
        "--drop-replays",
        action="store_true",
        help="count a message that was sent again only once",
    )
    options.add_argument(
        "--source-label",
        default=DEFAULT_SOURCE,
        help="the column sources; default: %(default)s",
    )
    options.add_argument(
        "--unique-jobs", action="store_true", help="stop if the job table repeats an id"
    )
    return options


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="adfunnel",
        description="Funnel analytics for the click logs of a job board.",
    )
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    warehouse = _required_option(
        "--warehouse",
        "the folder under which tables, quarantines and checkpoints are kept",
    )
    exports = _required_option("--exports", "a tracking CSV file or a folder of them")
    exports.add_argument(
        "--export-names",
        default="*",
        metavar="GLOB",
        help="read only such files (default: all)",
    )
    exports.add_argument(
        "--indexed",
        action="store_true",
        help="the first cell orders lines across a load's files",
    )
    job_file = _required_option("--job-file", "the job CSV file or a folder of them")
    run_name = _required_option(
        "--run-name",
        "a name, such as the day's date, by which a retry of this run is recognised",
    )
    data = _required_option("--data", "the folder of input tables")
    stores = _store_options()
    stream = _stream_options()
    rules = _rule_options()

    add_command("import-exports", _import_exports, warehouse, exports, stores)
    add_command("watch-exports", _watch_exports, warehouse, exports, stream)
    add_command("import-jobs", _import_jobs, warehouse, job_file, stores)
    add_command("publish", _publish, warehouse, run_name, stores)
    add_command("publish-changes", _publish_changes, warehouse, exports, stores)
    add_command("daily", _daily, warehouse, exports, run_name, stores)
    add_command("stream-report", _stream_report, warehouse, stream, rules, stores)
    add_command("route-messages", _route_messages, warehouse, stream, stores)
    add_command("hourly-totals", _stream_hourly_totals, warehouse, stream, stores)
    alerts_parser = add_command(
        "spend-alerts", _stream_spend_alerts, warehouse, stream, stores
    )
    alerts_parser.add_argument(
        "--thresholds",
        nargs="+",
        type=int,
        default=DEFAULT_THRESHOLDS,
        help="default: %(default)s",
    )
    add_command(
        "run-all", _run_all, warehouse, exports, job_file, run_name, rules, stores
    )
    backfill_parser = add_command("backfill", _backfill, warehouse, stores)
    backfill_parser.add_argument(
        "--dates", nargs="+", type=date.fromisoformat, help="only these event dates"
    )
    add_command("refresh", _refresh, warehouse, exports, stores)
    expire_parser = add_command("expire", _archive_expired_events, warehouse)
    expire_parser.add_argument(
        "--before",
        required=True,
        type=date.fromisoformat,
        help="the first event date to keep",
    )
    add_command("close-billing", _close_billing, warehouse, data)
    query_parser = add_command("query", _run_query, data)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the command list"
    )
    query_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet (default: show the first rows)",
    )
    add_command("list", _list_queries)
    return parser
