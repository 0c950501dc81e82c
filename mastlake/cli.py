"""Command-line interface for the jobs: `python -m mastlake --help`.

Each job returns None, a streaming query to await, or a DataFrame to show or save. Its docstring is its help text.
"""

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta
from inspect import signature

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mastlake.audits.customers import find_changed_customer_ids
from mastlake.audits.deliveries import audit_lines
from mastlake.audits.volumes import run_volume_ledger
from mastlake.dates import parse_date
from mastlake.plans import erasure, kpi, kpi_history, party
from mastlake.plans.lookups import latest_cell_versions
from mastlake.plans.usage import subscriber_phones, typed_records, valid_usage
from mastlake.registry import ANALYSES, REPORTS, register_stored_tables
from mastlake.reports import estimates
from mastlake.session import build_session
from mastlake.sources import landing, publishing
from mastlake.sources.dataset import Dataset
from mastlake.sources.files import BATCH_BYTES_SETTING, scan_feed_folders
from mastlake.sources.party_export import read_party_export
from mastlake.sources.staging import Staging
from mastlake.sources.storage import StoragePath
from mastlake.sources.tables import DEFAULT_RETENTION
from mastlake.sources.topics import STARTING_POSITIONS, KafkaTopic, Topic
from mastlake.sources.warehouse import DEFAULT_DATABASE, Warehouse
from mastlake.streaming import activation, payments, sessions, volumes
from mastlake.streaming import party as party_streams
from mastlake.streaming.relay import relay_to_kafka
from mastlake.streaming.runner import DEFAULT_TRIGGER, DRAIN

_SESSION_STREAMS = {
    sessions.DISTINCT_SESSIONS: sessions.sync_distinct_sessions,
    sessions.SUBSCRIBERS_5G: sessions.sync_5g_register,
    sessions.ACTIVITY_SPELLS: sessions.sync_activity_spells,
}
_USAGE_STREAMS = (
    volumes.KPI_VOLUMES_TABLE,
    volumes.REGION_TRAFFIC_TABLE,
    activation.ACTIVATIONS,
    *_SESSION_STREAMS,
)


def _build_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.database, options.retention)


def _load_staging(warehouse: Warehouse, options: Namespace) -> Staging:
    if options.data:
        return Dataset(warehouse.spark, options.data).staging()
    return landing.stage_landed_files(warehouse, options.area)


def _build_kafka_topic(
    spark: SparkSession, options: Namespace, feed: str
) -> KafkaTopic:
    return KafkaTopic(
        spark,
        options.kafka,
        publishing.topic_name(feed),
        dict(options.kafka_option or []),
    )


def _resolve_topic(warehouse: Warehouse, options: Namespace, feed: str) -> Topic:
    if options.kafka:
        return _build_kafka_topic(warehouse.spark, options, feed)
    return publishing.feed_topic(warehouse.spark, warehouse.topics, feed)


def audit_files(spark: SparkSession, options: Namespace) -> DataFrame:
    """Validate source files against their schemas before they are landed."""
    return audit_lines(
        scan_feed_folders(StoragePath(spark, options.source)), order="place"
    )


def land(spark: SparkSession, options: Namespace) -> None:
    """Copy each new source file into a staging area exactly once."""
    landing.land_files(options.source, _build_warehouse(spark, options), options.area)


def landed(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the files in a staging area with their size and the run that landed them."""
    return landing.landed_file_report(_build_warehouse(spark, options), options.area)


def snapshot(spark: SparkSession, options: Namespace) -> None:
    """Save a staging area as a Parquet dataset for the analyses to read."""
    staging = landing.stage_landed_files(_build_warehouse(spark, options), options.area)
    Dataset(spark, options.dataset).store_staging(staging)


def daily_kpi(spark: SparkSession, options: Namespace) -> None:
    """Write each subscriber's volumes, tariff and location for one run date."""
    warehouse = _build_warehouse(spark, options)
    if options.source:
        kpi.run_batch_pipeline(options.source, options.run_date, warehouse)
    else:
        Dataset(spark, options.data).register_staging(warehouse)
        kpi.run_daily_kpi(warehouse, options.run_date)


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill the KPI for every usage day in staging."""
    warehouse = _build_warehouse(spark, options)
    kpi_history.backfill_kpi(warehouse, _load_staging(warehouse, options))


def restate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Recompute the backfilled days affected by late-arriving records and list the changes."""
    warehouse = _build_warehouse(spark, options)
    return kpi_history.restate_kpi(
        warehouse, _load_staging(warehouse, options), options.arrived_since
    )


def compact(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compact KPI date partitions, sorting by subscriber, and show the new file layout."""
    warehouse = _build_warehouse(spark, options)
    dates = options.dates and [str(day) for day in options.dates]
    kpi_history.compact_kpi(warehouse, options.max_files, dates)
    return kpi_history.kpi_file_layout(warehouse, dates)


def ledger(spark: SparkSession, options: Namespace) -> DataFrame:
    """Reconcile all staged records with the KPI and quarantine those that it drops."""
    warehouse = _build_warehouse(spark, options)
    return run_volume_ledger(warehouse, _load_staging(warehouse, options))


def load_parties(spark: SparkSession, options: Namespace) -> None:
    """Overwrite the party table with a customer export, discarding any streamed changes."""
    party.run_party_load(
        options.export, _build_warehouse(spark, options), options.files
    )


def preview_reload(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the customers that loading an export would add, remove or change."""
    warehouse = _build_warehouse(spark, options)
    register_stored_tables(warehouse)
    return find_changed_customer_ids(
        party.read_parties(warehouse), read_party_export(spark, options.export)
    )


def publish(spark: SparkSession, options: Namespace) -> None:
    """Publish new event files, one message per line, to each feed's topic."""
    warehouse = _build_warehouse(spark, options)
    topics = publishing.publish_event_files(spark, options.events, warehouse.topics)
    if options.kafka:
        for feed, topic in topics.items():
            relay_to_kafka(
                topic,
                _build_kafka_topic(spark, options, feed),
                warehouse.checkpoint(f"relay_{feed}"),
            )


def sync_parties(spark: SparkSession, options: Namespace) -> StreamingQuery:
    """Stream updates from the subscription topic into the party table."""
    warehouse = _build_warehouse(spark, options)
    sync = (
        party_streams.sync_party_counts
        if options.counts
        else party_streams.sync_parties
    )
    topic = _resolve_topic(warehouse, options, publishing.SUBSCRIPTION_FEED)
    checkpoint = options.checkpoint or warehouse.checkpoint(party.PARTY_TABLE)
    return sync(topic, warehouse, checkpoint, options.trigger, options.starting)


def publish_parties(spark: SparkSession, options: Namespace) -> None:
    """Publish the party table as plain Parquet for other engines. The stream may keep running."""
    party.publish_parties(_build_warehouse(spark, options))


def fold_parties(spark: SparkSession, options: Namespace) -> None:
    """Compact all streamed changes into the party table's base files now. Stop the stream first."""
    party.party_table(_build_warehouse(spark, options)).fold()


def erase(spark: SparkSession, options: Namespace) -> DataFrame:
    """Erase customers and their SIMs from both tables, and log the old folders to remove. Stop the stream first."""
    warehouse = _build_warehouse(spark, options)
    phones = subscriber_phones(
        typed_records(valid_usage(_load_staging(warehouse, options)))
    )
    return erasure.erase_customers(
        spark.read.parquet(options.ids), warehouse, phones
    ).report


def party_history(spark: SparkSession, options: Namespace) -> None:
    """Rebuild each customer's version history from the published subscription messages."""
    warehouse = _build_warehouse(spark, options)
    topic = publishing.feed_topic(spark, warehouse.topics, publishing.SUBSCRIPTION_FEED)
    party.store_party_history(warehouse, topic.messages())


def sync_payments(spark: SparkSession, options: Namespace) -> StreamingQuery:
    """Stream updates from the payment topic into each customer's payment state."""
    warehouse = _build_warehouse(spark, options)
    topic = _resolve_topic(warehouse, options, publishing.PAYMENT_FEED)
    checkpoint = options.checkpoint or warehouse.checkpoint(payments.PAYMENT_STATE)
    return payments.sync_payments(
        topic, warehouse, checkpoint, options.trigger, options.starting
    )


def customers(spark: SparkSession, options: Namespace) -> StreamingQuery:
    """Load the export if the party table is empty, then publish the event files and stream them in."""
    warehouse = _build_warehouse(spark, options)
    return party_streams.run_customer_pipeline(
        options.export, options.events, warehouse, options.trigger
    )


def sync_usage(spark: SparkSession, options: Namespace) -> StreamingQuery:
    """Incrementally update one of the streaming usage tables as usage files arrive."""
    warehouse = _build_warehouse(spark, options)
    if options.data:
        staging = Dataset(spark, options.data).streaming_staging()
    else:
        staging = landing.stream_landed_files(warehouse, options.area)
    checkpoint = options.checkpoint or warehouse.checkpoint(options.table)
    sink_args = (warehouse, checkpoint, options.trigger)
    match options.table:
        case volumes.KPI_VOLUMES_TABLE:
            return volumes.sync_kpi_volumes(staging, *sink_args)
        case volumes.REGION_TRAFFIC_TABLE:
            return volumes.sync_region_traffic(
                staging.session, latest_cell_versions(staging.cells), *sink_args
            )
        case activation.ACTIVATIONS:
            topic = _resolve_topic(warehouse, options, publishing.SUBSCRIPTION_FEED)
            messages = topic.subscribe(checkpoint, options.starting)
            return activation.sync_activations(messages, staging.session, *sink_args)
        case _:
            return _SESSION_STREAMS[options.table](staging.session, *sink_args)


def summarise(spark: SparkSession, options: Namespace) -> DataFrame:
    """Store a subscriber sketch for each staged day and estimate weekly counts from all stored sketches."""
    warehouse = _build_warehouse(spark, options)
    staging = _load_staging(warehouse, options)
    records = typed_records(valid_usage(staging))
    cells = latest_cell_versions(staging.cells)
    return estimates.subscribers_by_period(
        estimates.store_daily_summaries(warehouse, records, cells)
    )


def report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a dashboard query on the stored tables, by default for the latest KPI date."""
    warehouse = _build_warehouse(spark, options)
    register_stored_tables(warehouse)
    run_date = (
        str(options.run_date) if options.run_date else kpi.latest_kpi_date(warehouse)
    )
    return REPORTS[options.name](warehouse, run_date)


def sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a Spark SQL query on the stored tables."""
    warehouse = _build_warehouse(spark, options)
    register_stored_tables(warehouse)
    spark.catalog.setCurrentDatabase(warehouse.database)
    return spark.sql(options.query)


def analyse(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run one of the built-in analyses on a Parquet dataset."""
    param_names = ("run_date", "cutoff", "seed", "home_network", "training_weeks")
    params = {
        name: getattr(options, name)
        for name in param_names
        if getattr(options, name) is not None
    }
    analysis = ANALYSES[options.analysis]
    if unknown_params := params.keys() - signature(analysis).parameters.keys():
        raise SystemExit(
            f"{options.analysis} takes no {', '.join(sorted(unknown_params))}"
        )
    return analysis(spark, options.dataset, **params)


def unused_folders(spark: SparkSession, options: Namespace) -> None:
    """Print the data folders that are no longer needed by any table. Nothing is deleted."""
    warehouse = _build_warehouse(spark, options)
    register_stored_tables(warehouse)
    for folder in warehouse.unused_folders():
        print(folder)


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


_SETTING_ARG_SPEC = {"type": _setting, "action": "append", "metavar": "NAME=VALUE"}
_DATE_ARG_SPEC = {"type": parse_date, "metavar": "YYYY-MM-DD"}

_ARG_SPECS = {
    "source": {"help": "folder of delivered files, with one subfolder per feed"},
    "export": {"help": "customer export, a file or a folder"},
    "events": {"help": "folder of event files, with one subfolder per feed"},
    "dataset": {"help": "folder of the raw tables as Parquet"},
    "ids": {"help": "Parquet table with the customer ids in its column id"},
    "table": {"choices": _USAGE_STREAMS},
    "name": {"choices": REPORTS},
    "query": {"help": "the query; table names need no database"},
    "analysis": {
        "choices": ANALYSES,
        "metavar": "analysis",
        "help": "one of: %(choices)s",
    },
    "--master": {"help": "Spark master, unless spark-submit names one"},
    "--conf": {**_SETTING_ARG_SPEC, "help": "a Spark setting"},
    "--warehouse": {"required": True, "help": "folder of the stored tables"},
    "--database": {
        "default": DEFAULT_DATABASE,
        "help": "their catalog database (default: %(default)s)",
    },
    "--retention": {
        "type": _hours,
        "default": DEFAULT_RETENTION,
        "metavar": "HOURS",
        "help": "how long superseded files stay readable (default: %(default)s)",
    },
    "--source": {"help": "land and read this folder of delivered files"},
    "--data": {"help": "read this Parquet dataset instead of landed files"},
    "--area": {
        "default": landing.DEFAULT_AREA,
        "help": "staging area (default: %(default)s)",
    },
    "--run-date": {**_DATE_ARG_SPEC, "help": "the date that the KPI is stored under"},
    "--arrived-since": {
        **_DATE_ARG_SPEC,
        "required": True,
        "help": "first arrival date of the late records",
    },
    "--max-files": {
        "type": int,
        "required": True,
        "help": "most files that a date may have",
    },
    "--dates": {**_DATE_ARG_SPEC, "nargs": "+", "help": "only these dates"},
    "--files": {"type": int, "help": "number of files to write"},
    "--kafka": {"metavar": "SERVERS", "help": "use the topics of this Kafka cluster"},
    "--kafka-option": {
        **_SETTING_ARG_SPEC,
        "help": "an option of Spark's Kafka connector",
    },
    "--batch-bytes": {
        "type": int,
        "help": "most bytes of files in one batch; the rest waits for the next",
    },
    "--checkpoint": {"help": "where progress is recorded (default: in the warehouse)"},
    "--trigger": {
        "default": DEFAULT_TRIGGER,
        "help": f"batch interval, or '{DRAIN}' to stop when done",
    },
    "--starting": {
        "choices": STARTING_POSITIONS,
        "default": "latest",
        "help": "where a new stream starts",
    },
    "--counts": {
        "action": "store_true",
        "help": "also keep the counts by province and segment",
    },
    "--cutoff": {
        **_DATE_ARG_SPEC,
        "help": "first day of the week to predict, or of the late deliveries",
    },
    "--seed": {"type": int, "help": "seed of a sample or a clustering"},
    "--training-weeks": {
        "type": int,
        "help": "learn from only so many of the latest weeks (default: all)",
    },
    "--home-network": {"help": "the operator's own network code"},
    "--output": {
        "help": "save all rows as Parquet in this new folder instead of showing some"
    },
    "--rows": {
        "type": int,
        "default": 50,
        "help": "rows to show (default: %(default)s)",
    },
}
_TARGET_ARGS = "--warehouse --database --retention"
_STAGING_ARGS = "--data --area"
_STREAM_ARGS = "--kafka --kafka-option --batch-bytes --checkpoint --trigger --starting"
_OUTPUT_ARGS = "--output --rows"

_JOBS: dict[Callable, str] = {
    audit_files: f"source {_OUTPUT_ARGS}",
    land: f"source {_TARGET_ARGS} --area",
    landed: f"{_TARGET_ARGS} --area {_OUTPUT_ARGS}",
    snapshot: f"dataset {_TARGET_ARGS} --area",
    daily_kpi: _TARGET_ARGS,
    backfill: f"{_TARGET_ARGS} {_STAGING_ARGS}",
    restate: f"{_TARGET_ARGS} {_STAGING_ARGS} --arrived-since {_OUTPUT_ARGS}",
    compact: f"{_TARGET_ARGS} --max-files --dates {_OUTPUT_ARGS}",
    ledger: f"{_TARGET_ARGS} {_STAGING_ARGS} {_OUTPUT_ARGS}",
    load_parties: f"export {_TARGET_ARGS} --files",
    preview_reload: f"export {_TARGET_ARGS} {_OUTPUT_ARGS}",
    publish: f"events {_TARGET_ARGS} --kafka --kafka-option",
    sync_parties: f"{_TARGET_ARGS} {_STREAM_ARGS} --counts",
    publish_parties: _TARGET_ARGS,
    fold_parties: _TARGET_ARGS,
    erase: f"ids {_TARGET_ARGS} {_STAGING_ARGS} {_OUTPUT_ARGS}",
    party_history: _TARGET_ARGS,
    sync_payments: f"{_TARGET_ARGS} {_STREAM_ARGS}",
    customers: f"export events {_TARGET_ARGS} --trigger",
    sync_usage: f"table {_TARGET_ARGS} {_STAGING_ARGS} {_STREAM_ARGS}",
    summarise: f"{_TARGET_ARGS} {_STAGING_ARGS} {_OUTPUT_ARGS}",
    report: f"name {_TARGET_ARGS} --run-date {_OUTPUT_ARGS}",
    sql: f"query {_TARGET_ARGS} {_OUTPUT_ARGS}",
    analyse: f"analysis dataset --run-date --cutoff --seed --home-network --training-weeks {_OUTPUT_ARGS}",
    unused_folders: _TARGET_ARGS,
}
# These jobs register tables for internal use only, which must not leak into a shared metastore.
_JOBS_WITH_OWN_CATALOG = (analyse, unused_folders)


def build_parser() -> ArgumentParser:
    """Build a parser with one subcommand per job, using the arguments listed in `_JOBS`."""
    parser = ArgumentParser(
        prog="mastlake", description="Usage, customer and 5G roll-out jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="job", required=True)
    job_parsers = {}
    for job, arg_names in _JOBS.items():
        command = job.__name__.replace("_", "-")
        job_parsers[job] = subparsers.add_parser(
            command, help=job.__doc__, description=job.__doc__
        )
        job_parsers[job].set_defaults(job=job)
        for name in [*arg_names.split(), "--master", "--conf"]:
            job_parsers[job].add_argument(name, **_ARG_SPECS[name])

    job_parsers[daily_kpi].add_argument(
        "--run-date", required=True, **_ARG_SPECS["--run-date"]
    )
    input_group = job_parsers[daily_kpi].add_mutually_exclusive_group(required=True)
    for name in ("--source", "--data"):
        input_group.add_argument(name, **_ARG_SPECS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected by `argv`, which defaults to the command-line arguments."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("mastlake").setLevel(logging.INFO)
    settings = (
        {"spark.sql.catalogImplementation": "in-memory"}
        if options.job in _JOBS_WITH_OWN_CATALOG
        else {}
    )
    if batch_bytes := getattr(options, "batch_bytes", None):
        settings[BATCH_BYTES_SETTING] = batch_bytes
    spark = build_session(
        f"mastlake {options.command}",
        options.master,
        settings | dict(options.conf or []),
    )
    result = options.job(spark, options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(options.rows, truncate=False)
