"""Run the pipeline's jobs from a scheduler or a shell."""

import logging
import os
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowtide.entities import ENTITIES, ORDERS, TOPIC_PREFIX, Entity
from rowtide.jobs.capture import publish_changes, publish_snapshot
from rowtide.jobs.clustering import ClusteredSilver
from rowtide.jobs.compaction import list_streaming_tables, compact
from rowtide.jobs.exports import run_exports
from rowtide.jobs.headcount import run_headcount
from rowtide.jobs.ingestion import run_ingestion
from rowtide.jobs.quality import reconcile_amounts, run_declared_checks
from rowtide.jobs.transform import (
    merge_stored_bronze,
    run_transform,
    compute_table_totals,
)
from rowtide.layers.views import register_views
from rowtide.operators.checks import load_checks
from rowtide.plans.bronze import decode_with_ingestion_time
from rowtide.plans.quality import CHECK_FILE
from rowtide.queries import get_all_queries
from rowtide.session import create_session
from rowtide.sources.database import DataFrameSource, JdbcTable, scan_in_ranges
from rowtide.sources.datasets import SCHEMAS
from rowtide.sources.topics import KafkaTopic, Topic, TopicFolder, read_kafka_stream
from rowtide.storage.lake import Lake
from rowtide.storage.versions import TableNotFound
from rowtide.streaming.live_tables import live_fact
from rowtide.streaming.rejects import MessageQuarantine

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], int | None]

_ROWS_PER_FILE = 10_000_000
# Maps JDBC properties to environment variables, to keep credentials off the command line.
_CREDENTIAL_ENV_VARS = {
    "user": "ROWTIDE_JDBC_USER",
    "password": "ROWTIDE_JDBC_PASSWORD",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a CLI command and return its exit code, creating a Spark session if none is given."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rowtide").setLevel(logging.INFO)
    try:
        return (
            options.command(spark or create_session(f"rowtide {options.name}"), options)
            or 0
        )
    except TableNotFound as error:
        log.error("%s; has the step before this one been run?", error)
        return 2


def _run_publish(spark: SparkSession, options: Namespace) -> None:
    """Publish binlog envelopes as topic messages."""
    entities = [entity for entity in ENTITIES if entity.name in options.tables]
    binlog_df = spark.read.parquet(options.binlog)
    topic_factory = _get_topic_factory(spark, options)
    keep_tombstones = not options.drop_tombstones
    publish_changes(
        binlog_df,
        topic_factory,
        entities,
        options.prefix,
        keep_tombstones,
        options.partitions,
    )


def _run_snapshot(spark: SparkSession, options: Namespace) -> None:
    """Publish a full snapshot of a source table to its topic, to start or restart CDC."""
    (entity,) = (entity for entity in ENTITIES if entity.name == options.table)
    topic = _get_topic_factory(spark, options)(entity.topic(options.prefix))
    snapshot_df = spark.read.parquet(options.dump)
    publish_snapshot(
        snapshot_df, entity, options.taken_at, topic, options.prefix, options.partitions
    )


def _run_ingest(spark: SparkSession, options: Namespace) -> None:
    """Append new topic messages to bronze."""
    lake = Lake(spark, options.lake, options.progress)
    run_ingestion(
        lake,
        _read_topic_streams(spark, options),
        evolve=options.evolve,
        recover=options.recover,
    )


def _run_rejects(spark: SparkSession, options: Namespace) -> None:
    """Quarantine new messages rejected by ingestion and show total counts by reason."""
    quarantine = MessageQuarantine(Lake(spark, options.lake, options.progress))
    quarantine.follow(_read_topic_streams(spark, options)).drain()
    if quarantine.table.exists():
        quarantine.read().groupBy("table_name", "reason").count().show()
        if options.replay:
            for entity in ENTITIES:
                quarantine.replay(entity)
                merge_stored_bronze(quarantine.lake, entity)


def _run_transform(spark: SparkSession, options: Namespace) -> int:
    """Merge bronze into silver, validate it and rebuild gold. Fails if gold is not published."""
    lake = Lake(spark, options.lake)
    result = run_transform(
        lake,
        full_refresh=options.full_refresh,
        checks=load_checks(options.checks)["silver"],
        gated=not options.no_gate,
        namespace=options.namespace,
    )
    if not result.gold_published:
        return 1
    compute_table_totals(lake).show(truncate=False)
    return 0


def _run_check(spark: SparkSession, options: Namespace) -> int:
    """Run data quality checks on stored tables without rebuilding. Fails if any check fails."""
    lake = Lake(spark, options.lake)
    results = run_declared_checks(lake, options.checks, options.select).collect()
    for table, column, check, failures, passed in sorted(results):
        print(
            f"{table}.{column}.{check}:", "passed" if passed else f"{failures} failures"
        )
    return 0 if all(result.passed for result in results) else 1


def _run_follow(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update silver and the fact table by streaming directly from the topics."""
    event_streams = [
        decode_with_ingestion_time(stream_df, entity)
        for entity, stream_df in _read_topic_streams(spark, options).items()
    ]
    job = live_fact(Lake(spark, options.lake, options.progress), *event_streams)
    if options.every:
        job.start(options.every).awaitTermination()
    else:
        job.drain()


def _run_export(spark: SparkSession, options: Namespace) -> int:
    """Export gold as CSV. Attempts every export, then fails if any of them failed."""
    results = run_exports(Lake(spark, options.lake), options.output)
    return 0 if all(result.succeeded for result in results) else 1


def _run_reconcile(spark: SparkSession, options: Namespace) -> int:
    """Reconcile gold amounts against the source. Fails if any differ by more than a cent."""
    schema = SCHEMAS["source_orders"]
    if options.jdbc:
        credentials = {
            key: os.environ[env_var]
            for key, env_var in _CREDENTIAL_ENV_VARS.items()
            if env_var in os.environ
        }
        source = JdbcTable(spark, options.jdbc, ORDERS.name, schema, credentials)
    else:
        source = DataFrameSource(spark.read.schema(schema).parquet(options.dump))
    orders_df = scan_in_ranges(source, ORDERS.key, options.ranges)
    discrepancies_df = reconcile_amounts(Lake(spark, options.lake), orders_df).read()
    discrepancies_df.show()
    return 0 if discrepancies_df.isEmpty() else 1


def _run_add_columns(spark: SparkSession, options: Namespace) -> None:
    """Add columns to a bronze table without rewriting it. `ingest --evolve` then populates them."""
    bronze_table = Lake(spark, options.lake).table("bronze", options.table)
    bronze_table.add_columns(StructType.fromDDL(options.columns))


def _run_compact(spark: SparkSession, options: Namespace) -> None:
    """Compact small files in bronze and the other streaming tables."""
    for table in list_streaming_tables(Lake(spark, options.lake)):
        compact(table, options.rows_per_file)


def _run_cluster(spark: SparkSession, options: Namespace) -> None:
    """Refresh the clustered copy of the silver orders table."""
    ClusteredSilver(
        Lake(spark, options.lake), ORDERS, options.by, options.rows_per_file
    ).refresh()


def _run_superseded(spark: SparkSession, options: Namespace) -> None:
    """List folders no longer referenced by any table, for the storage cleanup job."""
    for path in Lake(spark, options.lake).superseded_folders():
        print(path)


def _run_headcount(spark: SparkSession, options: Namespace) -> None:
    """Count the employees in a department, and optionally write out all employees."""
    result = run_headcount(spark.read.parquet(options.employees), options.dept)
    if options.output:
        result.employees.write.parquet(options.output)
    print(result.summary.first()["summary"])


def _run_sql(spark: SparkSession, options: Namespace) -> None:
    """Run SQL over views such as bronze_orders, silver_orders and gold_fact_orders."""
    register_views(Lake(spark, options.lake))
    spark.sql(options.statement).show(options.rows, truncate=False)


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Show the result of a predefined query over a folder of table dumps."""
    get_all_queries()[options.query](spark, options.folder).show(
        options.rows, truncate=False
    )


def _get_topic_factory(
    spark: SparkSession, options: Namespace
) -> Callable[[str], Topic]:
    if options.kafka:
        return partial(KafkaTopic, spark, options.kafka, options.topics)
    return partial(TopicFolder, spark, options.topics)


def _read_topic_streams(
    spark: SparkSession, options: Namespace
) -> dict[Entity, DataFrame]:
    def read_stream(topic_name: str) -> DataFrame:
        if options.kafka:
            return read_kafka_stream(spark, options.kafka, topic_name)
        return TopicFolder(spark, options.topics, topic_name).stream()

    return {entity: read_stream(entity.topic(options.prefix)) for entity in ENTITIES}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="rowtide", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="COMMAND")

    def add_command(name: str, handler: Command, **positionals: str) -> ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(command=handler)
        for arg_name, help_text in positionals.items():
            command_parser.add_argument(arg_name, help=help_text)
        return command_parser

    lake_help = "the lake's root folder"
    topics_help = "the folder that holds one folder per topic"
    table_names = [entity.name for entity in ENTITIES]

    publish = add_command(
        "publish", _run_publish, binlog="Parquet files of envelopes", topics=topics_help
    )
    publish.add_argument(
        "--tables", nargs="+", choices=table_names, default=table_names
    )
    publish.add_argument("--drop-tombstones", action="store_true")

    snapshot = add_command(
        "snapshot",
        _run_snapshot,
        dump="Parquet files of a source table",
        topics=topics_help,
    )
    snapshot.add_argument("--table", choices=table_names, required=True)
    snapshot.add_argument("--taken-at", type=int, required=True, metavar="EPOCH_MS")
    for subparser in (publish, snapshot):
        kafka_help = "send to a broker, and keep only the progress in the folder"
        subparser.add_argument("--kafka", metavar="SERVERS", help=kafka_help)
        subparser.add_argument(
            "--partitions", type=int, default=3, help="of each topic"
        )

    ingest = add_command("ingest", _run_ingest, lake=lake_help)
    ingest.add_argument(
        "--evolve", action="store_true", help="add a column for each new field"
    )
    ingest.add_argument(
        "--recover", action="store_true", help="resume after what bronze holds"
    )

    rejects = add_command("rejects", _run_rejects, lake=lake_help)
    rejects.add_argument(
        "--replay", action="store_true", help="ingest and merge repairable ones"
    )

    transform = add_command("transform", _run_transform, lake=lake_help)
    transform.add_argument(
        "--no-gate", action="store_true", help="publish even if checks fail"
    )
    transform.add_argument(
        "--full-refresh", action="store_true", help="build silver anew"
    )
    transform.add_argument(
        "--namespace", help="publish gold under this name in the catalog"
    )

    check = add_command("check", _run_check, lake=lake_help)
    check.add_argument("--select", metavar="NAME", help="only one layer or table")
    for subparser in (transform, check):
        subparser.add_argument(
            "--checks", metavar="FILE", default=CHECK_FILE, help="checks in TOML"
        )

    follow = add_command("follow", _run_follow, lake=lake_help)
    follow.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as '1 minute'"
    )

    for subparser in (ingest, rejects, follow):
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
        )
        source_group.add_argument("--topics", metavar="FOLDER", help=topics_help)
        subparser.add_argument(
            "--progress", metavar="FOLDER", help="where to keep the checkpoints"
        )
    for subparser in (publish, snapshot, ingest, rejects, follow):
        subparser.add_argument(
            "--prefix", default=TOPIC_PREFIX, help="the start of topic names"
        )

    add_command("export", _run_export, lake=lake_help, output="the folder to export to")

    reconcile = add_command("reconcile", _run_reconcile, lake=lake_help)
    source_group = reconcile.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--jdbc", metavar="URL", help="the live source database")
    source_group.add_argument(
        "--dump", metavar="PATH", help="Parquet files of the source's orders"
    )
    reconcile.add_argument(
        "--ranges", type=int, default=8, help="how many connections to use"
    )

    columns_help = "names and types, such as 'discount decimal(5,2)'"
    add_command(
        "add-columns",
        _run_add_columns,
        lake=lake_help,
        table=" or ".join(table_names),
        columns=columns_help,
    )

    cluster = add_command("cluster", _run_cluster, lake=lake_help)
    cluster.add_argument(
        "--by", nargs="+", default=["customer_id", "order_date"], metavar="COLUMN"
    )
    for subparser in (cluster, add_command("compact", _run_compact, lake=lake_help)):
        subparser.add_argument("--rows-per-file", type=int, default=_ROWS_PER_FILE)
    add_command("superseded", _run_superseded, lake=lake_help)

    headcount = add_command(
        "headcount", _run_headcount, employees="Parquet files of employees"
    )
    headcount.add_argument("--dept", default="offices")
    headcount.add_argument(
        "--output", metavar="FOLDER", help="a new folder for the employees"
    )

    sql = add_command(
        "sql", _run_sql, lake=lake_help, statement="a Spark SQL statement"
    )
    query = add_command("query", _run_query)
    queries = get_all_queries()
    query.add_argument(
        "query", choices=queries, metavar="query", help="one of the names below"
    )
    query.add_argument("folder", help="the table dumps")
    query.formatter_class = RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}: {queries[name].__doc__.splitlines()[0]}" for name in queries
    )
    for subparser in (sql, query):
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
    return parser
