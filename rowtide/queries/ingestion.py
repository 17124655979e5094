"""Topics into bronze, and on through all layers."""

import logging
from collections.abc import Iterator
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from rowtide.concurrency import run_concurrently, map_concurrently
from rowtide.entities import CUSTOMERS, ENTITIES, ORDERS, Entity
from rowtide.jobs.ingestion import load_history, run_ingestion
from rowtide.jobs.pipeline import refresh_revenue, run_cycle
from rowtide.jobs.transform import merge_stored_bronze
from rowtide.layers.gold import FACT_ORDERS
from rowtide.operators.combine import union_with_label
from rowtide.queries.shared import (
    FEBRUARY,
    MESSAGE_TABLES,
    PlannedStop,
    union_entity_results,
    read_entity_tables,
    stream_entity_tables,
)
from rowtide.queries.sql_parts import (
    CUSTOMER_EVENTS,
    MESSAGES,
    ORDER_DAY,
    ORDER_EVENTS,
    TOPIC_TIEBREAKERS,
    current_rows_sql,
    daily_revenue_sql,
    fact_sql,
    timestamp_literal_sql,
    order_events_sql,
)
from rowtide.sources.datasets import read_table, stream_table
from rowtide.sources.topics import TopicFolder
from rowtide.storage.lake import Lake
from rowtide.storage.scratch import materialize
from rowtide.streaming.bronze import DISCOVERED_COLUMNS_KEY, ingest, ingest_evolving
from rowtide.streaming.rejects import MessageQuarantine

log = logging.getLogger(__name__)


def bronze_orders_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the order topic into a typed, append-only bronze table, split by order day.

    Bronze keeps every change, deletes and resent events too, so that any later table can be rebuilt
    from it.
    """
    return _ingest_to_bronze(spark, sf_dir, ORDERS)


BRONZE_ORDERS_SQL = f"""
    SELECT _partition, _seq, order_id, customer_id, amount, order_date,
        {ORDER_DAY} AS order_date_day, _cdc_deleted, _cdc_op, _cdc_ts_ms
    FROM {ORDER_EVENTS}"""


def bronze_customers_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the customer topic into a typed, append-only bronze table.

    Names are kept exactly as they were sent, whatever their case, spacing or length.
    """
    return _ingest_to_bronze(spark, sf_dir, CUSTOMERS)


BRONZE_CUSTOMERS_SQL = f"""
    SELECT _partition, _seq, customer_id, customer_name, join_date, _cdc_op, _cdc_ts_ms
    FROM {CUSTOMER_EVENTS}"""


def bronze_ingestion_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A restart drill: the size of both bronze tables after each of three ingestion runs.

    The first run gets January's messages. The second gets the rest, is stopped between writing a
    batch and recording it, and is started again. The third finds nothing new.
    """
    lake = Lake.scratch(spark)
    deliveries = _stream_in_two_phases(lake, sf_dir)

    def sizes_after_run(topics: dict[Entity, DataFrame]) -> DataFrame:
        run_ingestion(lake, topics)
        total = count("*").alias("total_rows")
        tables = {entity: lake.table("bronze", entity.name) for entity in ENTITIES}
        return union_entity_results(
            {entity: table.read().agg(total) for entity, table in tables.items()}
        )

    runs = {1: sizes_after_run(next(deliveries))}
    topics = next(deliveries)
    _run_interrupted_ingestion(lake, topics)
    runs |= {2: sizes_after_run(topics), 3: sizes_after_run(topics)}
    return union_with_label("run_no", runs).selectExpr(
        "run_no",
        "table_name",
        "total_rows - lag(total_rows, 1, 0) OVER (PARTITION BY table_name ORDER BY run_no)"
        " AS rows_added",
        "total_rows",
    )


INGESTION_RUNS_SQL = f"""
    WITH accepted AS (
        SELECT table_name, if(msg_time < {timestamp_literal_sql(FEBRUARY)}, 1, 2) AS arrival
        FROM {MESSAGES} WHERE record_id IS NOT NULL)
    SELECT run_no, table_name, count(*) FILTER (arrival = run_no) AS rows_added,
        count(*) FILTER (arrival <= run_no) AS total_rows
    FROM (SELECT unnest([1, 2, 3]) AS run_no, table_name
        FROM (VALUES ('orders'), ('customers')) tables (table_name))
    LEFT JOIN accepted USING (table_name) GROUP BY 1, 2"""


def bronze_progress_recovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A recovery drill: each partition's rows before and after ingestion has lost its progress.

    The first run gets each partition up to its last message of January. The second starts with no
    progress at all and sees the whole topics, and appends only what lies past bronze's offsets.
    """
    lake = Lake.scratch(spark)
    without_progress = Lake(spark, lake.root.path, (lake.root / "new_progress").path)

    def drill(entity: Entity) -> DataFrame:
        last = F.max(when(col("msg_time") < FEBRUARY, col("msg_offset"))).alias("last")
        partitions = (
            read_table(spark, sf_dir, MESSAGE_TABLES[entity])
            .groupBy("msg_partition")
            .agg(last)
        )
        partitions = materialize(partitions)
        topic = stream_table(spark, sf_dir, MESSAGE_TABLES[entity])
        arrived = topic.join(broadcast(partitions), "msg_partition").filter(
            "msg_offset <= last"
        )
        run_ingestion(lake, {entity: arrived})
        bronze = lake.table("bronze", entity.name)
        is_earlier = col("_batch_id") <= bronze.latest().number
        run_ingestion(without_progress, {entity: topic}, recover=True)

        counts = {
            "rows_before": is_earlier,
            "rows_added": ~is_earlier,
            "total_rows": lit(True),
        }
        stored = bronze.read().groupBy(col("_partition").alias("msg_partition"))
        figures = stored.agg(
            F.max(when(is_earlier, col("_seq"))).alias("resumed_after"),
            *(count_if(counted).alias(name) for name, counted in counts.items()),
        )
        every_partition = partitions.drop("last").join(figures, "msg_partition", "left")
        return every_partition.fillna(0, list(counts))

    return union_entity_results(map_concurrently(spark, MESSAGE_TABLES, drill))


RECOVERED_PARTITIONS_SQL = f"""
    SELECT table_name, msg_partition,
        max(msg_offset) FILTER (is_earlier AND record_id IS NOT NULL) AS resumed_after,
        count(record_id) FILTER (is_earlier) AS rows_before,
        count(record_id) - rows_before AS rows_added, count(record_id) AS total_rows
    FROM (SELECT *, msg_offset <= max(msg_offset) FILTER (msg_time < {timestamp_literal_sql(FEBRUARY)})
            OVER (PARTITION BY table_name, msg_partition) AS is_earlier
        FROM {MESSAGES})
    GROUP BY 1, 2"""


def cdc_end_to_end(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fact table after two cycles that carry raw messages through bronze and silver.

    The first cycle gets January's messages and the second the rest, which it takes up from the
    progress that the first stored.
    """
    lake = Lake.scratch(spark)
    for topics in _stream_in_two_phases(lake, sf_dir):
        run_cycle(lake, topics)
    return lake.table("gold", FACT_ORDERS).read()


_FACT_FROM_TOPICS = fact_sql(
    current_rows_sql(ORDER_EVENTS, "order_id", ties=TOPIC_TIEBREAKERS),
    current_rows_sql(CUSTOMER_EVENTS, "customer_id", ties=TOPIC_TIEBREAKERS),
)
FACT_FROM_TOPICS_SQL = f"SELECT * EXCLUDE (_ingested_at) FROM ({_FACT_FROM_TOPICS})"


def cdc_catch_up_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily revenue after a lake that was built on the log has taken in the waiting messages.

    This is how a lake recovers from an outage: the history stays where it is, and only the appended
    rows are merged.
    """
    lake = Lake.scratch(spark)
    load_history(lake, ORDERS, read_table(spark, sf_dir, "order_log"))
    refresh_revenue(lake)
    return refresh_revenue(lake, stream_table(spark, sf_dir, "order_messages")).read()


_LOG_AND_TOPIC = f"(FROM order_log UNION ALL BY NAME FROM {ORDER_EVENTS})"
CAUGHT_UP_REVENUE_SQL = daily_revenue_sql(
    current_rows_sql(_LOG_AND_TOPIC, "order_id", ties=TOPIC_TIEBREAKERS)
)


def bronze_auto_schema_evolution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The columns of both bronze tables after an ingestion that adds one for each new field.

    `discovered_in_batch` is null for declared columns. `filled_rows` of `total_rows` have a value;
    for `_unplaced_fields` they are the rows with a field that couldn't become a column.
    """
    lake = Lake.scratch(spark)

    def ingested(entity: Entity) -> DataFrame:
        ingest_evolving(
            lake, entity, stream_table(spark, sf_dir, MESSAGE_TABLES[entity])
        ).drain()
        return _build_column_inventory(lake, entity)

    return union_entity_results(map_concurrently(spark, MESSAGE_TABLES, ingested))


def message_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine every message that ingestion drops, and list each with the reason.

    Rejected and ingested messages add up to the whole topic, so that none vanishes uncounted.
    """
    quarantine = MessageQuarantine(Lake.scratch(spark))
    quarantine.follow(stream_entity_tables(spark, sf_dir, MESSAGE_TABLES)).drain()
    return quarantine.read().select(
        "table_name", "msg_partition", "msg_offset", "msg_time", "reason", "value_bytes"
    )


MESSAGE_REJECTS_SQL = f"""
    SELECT table_name, msg_partition, msg_offset, msg_time,
        CASE WHEN msg_value IS NULL THEN 'tombstone'
            WHEN doc IS NULL THEN 'not_json_object'
            WHEN coalesce(json_type(doc, key_field), 'NULL') = 'NULL' THEN 'missing_key'
            ELSE 'bad_key' END AS reason,
        octet_length(msg_value)::INT AS value_bytes
    FROM {MESSAGES} WHERE record_id IS NULL"""


def rejects_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current orders from the topic, once the rejects that can be repaired are in bronze too."""
    lake = Lake.scratch(spark)
    messages = stream_table(spark, sf_dir, "order_messages")
    quarantine = MessageQuarantine(lake)
    jobs = [ingest(lake, ORDERS, messages), quarantine.follow({ORDERS: messages})]
    run_concurrently(spark, [job.drain for job in jobs])
    quarantine.replay(ORDERS)
    return merge_stored_bronze(lake, ORDERS).current().drop("_ingested_at")


_REPAIRED_MESSAGES = f"""(
    SELECT * REPLACE (coalesce(record_id, try_cast(regexp_extract(
        coalesce(doc -> upper(key_field), doc -> key_field), '^"?(-?\\d+)"?$', 1) AS BIGINT))
        AS record_id)
    FROM (SELECT * REPLACE (if(record_id IS NULL, coalesce(doc ->> 'payload', doc), doc) AS doc)
        FROM {MESSAGES}))"""
REPLAYED_ORDERS_SQL = f"""
    SELECT order_id, customer_id, amount, order_date, last_operation, _cdc_ts_ms
    FROM {current_rows_sql(order_events_sql(_REPAIRED_MESSAGES), "order_id", ties=TOPIC_TIEBREAKERS)}"""


def _run_interrupted_ingestion(lake: Lake, topics: dict[Entity, DataFrame]) -> None:
    def stop(batch_number: int) -> None:
        raise PlannedStop(f"after batch {batch_number}")

    try:
        run_ingestion(lake, topics, after_batch=stop)
    except StreamingQueryException as error:
        if PlannedStop.__name__ not in str(error):
            raise
        log.info("ingestion stopped as planned")


def _ingest_to_bronze(spark: SparkSession, sf_dir: str, entity: Entity) -> DataFrame:
    lake = Lake.scratch(spark)
    ingest(lake, entity, stream_table(spark, sf_dir, MESSAGE_TABLES[entity])).drain()
    return lake.table("bronze", entity.name).read()


def _stream_in_two_phases(lake: Lake, sf_dir: str) -> Iterator[dict[Entity, DataFrame]]:
    """Streams of both topics: once January's messages have arrived, and once all have."""
    root = (lake.root / "topics").path
    folders = {
        entity: TopicFolder(lake.spark, root, entity.topic())
        for entity in MESSAGE_TABLES
    }
    topics = read_entity_tables(lake.spark, sf_dir, MESSAGE_TABLES)
    in_january = col("msg_time") < FEBRUARY
    for arriving in (in_january, ~in_january):
        appends = [
            partial(folders[each].append, topics[each].filter(arriving))
            for each in topics
        ]
        run_concurrently(lake.spark, appends)
        yield {entity: folder.stream() for entity, folder in folders.items()}


def _build_column_inventory(lake: Lake, entity: Entity) -> DataFrame:
    bronze = lake.table("bronze", entity.name)
    rows = bronze.read()
    discovered = bronze.marks().get(DISCOVERED_COLUMNS_KEY, {})
    columns = [
        struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            lit(discovered.get(name)).cast("bigint").alias("discovered_in_batch"),
            count(name).alias("filled_rows"),
            count("*").alias("total_rows"),
        )
        for name, data_type in rows.dtypes
    ]
    return rows.agg(array(*columns).alias("columns")).select(inline("columns"))
