"""Publish authorization events to a topic, consume them into a table, and upsert them into the current states.

A *broker* is either ``kafka://host:port``, which requires Spark's Kafka connector, or a path to Parquet
files of topic records that emulates one. Each streaming job returns its running query. By default
it processes the available data and stops; ``every="1 minute"`` keeps it running. Either way it
resumes from its checkpoint.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    convert_timezone,
    count,
    desc_nulls_last,
    explode,
    from_json,
    get,
    lit,
    localtimestamp,
    row_number,
    schema_of_variant,
    shiftrightunsigned,
    struct,
    substring_index,
    to_json,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tallyglass.plans.skew import repartition_if_small
from tallyglass.sources.schemas import CARD_AUTHS_SCHEMA, TOPIC_RECORDS_SCHEMA
from tallyglass.sources.storage import (
    append_delta,
    list_active_deltas,
    glob_paths,
    escape_partition_value,
    new_scratch_path,
)

KAFKA_URI_PREFIX = "kafka://"
AUTH_TOPIC = "auth-events"
# Maximum micro-batch size: bytes for file sources, records for Kafka.
BATCH_BYTES, BATCH_RECORDS = 64 << 30, 200_000_000

RECEIVED = "partition_id bigint, log_offset bigint, log_ts timestamp_ntz, msg_key string, msg_value string"
EVENT_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Each state stores its source record's log timestamp, partition and offset to break ties with later records.
AUTH_STATES_SCHEMA = """
    auth_id bigint, approval_status string, status_ts timestamp_ntz, origin string,
    log_ts timestamp_ntz, partition_id bigint, log_offset bigint
"""
# Each fact row is either a payment's authorization or one of its events.
FACTS_SCHEMA = "auth_id bigint, merchant_id bigint, auth_ts timestamp_ntz, approval_status string, status_ts timestamp_ntz"
MILESTONES = ("settled", "reversed", "disputed")


def publish_auths(
    spark: SparkSession,
    source: str,
    broker: str,
    topic: str,
    checkpoint: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Publish one unkeyed JSON message for each authorization row that arrives in the files at ``source``.

    A file-based broker supports a single publisher and gives exactly-once delivery, with one partition per source file.
    Kafka delivery is at-least-once: the last batch may be resent after a crash.
    """
    auths = (
        spark.readStream.schema(CARD_AUTHS_SCHEMA)
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .parquet(source)
    )

    # Avoid date_format: it uses the session time zone and would shift timestamps that fall in a DST gap.
    event_ts = translate(
        substring_index(col("auth_ts").cast("string"), ".", 1), " ", "T"
    )
    event = struct(
        "auth_id",
        event_ts.alias("event_ts"),
        "merchant_id",
        "processor",
        "approval_status",
        "amount",
    )
    message = to_json(event, {"ignoreNullFields": "false"})

    if broker.startswith(KAFKA_URI_PREFIX):
        writer = (
            auths.select(message.alias("value"))
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", broker.removeprefix(KAFKA_URI_PREFIX))
            .option("topic", topic)
        )
    else:
        records = auths.select(
            shiftrightunsigned(xxhash64("_metadata.file_path"), 1).alias(
                "partition_id"
            ),
            col("_metadata.row_index").alias("log_offset"),
            lit(topic).alias("topic"),
            convert_timezone(None, lit("UTC"), localtimestamp()).alias("log_ts"),
            lit(None).cast("string").alias("msg_key"),
            message.alias("msg_value"),
        )
        writer = records.writeStream.format("parquet").option(
            "path", f"{broker}/{escape_partition_value(topic)}"
        )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def topic_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish every row of the payment table to a file-based topic, and return the topic's records."""
    output = output or new_scratch_path(spark, "publish")
    # The braces make the path a glob pattern, which lets a stream read a single-file table.
    source = f"{data_dir}/{{card_auths.parquet}}"
    publish_auths(
        spark, source, f"{output}/broker", AUTH_TOPIC, f"{output}/checkpoint"
    ).awaitTermination()
    records = spark.read.schema(TOPIC_RECORDS_SCHEMA).parquet(
        f"{output}/broker/{AUTH_TOPIC}"
    )
    return records.select("topic", "msg_key", "msg_value")


def from_kafka(records: DataFrame) -> DataFrame:
    """Map Kafka connector columns to the topic record schema, with string keys and values and UTC timestamps."""
    return records.select(
        col("partition").cast("long").alias("partition_id"),
        col("offset").alias("log_offset"),
        "topic",
        convert_timezone(
            None, lit("UTC"), col("timestamp").cast("timestamp_ntz")
        ).alias("log_ts"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
    )


def _subscribe(spark: SparkSession, broker: str, topic: str) -> DataFrame:
    """Stream a Kafka or file-based topic, starting at the earliest offset unless resuming from a checkpoint."""
    if broker.startswith(KAFKA_URI_PREFIX):
        return from_kafka(
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", broker.removeprefix(KAFKA_URI_PREFIX))
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("maxOffsetsPerTrigger", BATCH_RECORDS)
            .load()
        )
    topic_dir = f"{broker}/{escape_partition_value(topic)}"
    return (
        spark.readStream.schema(TOPIC_RECORDS_SCHEMA)
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .parquet(topic_dir if glob_paths(spark, topic_dir) else broker)
        .filter(col("topic") == topic)
    )


def consume_topic(
    spark: SparkSession,
    broker: str,
    topic: str,
    group: str,
    output: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Append a topic's records to the ``<group>/<topic>/records`` table, deduplicated by partition and offset.

    Each consumer group has its own checkpoint. Duplicates may arrive arbitrarily far apart, so batches are
    deduplicated against the table rather than streaming state. Duplicates share their ``log_ts``, which lets
    the anti join skip all older files.
    """
    consumer_dir = (
        f"{output}/{escape_partition_value(group)}/{escape_partition_value(topic)}"
    )

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        records = batch.drop("topic").distinct()
        if glob_paths(spark, f"{consumer_dir}/records"):
            min_ts = batch.select(F.min("log_ts")).scalar()
            existing = (
                spark.read.schema(RECEIVED)
                .parquet(f"{consumer_dir}/records")
                .filter(col("log_ts") >= min_ts)
            )
            records = records.join(
                existing, ["partition_id", "log_offset"], "left_anti"
            )
        records.write.mode("append").parquet(f"{consumer_dir}/records")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        _subscribe(spark, broker, topic)
        .writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{consumer_dir}/position")
        .trigger(**trigger)
        .start()
    )


def topic_consume(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    group: str = "warehouse",
) -> DataFrame:
    """Consume authorization events from the stored message log, and return the consumer group's records."""
    output = output or new_scratch_path(spark, "consume")
    consume_topic(
        spark, f"{data_dir}/{{topic_records.parquet}}", AUTH_TOPIC, group, output
    ).awaitTermination()
    records_path = f"{output}/{escape_partition_value(group)}/{AUTH_TOPIC}/records"
    return spark.read.schema(RECEIVED).parquet(*glob_paths(spark, records_path))


def parse_events(records: DataFrame) -> DataFrame:
    """Parse ``auth_id``, ``approval_status`` and ``status_ts`` from topic records, adding a ``reason`` if invalid."""
    # from_json ignores trailing content after the first value, so wrap the message in an array ending in a
    # sentinel it cannot forge. The message is exactly one JSON value if the sentinel is the second element.
    sentinel_hash = xxhash64("msg_value")
    parsed = from_json(
        concat(lit("["), "msg_value", lit(',{"seal":'), sentinel_hash, lit("}]")),
        "array<struct<auth_id: variant, approval_status: variant, event_ts: variant, seal: variant>>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    event = get("parsed", 0)
    sentinel = get("parsed", 1)

    def extract_if_type(type_name: str, value: Column) -> Column:
        return when(schema_of_variant(value) == type_name, value.try_cast(type_name))

    event_ts = extract_if_type("STRING", event["event_ts"])
    is_single_object = event.isNotNull() & extract_if_type(
        "BIGINT", sentinel["seal"]
    ).eqNullSafe(sentinel_hash)
    reason = (
        when(col("msg_value").isNull(), "no_value")
        .when(~is_single_object, "not_a_json_object")
        .when(col("auth_id").isNull(), "bad_auth_id")
        .when(col("approval_status").isNull(), "bad_approval_status")
        .when(col("status_ts").isNull(), "bad_event_ts")
    )
    return (
        # Use a generator (explode) so each message is parsed once, however many filters reference it.
        records.withColumn("parsed", explode(array(parsed)))
        .withColumn("auth_id", extract_if_type("BIGINT", event["auth_id"]))
        .withColumn(
            "approval_status", extract_if_type("STRING", event["approval_status"])
        )
        .withColumn(
            "status_ts",
            when(
                event_ts.rlike(EVENT_TIME_PATTERN), event_ts.try_cast("timestamp_ntz")
            ),
        )
        .withColumn("reason", reason)
        .drop("parsed")
    )


def _quarantine_invalid_records(events: DataFrame, table: str) -> None:
    """Append invalid records not yet in the table. Duplicates share their ``log_ts``, so older files are skipped."""
    spark = events.sparkSession
    invalid = (
        events.filter(col("reason").isNotNull())
        .select("partition_id", "log_offset", "log_ts", "reason", "msg_value")
        .distinct()
    )
    if glob_paths(spark, table):
        min_ts = invalid.agg(F.min("log_ts").cast("string")).first()[0]
        existing = spark.read.schema(invalid.schema).parquet(table)
        recent = existing.filter(col("log_ts") >= lit(min_ts).cast("timestamp_ntz"))
        invalid = invalid.join(recent, ["partition_id", "log_offset"], "left_anti")
    invalid.write.mode("append").parquet(table)


def _get_latest_states(changes: DataFrame) -> DataFrame:
    order_cols = ("status_ts", "log_ts", "partition_id", "log_offset")
    recency_window = Window.partitionBy("auth_id").orderBy(
        *map(desc_nulls_last, order_cols)
    )
    return (
        changes.withColumn("age", row_number().over(recency_window))
        .filter(col("age") == 1)
        .drop("age")
    )


def read_auth_states(spark: SparkSession, output: str) -> DataFrame:
    """Return the current state of every authorization processed by ``track_auth_states``."""
    states = _get_latest_states(
        spark.read.schema(AUTH_STATES_SCHEMA).parquet(
            *list_active_deltas(spark, f"{output}/states")
        )
    )
    return states.select("auth_id", "approval_status", "status_ts", "origin")


def track_auth_states(
    spark: SparkSession,
    auths: str,
    broker: str,
    topic: str,
    output: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Seed the delta-based ``states`` table from the stored authorizations, and upsert a topic's status changes.

    The latest change wins, so late and duplicate records are harmless. On a tie, topic records take precedence over
    the seed table, and later records over earlier ones. Invalid records are deduplicated and written to ``quarantine``.
    """
    table = f"{output}/states"
    empty_states = spark.createDataFrame([], AUTH_STATES_SCHEMA).limit(0)
    initial_states = spark.read.parquet(auths).select(
        "auth_id",
        "approval_status",
        col("auth_ts").alias("status_ts"),
        lit("table").alias("origin"),
    )
    append_delta(
        empty_states.unionByName(initial_states, allowMissingColumns=True),
        table,
        _get_latest_states,
        "table",
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        events = parse_events(repartition_if_small(batch)).persist()
        _quarantine_invalid_records(events, f"{output}/quarantine")
        changes = events.filter(col("reason").isNull()).withColumn(
            "origin", lit("topic")
        )
        append_delta(
            changes.select(*empty_states.columns),
            table,
            _get_latest_states,
            f"batch{batch_id}",
        )
        events.unpersist()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        _subscribe(spark, broker, topic)
        .writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def stream_auth_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the stored message log to the payment table, and return each authorization's current state."""
    output = output or new_scratch_path(spark, "auth-states")
    auths_path = f"{data_dir}/card_auths.parquet"
    broker = f"{data_dir}/{{topic_records.parquet}}"
    track_auth_states(spark, auths_path, broker, AUTH_TOPIC, output).awaitTermination()
    return read_auth_states(spark, output)


def track_payment_lifecycles(
    spark: SparkSession,
    source: str,
    broker: str,
    topic: str,
    output: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the delta-based ``lifecycles`` table from a stream of authorization files and a topic of their events.

    A stream-stream join would eventually have to evict unmatched rows. Instead, each side appends its
    facts on arrival, and ``read_payment_lifecycles`` matches them however far apart they arrived.
    Invalid records are deduplicated and written to ``quarantine``.
    """
    auths = (
        spark.readStream.schema(CARD_AUTHS_SCHEMA)
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .parquet(source)
        .select(col("auth_id").alias("authorized_id"), "merchant_id", "auth_ts")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        is_event = col("topic").isNotNull()
        events = parse_events(repartition_if_small(batch.filter(is_event))).persist()
        _quarantine_invalid_records(events, f"{output}/quarantine")
        batch_auths = batch.filter(~is_event).select(
            col("authorized_id").alias("auth_id"), "merchant_id", "auth_ts"
        )
        valid_events = events.filter(col("reason").isNull()).select(
            "auth_id", "approval_status", "status_ts"
        )
        facts = batch_auths.unionByName(valid_events, allowMissingColumns=True)
        append_delta(
            facts, f"{output}/lifecycles", lambda df: df.distinct(), f"batch{batch_id}"
        )
        events.unpersist()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        auths.unionByName(_subscribe(spark, broker, topic), allowMissingColumns=True)
        .writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def read_payment_lifecycles(spark: SparkSession, output: str) -> DataFrame:
    """Return each payment's match status, event count, and earliest settled, reversed and disputed timestamps."""
    facts = spark.read.schema(FACTS_SCHEMA).parquet(
        *list_active_deltas(spark, f"{output}/lifecycles")
    )
    milestone_aggs = [
        F.min(when(col("approval_status") == status, col("status_ts"))).alias(
            f"{status}_ts"
        )
        for status in MILESTONES
    ]
    payments = (
        facts.distinct()
        .groupBy("auth_id")
        .agg(
            F.max("merchant_id").alias("merchant_id"),
            F.max("auth_ts").alias("auth_ts"),
            count("status_ts").alias("events"),
            *milestone_aggs,
        )
    )
    match_status = (
        when(col("auth_ts").isNull(), "events_only")
        .when(col("events") == 0, "auth_only")
        .otherwise("matched")
    )
    settlement_lag = (
        (col("settled_ts") - col("auth_ts")).cast("decimal(20,6)").cast("double")
    )
    return payments.select(
        "auth_id",
        match_status.alias("link"),
        *payments.columns[1:],
        settlement_lag.alias("seconds_to_settle"),
    )


def stream_payment_lifecycle(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the payment table and the stored message log together, and return every payment's lifecycle."""
    output = output or new_scratch_path(spark, "lifecycles")
    source = f"{data_dir}/{{card_auths.parquet}}"
    broker = f"{data_dir}/{{topic_records.parquet}}"
    track_payment_lifecycles(
        spark, source, broker, AUTH_TOPIC, output
    ).awaitTermination()
    return read_payment_lifecycles(spark, output)
