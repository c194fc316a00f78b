"""Publish each sliding window of payments once when it closes, and publish corrections for late-arriving payments.

A payment is *on time* if it is received within an hour of its event time. Spark's state store deduplicates on-time
payments and aggregates them by window. The watermark trails their latest event time by just over an hour, and a
window is published once the watermark passes its end, since no on-time payment can arrive for it after that.
Between batches, the state therefore holds one hour of ids and the open windows.

A watermark silently drops late rows, so every payment also bypasses the stateful operators and goes directly to the
sink, which maintains the complete totals. When these differ from what was published for a closed window, the sink
publishes a correction, regardless of whether the payment was late, future-dated or in a delayed file.

The output contains two delta tables. Appends to both are idempotent per batch::

    totals       all deduplicated payments, aggregated by window and processor type
    published    ``closed`` windows and ``correction`` rows; each batch's directory holds only the rows it published
"""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    row_number,
    timestamp_micros,
    unix_micros,
    window,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tallyglass.functions.times import epoch_micros, from_epoch_micros
from tallyglass.sources.replay import replay_in_order
from tallyglass.sources.schemas import CARD_AUTHS_SCHEMA
from tallyglass.sources.storage import (
    append_delta,
    list_active_deltas,
    ensure_checkpoint_dir,
    deduplicate_across_loads,
    new_scratch_path,
    get_next_version_path,
)
from tallyglass.streaming.payments import ALLOWED_LATENESS, WINDOWS_SCHEMA

# Maximum backlog bytes a batch reads per shuffle partition. Capped because the state holds all of a batch's ids.
BYTES_PER_PARTITION = 16 << 20

PUBLISHED_WINDOWS_SCHEMA = f"{WINDOWS_SCHEMA}, kind string, batch bigint"

_KEY_COLUMNS = ("window_start", "processor_type", "window_end")
_METRIC_COLUMNS = ("auths", "approved", "amount")
_PAYMENT_COLUMNS = ("auth_id", "auth_ts", "processor_type", "approval_status", "amount")


def _default_batch_bytes(spark: SparkSession) -> int:
    return BYTES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))


def _event_time_utc() -> Column:
    """Interpret ``auth_ts`` as UTC regardless of the session time zone; watermarks need a zone-aware timestamp."""
    return timestamp_micros(epoch_micros("auth_ts"))


def _aggregate_by_window(payments: DataFrame, width: str, slide: str) -> DataFrame:
    """Aggregate streaming or batch payments by window and processor type, using ``instant`` as the event time."""
    start, end = (
        from_epoch_micros(unix_micros(f"window.{bound}")).alias(f"window_{bound}")
        for bound in ("start", "end")
    )
    return (
        payments.groupBy(window("instant", width, slide), "processor_type")
        .agg(
            count("*").alias("auths"),
            count_if(col("approval_status") == "approved").alias("approved"),
            zeroifnull(F.sum("amount")).cast("decimal(22,2)").alias("amount"),
        )
        .select(start, "processor_type", end, *_METRIC_COLUMNS)
    )


def _sum_window_totals(totals: DataFrame) -> DataFrame:
    sums = [
        F.sum(name).cast(totals.schema[name].dataType).alias(name)
        for name in _METRIC_COLUMNS
    ]
    return totals.groupBy(*_KEY_COLUMNS).agg(*sums)


def _read_totals_and_published(
    spark: SparkSession, output: str
) -> tuple[DataFrame, DataFrame]:
    """Return the complete totals for each window and all published rows."""
    totals = spark.read.schema(WINDOWS_SCHEMA).parquet(
        *list_active_deltas(spark, f"{output}/totals")
    )
    return _sum_window_totals(totals), spark.read.schema(
        PUBLISHED_WINDOWS_SCHEMA
    ).parquet(*list_active_deltas(spark, f"{output}/published"))


def _aggregate_time_literal(rows: DataFrame, agg_expr: Column) -> Column:
    """Collect a timestamp aggregate as a literal, so that filters on it can be pushed down to the table scan."""
    return lit(rows.agg(agg_expr.cast("string")).first()[0]).cast("timestamp_ntz")


def _store_batch(
    batch: DataFrame,
    batch_id: int,
    output: str,
    in_windows: Callable[[DataFrame], DataFrame],
) -> None:
    spark = batch.sparkSession
    load_id = f"batch{batch_id}"
    batch = batch.checkpoint()
    is_window = col("window_end").isNotNull()
    window_end = col("window_end")
    payments = batch.filter(~is_window).select(*_PAYMENT_COLUMNS)
    closed = batch.filter(is_window).select(*_KEY_COLUMNS, *_METRIC_COLUMNS)
    if (
        get_next_version_path(spark, f"{output}/totals", load_id)
        and not payments.isEmpty()
    ):
        new_payments = deduplicate_across_loads(
            payments, f"{output}/seen", load_id, "auth_id", "auth_ts"
        )
        append_delta(
            in_windows(new_payments.withColumn("instant", _event_time_utc())),
            f"{output}/totals",
            _sum_window_totals,
            load_id,
        )

    totals, published = _read_totals_and_published(spark, output)
    max_published_end = _aggregate_time_literal(published, F.max(window_end))
    is_closed = window_end <= greatest(
        max_published_end, _aggregate_time_literal(closed, F.max(window_end))
    )
    # Only windows that this batch updated or closed can differ from their published values.
    is_affected = max_published_end.isNull() | (
        window_end
        > least(max_published_end, _aggregate_time_literal(payments, F.min("auth_ts")))
    )
    reported = published.filter(is_affected).select(*closed.columns).union(closed)
    # A window's count only increases, so it needs a correction if and only if no published row matches its totals.
    corrections = totals.filter(is_closed & is_affected).subtract(reported)

    updates = closed.withColumn("kind", lit("closed")).union(
        corrections.withColumn("kind", lit("correction"))
    )
    updates = updates.withColumn("batch", lit(batch_id).cast("bigint"))
    append_delta(
        updates, f"{output}/published", lambda rows: rows.hint("rebalance"), load_id
    )


def publish_closed_windows(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    width: str = "1 hour",
    slide: str = "15 minutes",
    every: str | None = None,
    batch_bytes: int = 0,
) -> StreamingQuery:
    """Publish each window's totals by processor type when it closes, and a correction whenever more payments arrive.

    Files should arrive in ``received_ts`` order. A delayed file causes more corrections but no data loss.
    If ``batch_bytes`` is not set, the batch size scales with the number of shuffle partitions.
    """
    ensure_checkpoint_dir(spark)
    in_windows = partial(_aggregate_by_window, width=width, slide=slide)
    payments = (
        spark.readStream.schema(CARD_AUTHS_SCHEMA)
        .option("maxBytesPerTrigger", batch_bytes or _default_batch_bytes(spark))
        .parquet(source)
    )
    # Exclude payments dated after their arrival; otherwise a single bad clock would close every window.
    on_time_payments = (
        payments.filter(
            (col("received_ts") - col("auth_ts")).between(timedelta(), ALLOWED_LATENESS)
        )
        .select(*_PAYMENT_COLUMNS, _event_time_utc().alias("instant"))
        # Add a second because Spark also drops rows exactly at the watermark, which could include on-time payments.
        .withWatermark("instant", f"{ALLOWED_LATENESS.seconds + 1} seconds")
        .dropDuplicates(["auth_id", "instant"])
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        payments.select(*_PAYMENT_COLUMNS)
        .unionByName(in_windows(on_time_payments), allowMissingColumns=True)
        .writeStream.foreachBatch(
            lambda batch, batch_id: _store_batch(batch, batch_id, output, in_windows)
        )
        .option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def read_window_outcomes(spark: SparkSession, output: str) -> DataFrame:
    """Return window results by ``kind``: the original ``closed`` row, the latest ``correction``, or still ``open``.

    Corrections hold the window's full totals, not the difference. So do open windows, including late payments.
    """
    totals, published = _read_totals_and_published(spark, output)
    is_closed = (
        col("window_end") <= _aggregate_time_literal(published, F.max("window_end"))
    ).eqNullSafe(True)
    recency_rank = row_number().over(
        Window.partitionBy(*_KEY_COLUMNS, "kind").orderBy(desc("batch"))
    )
    latest = (
        published.withColumn("age", recency_rank)
        .filter(col("age") == 1)
        .drop("age", "batch")
    )
    return latest.unionByName(totals.filter(~is_closed).withColumn("kind", lit("open")))


def stream_window_closing(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    batch_bytes: int = 0,
) -> DataFrame:
    """Replay the payments table in arrival order and return closed hourly windows, corrections and open windows."""
    output = output or new_scratch_path(spark, "window-closing")

    def start_query(source: str, max_bytes: int) -> StreamingQuery:
        return publish_closed_windows(spark, source, output, batch_bytes=max_bytes)

    table_path = f"{data_dir}/card_auths.parquet"
    replay_in_order(
        spark,
        table_path,
        "received_ts",
        f"{output}/replay",
        start_query,
        batch_bytes or _default_batch_bytes(spark),
    )
    return read_window_outcomes(spark, output)
