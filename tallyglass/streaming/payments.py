"""Streaming monitoring of card authorizations: window metrics, decline alerts and fraud flags.

The source is a landing directory of Parquet files. Rows are deduplicated by ``auth_id``.
Each streaming job returns its running query. By default it processes the available data and
stops; ``every="1 minute"`` keeps it running. Either way it resumes from its checkpoint, and
replaying a batch after a restart is idempotent.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    format_string,
    lit,
    sort_array,
    sqrt,
    trunc,
    try_divide,
    unix_date,
    window,
    year,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tallyglass.operators.fraud_rules import backtest_versions, list_rules, match_rules
from tallyglass.operators.models import publish_monthly_rules
from tallyglass.sources.schemas import CARD_AUTHS_SCHEMA
from tallyglass.sources.storage import (
    get_latest_partition_paths,
    glob_paths,
    deduplicate_across_loads,
    get_latest_version_path,
    new_scratch_path,
    get_next_version_path,
)

# Maximum bytes per micro-batch from a file backlog, for jobs where file order does not matter.
BATCH_BYTES = 64 << 30
# A payment is late if it is received more than this long after its event time.
ALLOWED_LATENESS = timedelta(hours=1)
# Length of the trailing baseline window in days, and the z-score threshold for an alert.
BASELINE_DAYS, ALERT_Z = 7, 3

WINDOWS_SCHEMA = """
    window_start timestamp_ntz, processor_type string, window_end timestamp_ntz,
    auths bigint, approved bigint, amount decimal(22,2)
"""
DAILY_FAILURES_SCHEMA = "processor string, day date, auths bigint, failed bigint"
ALERTS_SCHEMA = "processor string, day date, auths bigint, rate double, baseline_rate double, z double, alert boolean"
FLAGS_SCHEMA = (
    "auth_id bigint, merchant_id bigint, rule_ids array<string>, top_confidence double"
)
MINED_FLAGS_SCHEMA = """
    auth_id bigint, model_version string, rule_id string, conditions array<string>, support bigint, confidence double
"""


def track_window_metrics(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    width: str = "1 hour",
    slide: str = "15 minutes",
    every: str | None = None,
) -> StreamingQuery:
    """Maintain counts and amounts per processor type and sliding ``auth_ts`` window in the versioned table ``windows``.

    Files may arrive in any order: rows are deduplicated against the ``seen`` table, with no watermark
    or streaming state. Late payments are routed to the ``late`` table, and the
    JSON table ``arrivals`` reports each batch's ``new_rows`` and ``late_rows``.
    """
    auths = (
        spark.readStream.schema(CARD_AUTHS_SCHEMA)
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .parquet(source)
        .select(
            "auth_id",
            "auth_ts",
            "received_ts",
            "processor_type",
            "approval_status",
            "amount",
        )
    )
    is_late = col("received_ts") - col("auth_ts") > ALLOWED_LATENESS

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if version_path := get_next_version_path(
            spark, f"{output}/windows", f"batch{batch_id}"
        ):
            new_auths = deduplicate_across_loads(
                batch, f"{output}/seen", f"batch{batch_id}", "auth_id", "auth_ts"
            )
            new_auths.filter(is_late).write.mode("overwrite").parquet(
                f"{output}/late/batch={batch_id}"
            )
            arrival_counts = new_auths.agg(
                count("*").alias("new_rows"), count_if(is_late).alias("late_rows")
            )
            arrival_counts.write.mode("overwrite").json(
                f"{output}/arrivals/batch={batch_id}"
            )

            increments = (
                new_auths.filter(~is_late)
                .withColumn("window", window("auth_ts", width, slide))
                .select(
                    col("window.start").alias("window_start"),
                    "processor_type",
                    col("window.end").alias("window_end"),
                    lit(1).alias("auths"),
                    col("approval_status")
                    .eqNullSafe("approved")
                    .cast("int")
                    .alias("approved"),
                    zeroifnull("amount").alias("amount"),
                )
            )
            month = trunc(col("window_start").cast("date"), "month")
            affected_months = increments.agg(collect_set(month)).first()[0]
            windows = (
                spark.read.schema(WINDOWS_SCHEMA)
                .parquet(
                    *get_latest_partition_paths(
                        spark, f"{output}/windows", affected_months
                    )
                )
                .unionByName(increments)
                .groupBy("window_start", "processor_type", "window_end")
                .agg(
                    F.sum("auths").alias("auths"),
                    F.sum("approved").alias("approved"),
                    F.sum("amount").cast("decimal(22,2)").alias("amount"),
                )
                .withColumn("month", month)
            )
            windows.repartition("month").write.partitionBy("month").parquet(
                version_path
            )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        auths.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def stream_window_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the payment table into hourly windows per processor type, and return all windows, including open ones."""
    output = output or new_scratch_path(spark, "window-metrics")
    # The braces make the path a glob pattern, which lets a stream read a single-file table.
    track_window_metrics(
        spark, f"{data_dir}/{{card_auths.parquet}}", output
    ).awaitTermination()
    return spark.read.schema(WINDOWS_SCHEMA).parquet(
        *get_latest_partition_paths(spark, f"{output}/windows")
    )


def track_decline_alerts(
    spark: SparkSession, source: str, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Maintain each processor's daily failure rate in the ``alerts`` table, flagging spikes over the preceding week.

    Rows are counted however late they arrive, so streaming state could never be evicted. Instead, rows are
    deduplicated against the ``seen`` table, which assigns each payment to the first batch that contains it.
    """
    daily_table = f"{output}/daily"
    auths = (
        spark.readStream.schema(CARD_AUTHS_SCHEMA)
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .parquet(source)
        .filter(col("processor").isNotNull() & col("approval_status").isNotNull())
        .select(
            "auth_id",
            "processor",
            col("auth_ts").cast("date").alias("day"),
            (col("approval_status") != "approved").cast("int").alias("failed"),
        )
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if version_path := get_next_version_path(
            spark, daily_table, f"batch{batch_id}"
        ):
            new_auths = deduplicate_across_loads(
                batch, f"{output}/seen", f"batch{batch_id}", "auth_id", "day"
            )
            # With one row per processor and day, the table is small enough for every version to be a full snapshot.
            daily_counts = (
                spark.read.schema(DAILY_FAILURES_SCHEMA)
                .parquet(*filter(None, [get_latest_version_path(spark, daily_table)]))
                .unionByName(
                    new_auths.select(
                        "processor", "day", lit(1).alias("auths"), "failed"
                    )
                )
                .groupBy("processor", "day")
                .agg(F.sum("auths").alias("auths"), F.sum("failed").alias("failed"))
            )
            daily_counts.write.parquet(version_path)

        baseline_window = (
            Window.partitionBy("processor")
            .orderBy(unix_date("day"))
            .rangeBetween(-BASELINE_DAYS, -1)
        )
        rate = col("rate")
        baseline = col("baseline_rate")
        alerts = (
            spark.read.schema(DAILY_FAILURES_SCHEMA)
            .parquet(get_latest_version_path(spark, daily_table))
            .withColumn("rate", col("failed") / col("auths"))
            .withColumn(
                "baseline_rate",
                F.sum("failed").over(baseline_window)
                / F.sum("auths").over(baseline_window),
            )
            .withColumn(
                "z",
                try_divide(
                    rate - baseline, sqrt(baseline * (1 - baseline) / col("auths"))
                ),
            )
            .withColumn("alert", (F.round("z", 6) > ALERT_Z).eqNullSafe(True))
            .drop("failed")
        )
        alerts.write.mode("overwrite").parquet(f"{output}/alerts")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        auths.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def stream_decline_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the payment table through the decline alert job, and return the alert table."""
    output = output or new_scratch_path(spark, "decline-alerts")
    track_decline_alerts(
        spark, f"{data_dir}/{{card_auths.parquet}}", output
    ).awaitTermination()
    return spark.read.schema(ALERTS_SCHEMA).parquet(
        *glob_paths(spark, f"{output}/alerts")
    )


def flag_fraud(
    spark: SparkSession,
    source: str,
    rules: str,
    output: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Append to ``flags`` each authorization that matches a rule from the latest model version at startup."""
    all_rules = spark.read.parquet(rules)
    latest_rules = all_rules.filter(
        col("model_version") == all_rules.agg(F.max("model_version")).first()[0]
    )
    auths = (
        spark.readStream.schema(CARD_AUTHS_SCHEMA)
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .parquet(source)
    )

    def process_batch(matches: DataFrame, _batch_id: int) -> None:
        flags = (
            matches.join(latest_rules.select("rule_id", "confidence"), "rule_id")
            .groupBy("auth_id", "merchant_id")
            .agg(
                sort_array(collect_set("rule_id")).alias("rule_ids"),
                F.max("confidence").alias("top_confidence"),
            )
        )
        if glob_paths(spark, f"{output}/flags"):
            min_id = matches.persist().agg(F.min("auth_id")).first()[0]
            existing = (
                spark.read.schema(FLAGS_SCHEMA)
                .parquet(f"{output}/flags")
                .filter(col("auth_id") >= min_id)
            )
            flags = flags.join(existing, "auth_id", "left_anti")
        flags.write.mode("append").parquet(f"{output}/flags")
        matches.unpersist()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        match_rules(auths, latest_rules, "merchant_id")
        .writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def stream_fraud_flags(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the payment table, apply the latest fraud rules, and return the flagged authorizations."""
    output = output or new_scratch_path(spark, "fraud-flags")
    source = f"{data_dir}/{{card_auths.parquet}}"
    rules_path = f"{data_dir}/fraud_rules.parquet"
    flag_fraud(spark, source, rules_path, output).awaitTermination()
    return spark.read.schema(FLAGS_SCHEMA).parquet(
        *glob_paths(spark, f"{output}/flags")
    )


def _format_model_version(time: str) -> Column:
    return format_string("%04d.%02d", year(time), F.month(time))


def flag_by_monthly_rules(
    spark: SparkSession,
    source: str,
    rules: DataFrame,
    output: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Append to ``flags`` each authorization that matches a mined rule from its month's model version, with that rule.

    Rules are loaded at startup, and the stream fails to start if any of them cannot be parsed.
    """
    auths = (
        spark.readStream.schema(CARD_AUTHS_SCHEMA)
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .parquet(source)
    )

    def process_batch(matches: DataFrame, _batch_id: int) -> None:
        existing = spark.read.schema(MINED_FLAGS_SCHEMA).parquet(
            *glob_paths(spark, f"{output}/flags")
        )
        flags = (
            matches.join(rules, ["model_version", "rule_id"])
            .select(*existing.columns)
            .distinct()
        )
        min_id = flags.persist().agg(F.min("auth_id")).first()[0]
        new_flags = flags.join(
            existing.filter(col("auth_id") >= min_id), "auth_id", "left_anti"
        )
        new_flags.write.mode("append").parquet(f"{output}/flags")
        flags.unpersist()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        match_rules(
            auths,
            rules,
            _format_model_version("auth_ts").alias("model_version"),
            mined=True,
        )
        .writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def mined_rule_rollout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish monthly mined rules with their ``listing`` and ``backtest``, and apply them to the payment stream."""
    output = output or new_scratch_path(spark, "rule-rollout")
    auths = spark.read.parquet(f"{data_dir}/card_auths.parquet")

    rules = publish_monthly_rules(spark, auths, output)
    list_rules(rules).orderBy("place").write.mode("overwrite").parquet(
        f"{output}/listing"
    )
    backtest = backtest_versions(auths, rules, mined=True).filter(
        _format_model_version("month") >= col("model_version")
    )
    backtest.write.mode("overwrite").parquet(f"{output}/backtest")

    flag_by_monthly_rules(
        spark, f"{data_dir}/{{card_auths.parquet}}", rules, output
    ).awaitTermination()
    return spark.read.schema(MINED_FLAGS_SCHEMA).parquet(
        *glob_paths(spark, f"{output}/flags")
    )
