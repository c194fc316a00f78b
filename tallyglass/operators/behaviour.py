"""Point-in-time customer and merchant features for payments, and processor routing recommendations.

Rows with the same ``auth_id`` are duplicates and are counted once.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    first,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tallyglass.plans.skew import hot_key_salts, with_running_totals
from tallyglass.sources.storage import ensure_checkpoint_dir, new_scratch_path

DAY = timedelta(hours=24)
MONTH = timedelta(days=30)
# Minimum number of decided authorizations needed to compute a processor's approval rate for a payment segment.
MIN_AUTHS_FOR_RATE = 30


def compute_prior_activity(auths: DataFrame, entity_key: str) -> DataFrame:
    """Aggregate activity per ``entity_key`` strictly before each authorization: all time, last day and last 30 days.

    A sliding window would hold a large merchant's whole month in one task. Instead, each authorization emits
    a positive delta when it occurs and a negative delta when it leaves a window. Running totals of these
    deltas can be partitioned at any point. ``arrivals`` counts all earlier authorizations.
    """

    def make_event(
        delay: timedelta, total_delta: int, day_delta: int, month_delta: int
    ) -> Column:
        return struct(
            (col("auth_ts") + delay).alias("time"),
            lit(any((total_delta, day_delta, month_delta))).alias("is_change"),
            lit(total_delta).alias("arriving"),
            lit(day_delta).alias("in_day"),
            lit(month_delta).alias("in_month"),
        )

    # Lookups sort before deltas with the same timestamp, so they exclude ties and include the window's lower bound.
    lookup_event = make_event(timedelta(), 0, 0, 0)
    arrival_event = make_event(timedelta(), 1, 1, 1)
    events = array(
        lookup_event,
        arrival_event,
        make_event(DAY, 0, -1, 0),
        make_event(MONTH, 0, 0, -1),
    )
    timeline = auths.filter(col(entity_key).isNotNull()).select(
        entity_key, "auth_id", "amount", inline(events)
    )
    totals = with_running_totals(
        timeline,
        [entity_key],
        ["time", "is_change", "auth_id"],
        arrivals=col("arriving"),
        auths_24h=col("in_day"),
        auths_30d=col("in_month"),
        amounts_30d=when(col("amount").isNotNull(), col("in_month")).otherwise(0),
        sum_30d=zeroifnull("amount") * col("in_month"),
    )
    return totals.filter(~col("is_change")).select(
        "auth_id",
        "arrivals",
        "auths_24h",
        "auths_30d",
        try_divide(col("sum_30d").cast("double"), "amounts_30d").alias(
            "mean_amount_30d"
        ),
    )


def cardholder_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time customer and merchant features for each payment.

    Both get velocity and mean amount; customers also get recency and a first-visit flag. Authorizations with
    the same timestamp are excluded from each other's history. Customer features are null for guests.
    """
    ensure_checkpoint_dir(spark)
    auths = (
        spark.read.parquet(f"{data_dir}/card_auths.parquet")
        .select("auth_id", "auth_ts", "cust_xref_id", "merchant_id", "amount")
        .distinct()
        .checkpoint()
    )
    merchant_activity = compute_prior_activity(auths, "merchant_id").select(
        "auth_id",
        col("auths_30d").alias("merchant_auths_30d"),
        col("mean_amount_30d").alias("merchant_mean_amount_30d"),
    )
    customer_activity = (
        compute_prior_activity(auths, "cust_xref_id")
        .join(auths.drop("amount"), "auth_id")
        .checkpoint()
    )

    # A payment's previous timestamp is the one at which the customer's cumulative count equals its `arrivals`.
    cumulative_counts = customer_activity.groupBy(
        "cust_xref_id", col("auth_ts").alias("last_ts")
    ).agg((F.max("arrivals") + count("*")).alias("arrivals"))
    first_visits = customer_activity.groupBy("cust_xref_id", "merchant_id").agg(
        F.min("auth_ts").alias("first_visit_ts")
    )
    enriched = customer_activity
    for lookup, keys in (
        (cumulative_counts, ["cust_xref_id", "arrivals"]),
        (first_visits, ["cust_xref_id", "merchant_id"]),
    ):
        salt, all_salts = hot_key_salts(customer_activity, keys)
        enriched = enriched.withColumn("salt", salt).join(
            lookup.withColumn("salt", all_salts), [*keys, "salt"], "left"
        )

    return merchant_activity.join(enriched, "auth_id", "left").select(
        "auth_id",
        "auths_24h",
        "auths_30d",
        "mean_amount_30d",
        (col("auth_ts") - col("last_ts"))
        .cast("decimal(20,6)")
        .cast("double")
        .alias("seconds_since_last"),
        (col("auth_ts") == col("first_visit_ts")).alias("new_merchant"),
        "merchant_auths_30d",
        "merchant_mean_amount_30d",
    )


def approval_opportunities(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the ``recommendations`` table with the merchant traffic that another processor would approve more.

    Payments are segmented by merchant category and cross-border flag, including nulls. Within each segment,
    processors are ranked by approval rate across all merchants, with ties broken by name.
    """
    ensure_checkpoint_dir(spark)
    table_path = f"{output or new_scratch_path(spark, 'routing')}/recommendations"
    segment_columns = ["merchant_category", "cross_border"]
    traffic = (
        spark.read.parquet(f"{data_dir}/card_auths.parquet")
        .filter(col("approval_status").isNotNull() & col("processor").isNotNull())
        .withColumn("ok", col("approval_status") == "approved")
        .select("auth_id", "merchant_id", *segment_columns, "processor", "amount", "ok")
        .distinct()
        .groupBy("merchant_id", struct(*segment_columns).alias("kind"), "processor")
        .agg(
            count("*").alias("auths"),
            count_if("ok").alias("approved"),
            F.sum(greatest("amount", lit(0))).alias("amount"),
        )
        .checkpoint()
    )

    # The window runs over aggregated data, with one row per segment and processor.
    ranking_window = Window.partitionBy("kind").orderBy(
        desc("current_rate"), "processor"
    )
    suboptimal_rates = (
        traffic.groupBy("kind", "processor")
        .agg(
            F.sum("auths").alias("decided"),
            (F.sum("approved") / F.sum("auths")).alias("current_rate"),
        )
        .filter(col("decided") >= MIN_AUTHS_FOR_RATE)
        .withColumn("best_processor", first("processor").over(ranking_window))
        .withColumn("best_rate", first("current_rate").over(ranking_window))
        .filter(col("current_rate") < col("best_rate"))
    )

    salt, all_salts = hot_key_salts(traffic, ["kind", "processor"])
    rate_uplift = col("best_rate") - col("current_rate")
    recommendations = (
        traffic.withColumn("salt", salt)
        .join(
            suboptimal_rates.withColumn("salt", all_salts),
            ["kind", "processor", "salt"],
        )
        .select(
            "merchant_id",
            "kind.*",
            "processor",
            "auths",
            "current_rate",
            "best_processor",
            "best_rate",
            (col("auths") * rate_uplift).alias("extra_approvals"),
            (rate_uplift * col("amount").cast("double")).alias("extra_amount"),
        )
    )
    recommendations.write.mode("overwrite").parquet(table_path)
    return spark.read.schema(recommendations.schema).parquet(table_path)
