"""Card authorization analytics: breakdowns, trends, anomalies and findings.

Rows with the same ``auth_id`` are duplicates and count once. Each job deduplicates after selecting only
the columns it needs, which keeps that shuffle small. Every window here runs over an aggregate whose
size is bounded by the date range or by a low-cardinality dimension, not by the number of payments.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    exists,
    explode,
    floor,
    format_string,
    get,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    row_number,
    sequence,
    size,
    sqrt,
    stddev_samp,
    struct,
    substring_index,
    to_json,
    trunc,
    try_divide,
    when,
    year,
    zeroifnull,
)
from pyspark.sql.types import (
    AtomicType,
    DateType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tallyglass.functions.text import quoted
from tallyglass.operators.json_files import INVALID, UNSUPPORTED_ROOT, describe_files
from tallyglass.operators.profiles import DATASET_ID_COLUMNS, onboard_dataset
from tallyglass.plans.skew import BROADCAST_ROWS, BROADCAST_SETTING, with_running_totals
from tallyglass.sources.schemas import DIMENSIONS
from tallyglass.sources.storage import (
    ensure_checkpoint_dir,
    escape_partition_value,
    new_scratch_path,
)

AMOUNT_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95, "p99": 0.99}
# Number of rows a task buffers before counting their value pairs.
ROWS_PER_COUNT_CHUNK = 250_000
# For broadcast sizing, this many ids take as much space as one row of a narrow table.
IDS_PER_ROW = 30

# Outcome column used to generate hypotheses for each standard dataset.
OUTCOME_COLUMNS = {"risk_customers": "churned", "card_auths": "is_fraud"}

# Significance threshold in standard errors. Smaller deviations may be chance, given how many slices are searched.
SIGNIFICANT_DEVIATION = 4
# Recommendations for slices with a low approval rate, keyed by dimension name prefix.
RECOMMENDATIONS = {
    "verification": "Review the verification flow, and offer another method when one fails.",
    "processor": "Raise the failures with the processor, and route traffic to a better one meanwhile.",
    "issuer": "Take up the decline reasons with the issuers concerned.",
    "merchant": "Review these merchants' risk settings and the quality of the data that they send.",
    "cross_border": "Consider local acquiring for the busiest corridors.",
    "": "Break this slice down by decline message to find what drives its failures.",
}


def amount_share_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum amounts by approval status and cross-border flag, with their shares of the status total and grand total."""
    auths = spark.read.parquet(f"{data_dir}/card_auths.parquet")

    amount = col("amount").cast("double")
    status_total = (
        F.sum("amount").over(Window.partitionBy("approval_status")).cast("double")
    )
    grand_total = F.sum("amount").over(Window.partitionBy()).cast("double")
    return (
        auths.select("auth_id", "approval_status", "cross_border", "amount")
        .distinct()
        .groupBy("approval_status", "cross_border")
        .agg(
            count("*").alias("auths"),
            zeroifnull(F.sum("amount")).cast("decimal(22,2)").alias("amount"),
        )
        .withColumn("share_of_status", try_divide(amount, status_total))
        .withColumn("share_of_total", try_divide(amount, grand_total))
    )


def amount_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    by: str = "merchant_category",
    quantiles: Mapping[str, float] = AMOUNT_QUANTILES,
) -> DataFrame:
    """Compute exact amount quantiles per category: the value at position p * (n - 1), interpolated linearly.

    ``percentile`` would collect all of a category's amounts in one task. Instead, this counts rows per
    distinct amount and uses the cumulative counts to find the amount at each position.
    """
    ensure_checkpoint_dir(spark)
    auths = spark.read.parquet(f"{data_dir}/card_auths.parquet")
    amount_counts = (
        auths.filter(col("amount").isNotNull())
        .select("auth_id", by, "amount")
        .distinct()
        .groupBy(by, "amount")
        .count()
        .checkpoint()
    )

    quantile_columns = []
    for name, p in quantiles.items():
        position = (col("through_total") - 1) * p
        lower = F.min(when(col("through") > floor(position), col("amount")))
        upper = F.min(when(col("through") > ceil(position), col("amount")))
        quantile_columns.append(
            least(lower + (upper - lower) * (position - floor(position)), upper).alias(
                name
            )
        )
    return (
        with_running_totals(amount_counts, [by], ["amount"], through=col("count"))
        .groupBy(by, "through_total")
        .agg(*quantile_columns)
        .withColumnRenamed("through_total", "auths")
    )


def verification_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate decline messages against verification status for each verification method."""
    auths = spark.read.parquet(f"{data_dir}/card_auths.parquet")

    status = col("verification_status")
    return (
        auths.filter(col("decline_message").isNotNull())
        .select("auth_id", "verification_method", "decline_message", status)
        .distinct()
        .groupBy("verification_method", "decline_message")
        .agg(
            count_if(status == "passed").alias("passed"),
            count_if(status == "failed").alias("failed"),
            count_if(status.isNull() | ~status.isin("passed", "failed")).alias("other"),
            count("*").alias("auths"),
        )
        .withColumn("passed_share", col("passed") / col("auths"))
        .withColumn("failed_share", col("failed") / col("auths"))
    )


def without_copies(auths: DataFrame) -> DataFrame:
    """Deduplicate a wide table to one row per ``auth_id``, without shuffling rows that are already unique.

    Duplicate ids are found from that column alone. If there are too many to broadcast, all rows are shuffled.
    """
    spark = auths.sparkSession
    ensure_checkpoint_dir(spark)
    duplicate_ids = (
        auths.groupBy("auth_id")
        .count()
        .filter(col("count") > 1)
        .select("auth_id")
        .checkpoint()
    )
    if duplicate_ids.count() > IDS_PER_ROW * int(
        spark.conf.get(BROADCAST_SETTING, BROADCAST_ROWS)
    ):
        return auths.distinct()
    duplicates = auths.join(broadcast(duplicate_ids), "auth_id", "left_semi")
    return auths.join(broadcast(duplicate_ids), "auth_id", "left_anti").unionByName(
        duplicates.distinct()
    )


def count_value_pairs(rows: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Count ``auths`` and ``approved`` for each value combination of each pair of string columns, including nulls.

    Grouping sets would copy and hash every row once for each of roughly 200 pairs. Instead, each task
    dictionary-encodes its columns once and counts each pair with one vectorized operation; Spark sums the
    partial counts.
    """
    column_names = sorted({name for pair in pairs for name in pair})

    def count_chunk(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = pa.concat_batches(batches)
        approved = batch["approved"].to_numpy(zero_copy_only=False)
        encoded = {
            name: batch[name].dictionary_encode(null_encoding="encode")
            for name in column_names
        }
        for pair_index, (name_a, name_b) in enumerate(pairs):
            a, b = encoded[name_a], encoded[name_b]
            cardinality_b = len(b.dictionary)
            bin_indices = (
                a.indices.to_numpy().astype(np.int64) * cardinality_b
                + b.indices.to_numpy()
            )
            if len(a.dictionary) * cardinality_b <= len(batch):
                cell_ids = np.arange(len(a.dictionary) * cardinality_b)
            else:
                cell_ids, bin_indices = np.unique(bin_indices, return_inverse=True)
            counts = np.bincount(
                2 * bin_indices + approved, minlength=2 * len(cell_ids)
            ).reshape(-1, 2)
            is_observed = counts.any(axis=1)
            columns = {
                "pair_no": np.full(is_observed.sum(), pair_index, np.int32),
                "value_a": a.dictionary.take(cell_ids[is_observed] // cardinality_b),
                "value_b": b.dictionary.take(cell_ids[is_observed] % cardinality_b),
                "auths": counts[is_observed].sum(axis=1),
                "approved": counts[is_observed, 1],
            }
            yield pa.record_batch(columns)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= ROWS_PER_COUNT_CHUNK:
                yield from count_chunk(buffer)
                buffer = []
        if buffer:
            yield from count_chunk(buffer)

    return (
        rows.select(*column_names, "approved")
        .mapInArrow(
            count_partition,
            "pair_no int, value_a string, value_b string, auths bigint, approved bigint",
        )
        .groupBy("pair_no", "value_a", "value_b")
        .agg(F.sum("auths").alias("auths"), F.sum("approved").alias("approved"))
        .select(
            get(lit([name for name, _ in pairs]), "pair_no").alias("column_a"),
            "value_a",
            get(lit([name for _, name in pairs]), "pair_no").alias("column_b"),
            "value_b",
            "auths",
            "approved",
        )
    )


def approval_rates(
    spark: SparkSession, data_dir: str, *, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Compute the approval rate overall, by each dimension, and by each pair of dimensions."""
    decided_auths = (
        spark.read.parquet(f"{data_dir}/card_auths.parquet")
        .filter(col("approval_status").isNotNull())
        .select(
            "auth_id",
            *dimensions,
            (col("approval_status") == "approved").alias("approved"),
        )
        .transform(without_copies)
        # Pairing a dimension with this constant column gives its marginal totals.
        .withColumn("all", lit(None).cast("string"))
    )
    return (
        count_value_pairs(
            decided_auths, [*combinations([*dimensions, "all"], 2), ("all", "all")]
        )
        .withColumnsRenamed({"column_a": "dim_a", "column_b": "dim_b"})
        .withColumn("rate", col("approved") / col("auths"))
    )


def dimension_associations(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = (*DIMENSIONS, "approval_status"),
) -> DataFrame:
    """Compute chi-square and Cramer's V for each pair of categorical columns, treating null as its own category."""
    auths = without_copies(
        spark.read.parquet(f"{data_dir}/card_auths.parquet").select("auth_id", *columns)
    )
    counts = count_value_pairs(
        auths.withColumn("approved", lit(False)), list(combinations(sorted(columns), 2))
    )

    pair_keys = ["column_a", "column_b"]
    return (
        counts.repartition(*pair_keys)
        .withColumn(
            "share_a",
            col("auths")
            / F.sum("auths").over(Window.partitionBy(*pair_keys, "value_a")),
        )
        .withColumn(
            "share_b",
            col("auths")
            / F.sum("auths").over(Window.partitionBy(*pair_keys, "value_b")),
        )
        .groupBy(*pair_keys)
        .agg(
            F.sum("auths").alias("n"),
            # Each value's shares add up to 1, so the total is the number of distinct values.
            F.round(F.sum("share_a")).cast("long").alias("values_a"),
            F.round(F.sum("share_b")).cast("long").alias("values_b"),
            # Chi-square divided by n, in a form where unobserved combinations contribute zero.
            greatest(F.sum(col("share_a") * col("share_b")) - 1, lit(0.0)).alias(
                "phi_squared"
            ),
        )
        .select(
            *pair_keys,
            "values_a",
            "values_b",
            (col("n") * col("phi_squared")).alias("chi_square"),
            sqrt(try_divide("phi_squared", least("values_a", "values_b") - 1)).alias(
                "cramers_v"
            ),
        )
    )


def approval_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    by: str = "merchant_id",
    moving_months: int = 3,
) -> DataFrame:
    """Compute each merchant's monthly approval rate, change from the previous calendar month, and moving average."""
    auths = spark.read.parquet(f"{data_dir}/card_auths.parquet")

    month = trunc(col("auth_ts").cast("date"), "month").alias("month")
    month_window = Window.partitionBy(by).orderBy(year("month") * 12 + F.month("month"))
    return (
        auths.filter(col("approval_status").isNotNull())
        .select(
            "auth_id",
            by,
            month,
            (col("approval_status") == "approved").alias("approved"),
        )
        .distinct()
        .groupBy(by, "month")
        .agg(
            count("*").alias("auths"), (count_if("approved") / count("*")).alias("rate")
        )
        .select(
            "*",
            (col("rate") - F.max("rate").over(month_window.rangeBetween(-1, -1))).alias(
                "rate_change"
            ),
            avg("rate")
            .over(month_window.rangeBetween(1 - moving_months, 0))
            .alias("moving_rate"),
        )
    )


def volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    by: str = "merchant_category",
    z_limit: float = 3.0,
) -> DataFrame:
    """Flag anomalous daily payment counts per category by z-score, zero-filling over the table's full date range."""
    auths = spark.read.parquet(f"{data_dir}/card_auths.parquet").withColumn(
        "day", col("auth_ts").cast("date")
    )

    window = Window.partitionBy(by)
    z_score = try_divide(
        col("auths") - avg("auths").over(window), stddev_samp("auths").over(window)
    )
    return (
        auths.select("auth_id", by, "day")
        .distinct()
        .groupBy(by, "day")
        .count()
        .groupBy(by)
        .agg(map_from_entries(collect_list(struct("day", "count"))).alias("counts"))
        .withColumn(
            "calendar", auths.select(sequence(F.min("day"), F.max("day"))).scalar()
        )
        .withColumn("day", explode("calendar"))
        .select(by, "day", zeroifnull(col("counts")[col("day")]).alias("auths"))
        .withColumn("z", z_score)
        .withColumn("anomaly", (F.round(F.abs("z"), 6) > z_limit).eqNullSafe(True))
    )


def cross_border_declines(
    spark: SparkSession, data_dir: str, *, by: str = "merchant_category"
) -> DataFrame:
    """Rank categories by the failure rate of their cross-border payments minus that of their other payments."""
    auths = spark.read.parquet(f"{data_dir}/card_auths.parquet")

    is_cross_border = col("inside")
    failed = col("failed")
    rank_window = Window.orderBy(
        F.round("difference", 9).desc_nulls_last(), asc_nulls_last(by)
    )
    return (
        auths.filter(col("approval_status").isNotNull())
        .select(
            "auth_id",
            by,
            col("cross_border").eqNullSafe("Yes").alias("inside"),
            (col("approval_status") != "approved").cast("int").alias("failed"),
        )
        .distinct()
        .groupBy(by)
        .agg(
            count_if(is_cross_border).alias("inside_auths"),
            count_if(~is_cross_border).alias("outside_auths"),
            avg(when(is_cross_border, failed)).alias("inside_rate"),
            avg(when(~is_cross_border, failed)).alias("outside_rate"),
        )
        .withColumn("difference", col("inside_rate") - col("outside_rate"))
        .withColumn("place", row_number().over(rank_window))
    )


def _store_top_slices(
    slices: DataFrame, library: str, dataset: str, subject: str, outcome: str, k: int
) -> DataFrame:
    """Overwrite a dataset's partition of the library's ``insights`` table with its top ``k`` slices and return them.

    ``slices`` must have ``column_name``, ``value``, ``row_count``, ``rate`` and ``overall_rate``. Slices are
    ranked by ``abs(rate - overall_rate) * sqrt(row_count)``.
    """
    rate = col("rate")
    overall_rate = col("overall_rate")
    sort_order = [F.round("score", 9).desc(), "column_name", asc_nulls_last("value")]
    hypothesis = format_string(
        "%s whose %s is %s %s %s usual: %.1f%% of %d, against %.1f%% overall.",
        lit(subject),
        "column_name",
        coalesce(concat(lit("'"), "value", lit("'")), lit("missing (null)")),
        lit(outcome),
        when(rate > overall_rate, "more often than")
        .when(rate < overall_rate, "less often than")
        .otherwise("as often as"),
        rate * 100,
        "row_count",
        overall_rate * 100,
    )
    findings = (
        slices.select("column_name", "value", "row_count", "rate", "overall_rate")
        .withColumn("score", F.abs(rate - overall_rate) * sqrt("row_count"))
        .orderBy(*sort_order)
        .limit(k)
        .select(
            row_number().over(Window.orderBy(*sort_order)).alias("place"),
            "*",
            hypothesis.alias("hypothesis"),
        )
    )
    partition_path = f"{library}/insights/dataset={escape_partition_value(dataset)}"
    findings.write.mode("overwrite").parquet(partition_path)
    return slices.sparkSession.read.schema(findings.schema).parquet(partition_path)


def top_findings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    dataset: str = "card_auths",
    k: int = 10,
) -> DataFrame:
    """Find the ``k`` dimension values whose approval rate deviates most from the overall rate, weighted by size.

    The results overwrite the dataset's hypotheses in the library's ``insights`` table.
    """
    auths = spark.read.parquet(f"{data_dir}/{dataset}.parquet")

    window = Window.partitionBy("column_name")
    slices = (
        auths.filter(col("approval_status").isNotNull())
        .select(
            "auth_id",
            *DIMENSIONS,
            (col("approval_status") == "approved").alias("approved"),
        )
        .transform(without_copies)
        .unpivot("approved", list(DIMENSIONS), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("row_count"), count_if("approved").alias("approved"))
        .withColumn("rate", col("approved") / col("row_count"))
        .withColumn(
            "overall_rate",
            F.sum("approved").over(window) / F.sum("row_count").over(window),
        )
    )
    library = output or new_scratch_path(spark, "library")
    findings = _store_top_slices(
        slices, library, dataset, "Payments", "are approved", k
    )
    return findings.withColumnsRenamed(
        {"column_name": "dimension", "row_count": "auths"}
    )


def onboard_with_hypotheses(
    spark: SparkSession,
    upload: str,
    name: str,
    key: str,
    outcome: str,
    library: str,
    *,
    k: int = 10,
) -> DataFrame:
    """Onboard any Parquet dataset and store the top ``k`` slices of the onboarded copy for a boolean outcome.

    Every row with a non-null outcome counts, including duplicates. Strings and booleans are sliced by value, dates
    and timestamps by month, and numbers by exact quartile, with nulls and non-finite numbers in a separate slice.
    Nested columns and columns whose name ends in ``_id`` are excluded.
    """
    if dict(spark.read.parquet(upload).dtypes).get(outcome) != "boolean":
        raise ValueError(f"dataset {name} has no true-or-false column {outcome}")
    ensure_checkpoint_dir(spark)
    registered = onboard_dataset(
        spark, upload, name, key, library, ids=DATASET_ID_COLUMNS.get(name, ())
    )
    rows = spark.read.parquet(registered.first().location).filter(
        col(quoted(outcome)).isNotNull()
    )

    def to_struct(field: StructField) -> Column:
        column = col(quoted(field.name))
        value = lit(None)
        number = lit(None)
        if isinstance(field.dataType, NumericType):
            number = when(F.abs(column.cast("double")) < math.inf, column)
        elif isinstance(field.dataType, (DateType, TimestampType, TimestampNTZType)):
            value = substring_index(column.cast("date").cast("string"), "-", 2)
        else:
            value = column
        exprs = {
            "column_name": lit(field.name),
            "value": value.cast("string"),
            "number": number.cast("double"),
        }
        return struct(*[expr.alias(alias) for alias, expr in exprs.items()])

    fields = [
        field
        for field in rows.schema
        if field.name != outcome
        and not field.name.endswith("_id")
        and isinstance(field.dataType, AtomicType)
    ]
    structs = array(*map(to_struct, fields)).cast(
        "array<struct<column_name string, value string, number double>>"
    )
    counts = (
        rows.select(col(quoted(outcome)).alias("outcome"), inline(structs))
        .groupBy("column_name", "value", "number")
        .agg(count("*").alias("rows"), count_if("outcome").alias("positives"))
        .checkpoint()
    )

    # A number exceeds the nth quartile boundary exactly when at least n/4 of the column's values are below it.
    ranked = with_running_totals(
        counts.filter(col("number").isNotNull()),
        ["column_name"],
        ["number"],
        upto=col("rows"),
    )
    rows_below = col("upto") - col("rows")
    quartile_index = sum(
        (4 * rows_below >= n * col("upto_total")).cast("int") for n in (1, 2, 3)
    )
    slices = (
        ranked.withColumn("value", concat(lit("Q"), quartile_index + 1))
        .select(*counts.columns)
        .unionByName(counts.filter(col("number").isNull()))
        .groupBy("column_name", "value")
        .agg(
            F.sum("rows").alias("row_count"),
            (F.sum("positives") / F.sum("rows")).alias("rate"),
        )
        .withColumn(
            "overall_rate", counts.select(F.sum("positives") / F.sum("rows")).scalar()
        )
    )
    findings = _store_top_slices(slices, library, name, "Rows", f"have {outcome}", k)
    return findings.select(lit(name).alias("dataset"), "*")


def dataset_hypotheses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Onboard the customer and payment datasets and store the top ten hypotheses each for churn and fraud."""
    library = output or new_scratch_path(spark, "library")
    customer_findings, payment_findings = (
        onboard_with_hypotheses(
            spark,
            f"{data_dir}/{name}.parquet",
            name,
            DATASET_ID_COLUMNS[name][0],
            outcome,
            library,
        )
        for name, outcome in OUTCOME_COLUMNS.items()
    )
    return customer_findings.unionByName(payment_findings)


def insight_narratives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store an explanation and a recommendation for each payment finding and for each uploaded JSON file.

    All text is templated from computed metrics. The results overwrite the library's ``narratives`` table.
    """
    library = output or new_scratch_path(spark, "library")
    findings = top_findings(spark, data_dir, library)
    file_profiles = describe_files(
        spark.read.parquet(f"{data_dir}/json_files.parquet").select("file_id", "body")
    )

    overall_rate = col("overall_rate")
    rate_diff = col("rate") - col("overall_rate")
    z_score = zeroifnull(try_divide("score", sqrt(overall_rate * (1 - overall_rate))))
    recommendation = coalesce(
        *[
            when(col("dimension").startswith(prefix), text)
            for prefix, text in RECOMMENDATIONS.items()
        ]
    )
    finding_narratives = findings.select(
        lit("card_auths").alias("dataset"),
        concat_ws("=", "dimension", "value").alias("subject"),
        format_string(
            "%s That is about %.0f approvals %s than the overall rate would give, or %.1f standard errors.",
            "hypothesis",
            F.abs(rate_diff) * col("auths"),
            when(rate_diff < 0, "fewer").otherwise("more"),
            z_score,
        ).alias("explanation"),
        when(
            z_score < SIGNIFICANT_DEVIATION,
            "Gather more payments before acting: this may be chance.",
        )
        .when(
            rate_diff > 0,
            "Find out what this slice does well, and whether other payments could do the same.",
        )
        .otherwise(recommendation)
        .alias("recommendation"),
    )

    status = col("status")
    record_count = col("records")
    has_missing_keys = size("missing_keys") > 0
    has_mixed_types = size("inconsistent_keys") > 0
    mixed_type_keys = to_json("inconsistent_keys")
    structure_summary = concat_ws(
        " ",
        format_string("The root is a %s of %d records", "root_type", record_count),
        format_string(
            "(%s) with %d key paths.",
            array_join("record_types", ", "),
            size("unique_keys"),
        ),
        when(
            has_missing_keys,
            format_string("Some records lack %s.", to_json("missing_keys")),
        ),
        when(has_mixed_types, format_string("The type of %s varies.", mixed_type_keys)),
    )
    has_nested_arrays = exists("unique_keys", lambda path: path.rlike(r"(?s).\[\]"))
    recommended_steps = concat_ws(
        " ",
        when(
            has_mixed_types,
            format_string(
                "Agree on one type for %s, or read them as text.", mixed_type_keys
            ),
        ),
        when(has_missing_keys, "Declare the keys that some records lack as nullable."),
        when(has_nested_arrays, "Explode the inner arrays into tables of their own."),
    )
    file_narratives = file_profiles.select(
        lit("json_files").alias("dataset"),
        col("file_id").cast("string").alias("subject"),
        when(status == INVALID, "The file is not one valid JSON value.")
        .when(
            status == UNSUPPORTED_ROOT, "The file holds a single scalar and no records."
        )
        .when(record_count == 0, "The file is valid but holds no records.")
        .otherwise(structure_summary)
        .alias("explanation"),
        when(status == INVALID, "Ask for the file again; it may have been cut off.")
        .when(
            status == UNSUPPORTED_ROOT,
            "Ask the sender for an array or object of records.",
        )
        .when(
            record_count == 0,
            "Check with the sender whether the export was meant to be empty.",
        )
        .when(recommended_steps == "", "Load it as a table as it is.")
        .otherwise(recommended_steps)
        .alias("recommendation"),
    )

    narratives = finding_narratives.unionByName(file_narratives)
    narratives.write.mode("overwrite").parquet(f"{library}/narratives")
    return spark.read.schema(narratives.schema).parquet(f"{library}/narratives")
