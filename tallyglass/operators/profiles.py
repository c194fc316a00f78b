"""Dataset profiling: column metrics, distributions, correlations, sketches and onboarding.

Profiles include every row, without deduplication. Wide tables are unpivoted to one row per cell, so that a
few aggregates cover any number of columns; partial aggregation reduces the cells before a shuffle.

Onboarded datasets share a *library* directory. Its ``metrics``, ``documents`` and ``registry`` tables
are partitioned by dataset, so a job overwrites only its own dataset's partition.
"""

import math
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    covar_pop,
    desc,
    explode,
    floor,
    format_string,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    map_from_entries,
    posexplode_outer,
    row_number,
    sequence,
    signum,
    spark_partition_id,
    sqrt,
    stddev_pop,
    stddev_samp,
    struct,
    substring_index,
    trunc,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tallyglass.functions.text import quoted
from tallyglass.sources.schemas import AUTH_ID_COLUMNS, CUSTOMER_ID_COLUMNS, MEASURES
from tallyglass.sources.storage import (
    validate_no_path_overlap,
    ensure_checkpoint_dir,
    escape_partition_value,
    sample_input_files,
    resolve_table_location,
    new_scratch_path,
)

# Identifier columns of each standard dataset, with the key column first.
DATASET_ID_COLUMNS = {
    "card_auths": AUTH_ID_COLUMNS,
    "risk_customers": CUSTOMER_ID_COLUMNS,
    "bureau_customers": CUSTOMER_ID_COLUMNS,
}

# Maps each documented metric to its source column and its label in generated sentences.
DOCUMENTED_METRICS = {
    "rows": ("row_count", "number of rows"),
    "nulls": ("nulls", "number of nulls"),
    "distinct": ("distinct_values", "number of distinct values"),
    "min": ("min_value", "least value (min)"),
    "max": ("max_value", "greatest value (max)"),
    "mean": ("mean", "mean"),
    "stddev": ("stddev", "standard deviation (stddev)"),
}

# A variance this small relative to its sum of squares has lost too much precision to cancellation.
MIN_RELATIVE_VARIANCE = 1e-4
# 2^14 registers give distinct counts a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# A KLL sketch of this size has a rank error within 0.04% at 99% confidence.
QUANTILE_SKETCH_SIZE = 8192
# A frequent-items sketch with m counters has an error below 4 / m of the row count.
COUNTERS_PER_ERROR = 8


def compute_column_metrics(table: DataFrame, ids: Collection[str] = ()) -> DataFrame:
    """Compute row, null and exact distinct counts per column, plus min, max, mean and stddev where the type allows.

    ``ids`` lists numeric identifier columns, which are excluded from min, max, mean and stddev.
    """
    columns_by_type = defaultdict(list)
    for field in table.schema:
        columns_by_type[field.dataType].append(quoted(field.name))

    # Unpivot columns of the same type together so that values are compared without casting.
    count_dfs = []
    for data_type, column_names in columns_by_type.items():
        min_text = F.min("value").cast("string")
        max_text = F.max("value").cast("string")
        if isinstance(data_type, (TimestampType, TimestampNTZType)):
            min_text = substring_index(min_text, ".", 1)
            max_text = substring_index(max_text, ".", 1)
        elif not isinstance(data_type, (StringType, BooleanType, DateType)):
            min_text = max_text = lit(None).cast("string")
        count_dfs.append(
            table.unpivot([], column_names, "column_name", "value")
            .groupBy("column_name", "value")
            .count()
            .groupBy("column_name")
            .agg(
                F.sum("count").alias("row_count"),
                F.sum(when(col("value").isNull(), col("count"))).alias("nulls"),
                count("value").alias("distinct_values"),
                min_text.alias("min_text"),
                max_text.alias("max_text"),
            )
        )

    numeric_columns = [
        field.name for field in table.schema if isinstance(field.dataType, NumericType)
    ]
    measure_columns = [quoted(name) for name in numeric_columns if name not in ids]
    numeric_stats_df = (
        # The null column coerces values to double and keeps the unpivot valid when there are no measures.
        table.select(*measure_columns, lit(None).cast("double"))
        .unpivot([], None, "column_name", "value")
        .filter(F.abs("value") < math.inf)
        .groupBy("column_name")
        .agg(
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean"),
            stddev_samp("value").alias("stddev"),
        )
    )

    column_types = pa.table(
        {
            "column_name": table.columns,
            "data_type": [dtype for _, dtype in table.dtypes],
        }
    )
    count_columns = ["row_count", "nulls", "distinct_values"]
    return (
        table.sparkSession.createDataFrame(column_types)
        .join(reduce(DataFrame.unionByName, count_dfs), "column_name", "left")
        .join(numeric_stats_df, "column_name", "left")
        .fillna(0, count_columns)
        .select(
            "column_name",
            "data_type",
            *count_columns,
            "min_value",
            "max_value",
            "mean",
            "stddev",
            "min_text",
            "max_text",
        )
    )


def column_profile(
    spark: SparkSession, data_dir: str, *, table: str = "card_auths"
) -> DataFrame:
    """Compute summary metrics for every column of a table."""
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    return compute_column_metrics(df, DATASET_ID_COLUMNS.get(table, ()))


def build_metric_sentences(metrics_df: DataFrame, dataset: str) -> DataFrame:
    """Build a searchable sentence for each non-null documented metric from ``compute_column_metrics``."""
    metric_structs = [
        struct(
            lit(metric).alias("metric"),
            col(name).cast("double").alias("value"),
            lit(label).alias("words"),
        )
        for metric, (name, label) in DOCUMENTED_METRICS.items()
    ]
    value = col("value")
    is_integer = (value % 1 == 0) & (F.abs(value) < 1e15)
    value_str = when(is_integer, value.try_cast("long").cast("string")).otherwise(
        value.cast("string")
    )
    text = format_string(
        "In dataset %s, the %s of column %s is %s.",
        lit(dataset),
        "words",
        "column_name",
        value_str,
    )
    return (
        metrics_df.select("column_name", inline(array(*metric_structs)))
        .filter(value.isNotNull())
        .select("column_name", "metric", "value", text.alias("text"))
    )


def profile_documents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    datasets: Sequence[str] = ("risk_customers", "bureau_customers"),
) -> DataFrame:
    """Overwrite each dataset's partition of the library's ``documents`` table with its column metric sentences."""
    library = output or new_scratch_path(spark, "library")

    def write_documents(name: str) -> DataFrame:
        df = spark.read.parquet(f"{data_dir}/{name}.parquet")
        documents_df = build_metric_sentences(
            compute_column_metrics(df, DATASET_ID_COLUMNS.get(name, ())), name
        )
        partition_path = f"{library}/documents/dataset={escape_partition_value(name)}"
        documents_df.repartition(1).write.mode("overwrite").parquet(partition_path)
        return (
            spark.read.schema(documents_df.schema)
            .parquet(partition_path)
            .select(lit(name).alias("dataset"), "*")
        )

    # The datasets are independent, so run them concurrently to keep the cluster busy during straggler tasks.
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_documents), name)
            for name in datasets
        ]
    return reduce(DataFrame.unionByName, [future.result() for future in futures])


def onboard_dataset(
    spark: SparkSession,
    upload: str,
    name: str,
    key: str,
    library: str,
    *,
    ids: Sequence[str] = (),
) -> DataFrame:
    """Store an uploaded Parquet dataset with its column metrics and documents, then score and register it.

    The score is the mean of completeness (non-null cell ratio) and key uniqueness. The registry
    row is written last, so a dataset is only listed once all of its outputs exist. A dataset
    may be onboarded again from its own stored copy, in which case that copy is not rewritten.
    """
    uploaded_df = spark.read.parquet(upload)
    if key not in uploaded_df.columns:
        raise ValueError(f"dataset {name} has no key column {key}")
    location = f"{library}/data/{escape_partition_value(name)}"
    partition = f"dataset={escape_partition_value(name)}"
    if resolve_table_location(spark, f"{upload}/") != resolve_table_location(
        spark, location
    ):
        validate_no_path_overlap(
            spark, [location], {f"{upload}/", *sample_input_files(uploaded_df)}
        )
        uploaded_df.write.mode("overwrite").parquet(location)
    stored_df = spark.read.schema(uploaded_df.schema).parquet(location)

    # These tables have only a few rows per column, so write each as a single file.
    metrics_df = compute_column_metrics(stored_df, {key, *ids})
    metrics_df.repartition(1).write.mode("overwrite").parquet(
        f"{library}/metrics/{partition}"
    )
    metrics_df = spark.read.schema(metrics_df.schema).parquet(
        f"{library}/metrics/{partition}"
    )
    build_metric_sentences(metrics_df, name).write.mode("overwrite").parquet(
        f"{library}/documents/{partition}"
    )

    row_count = F.max("row_count")
    null_cells = F.sum("nulls")
    distinct_keys = F.max(when(col("column_name") == key, col("distinct_values")))
    quality_df = metrics_df.agg(
        row_count.alias("row_count"),
        null_cells.alias("null_cells"),
        (1 - try_divide(null_cells, F.sum("row_count"))).alias("completeness"),
        try_divide(distinct_keys, row_count).alias("key_uniqueness"),
    )
    # Unlike distinct(), groupBy() supports map columns, which it compares by their sorted entries.
    distinct_rows = (
        stored_df.groupBy(*map(quoted, stored_df.columns))
        .agg(lit(1))
        .select(count("*"))
        .scalar()
    )
    entry_df = quality_df.select(
        "row_count",
        lit(len(stored_df.columns)).alias("column_count"),
        (col("row_count") - distinct_rows).alias("repeated_rows"),
        "null_cells",
        "completeness",
        "key_uniqueness",
        ((col("completeness") + col("key_uniqueness")) / 2).alias("score"),
        lit(key).alias("key_column"),
        lit(location).alias("location"),
    )
    entry_df.write.mode("overwrite").parquet(f"{library}/registry/{partition}")
    registered_df = spark.read.schema(entry_df.schema).parquet(
        f"{library}/registry/{partition}"
    )
    return registered_df.select(lit(name).alias("dataset"), "*")


def dataset_onboarding(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Onboard the payment table and both customer tables concurrently, and return their registry entries."""
    library = output or new_scratch_path(spark, "library")

    def onboard(name: str) -> DataFrame:
        key, *other_ids = DATASET_ID_COLUMNS[name]
        return onboard_dataset(
            spark, f"{data_dir}/{name}.parquet", name, key, library, ids=other_ids
        )

    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(onboard), name)
            for name in DATASET_ID_COLUMNS
        ]
    return reduce(DataFrame.unionByName, [future.result() for future in futures]).drop(
        "key_column", "location"
    )


def column_histograms(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "card_auths",
    columns: Sequence[str] = MEASURES,
    bins: int = 20,
) -> DataFrame:
    """Count each measure's finite values in equal-width bins between its min and max, including empty bins."""
    values_df = (
        spark.read.parquet(f"{data_dir}/{table}.parquet")
        .select(*[col(quoted(name)).cast("double") for name in columns])
        .unpivot([], None, "column_name", "value")
        .filter(F.abs("value") < math.inf)
    )
    # One row per column, so this is safe to broadcast.
    ranges_df = values_df.groupBy("column_name").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi")
    )

    lo = col("lo")
    hi = col("hi")
    bin_number = col("bin")
    raw_bin = floor(bins * (col("value") - lo) / (hi - lo)) + 1
    return (
        values_df.join(broadcast(ranges_df), "column_name")
        .groupBy(
            "column_name",
            "lo",
            "hi",
            when(lo == hi, 1).otherwise(least(raw_bin, lit(bins))).alias("bin"),
        )
        .count()
        .groupBy("column_name", "lo", "hi")
        .agg(map_from_entries(collect_list(struct("bin", "count"))).alias("counts"))
        .withColumn("bin", explode(sequence(lit(1), when(lo == hi, 1).otherwise(bins))))
        .select(
            "column_name",
            "bin",
            (lo + (bin_number - 1) * (hi - lo) / bins).alias("lower_edge"),
            (lo + bin_number * (hi - lo) / bins).alias("upper_edge"),
            zeroifnull(col("counts")[bin_number]).alias("row_count"),
        )
    )


def frequent_values(
    spark: SparkSession, data_dir: str, *, table: str = "card_auths", k: int = 10
) -> DataFrame:
    """Return the ``k`` most frequent values of every string column, with their share of its non-null rows."""
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    counts_df = (
        df.unpivot(
            [],
            [quoted(name) for name, dtype in df.dtypes if dtype == "string"],
            "column_name",
            "value",
        )
        .filter(col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(count("*").alias("row_count"))
    )
    non_null_counts_df = counts_df.groupBy("column_name").agg(
        F.sum("row_count").alias("filled")
    )
    frequency_window = Window.partitionBy("column_name").orderBy(
        desc("row_count"), "value"
    )
    return (
        counts_df.withColumn("place", row_number().over(frequency_window))
        .filter(col("place") <= k)
        .join(non_null_counts_df, "column_name")
        .select(
            "column_name",
            "place",
            "value",
            "row_count",
            (col("row_count") / col("filled")).alias("share"),
        )
    )


def column_correlations(
    spark: SparkSession, data_dir: str, *, table: str = "risk_customers"
) -> DataFrame:
    """Compute the Pearson correlation for each pair of numeric columns, over the rows where both are finite.

    Each task reduces its centred rows to a few matrix products, which Spark sums. The rare pair
    that is constant or nearly so on its shared rows is numerically unstable and is recomputed separately.
    """
    ensure_checkpoint_dir(spark)
    df = spark.read.parquet(f"{data_dir}/{table}.parquet").drop(
        *DATASET_ID_COLUMNS.get(table, ())
    )
    column_names = sorted(
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    vectors_df = df.select(
        array(*[col(quoted(name)).cast("double") for name in column_names]).alias(
            "numbers"
        )
    )

    # Centre a constant column on its exact value, not its computed mean, so that all its sums are exactly zero.
    centres_by_index = dict(
        vectors_df.select(posexplode_outer("numbers").alias("column_no", "value"))
        .filter(F.abs("value") < math.inf)
        .groupBy("column_no")
        .agg(
            when(F.min("value") == F.max("value"), F.min("value")).otherwise(
                avg("value")
            )
        )
        .take(len(column_names))
    )
    centres = np.array([centres_by_index.get(i, 0.0) for i in range(len(column_names))])
    sum_columns = ["n", "sum_a", "sum_b", "sum_aa", "sum_bb", "sum_ab"]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts, sums, squares, products = np.zeros(
            (4, len(column_names), len(column_names))
        )
        for batch in batches:
            values = (
                batch["numbers"]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, len(column_names))
            )
            finite_mask = np.isfinite(values).astype(np.float64)
            values = np.where(finite_mask, values - centres, 0)
            counts += finite_mask.T @ finite_mask
            sums += values.T @ finite_mask
            squares += (values * values).T @ finite_mask
            products += values.T @ values
        a, b = np.triu_indices(len(column_names), 1)
        columns = [
            a,
            b,
            counts[a, b],
            sums[a, b],
            sums[b, a],
            squares[a, b],
            squares[b, a],
            products[a, b],
        ]
        yield pa.record_batch(columns, ["a", "b", *sum_columns])

    pair_sums_df = (
        vectors_df.mapInArrow(
            compute_partial_sums,
            "a bigint, b bigint, "
            + ", ".join(f"{name} double" for name in sum_columns),
        )
        .groupBy("a", "b")
        .agg(*[F.sum(name).alias(name) for name in sum_columns])
        .checkpoint()
    )
    n, sum_a, sum_b, sum_aa, sum_bb, sum_ab = map(col, sum_columns)
    scaled_var_a = n * sum_aa - sum_a * sum_a
    scaled_var_b = n * sum_bb - sum_b * sum_b
    is_unstable = (scaled_var_a < MIN_RELATIVE_VARIANCE * n * sum_aa) | (
        scaled_var_b < MIN_RELATIVE_VARIANCE * n * sum_bb
    )
    correlations_df = pair_sums_df.filter(~is_unstable).select(
        "a",
        "b",
        n.cast("long").alias("row_count"),
        try_divide(
            n * sum_ab - sum_a * sum_b, sqrt(scaled_var_a) * sqrt(scaled_var_b)
        ).alias("correlation"),
    )

    if not pair_sums_df.filter(is_unstable).isEmpty():
        unstable_pairs = (
            pair_sums_df.filter(is_unstable)
            .select(collect_list(struct("a", "b")))
            .scalar()
        )
        points_df = (
            vectors_df.withColumn("pairs", unstable_pairs)
            .select("numbers", inline("pairs"))
            .select(
                "a", "b", get("numbers", "a").alias("x"), get("numbers", "b").alias("y")
            )
            .filter((F.abs("x") < math.inf) & (F.abs("y") < math.inf))
        )
        # One row per column pair, so this is safe to broadcast.
        offsets_df = points_df.groupBy("a", "b").agg(
            F.min("x").alias("x0"), F.min("y").alias("y0")
        )
        x = col("x") - col("x0")
        y = col("y") - col("y0")
        correlations_df = correlations_df.unionByName(
            points_df.join(broadcast(offsets_df), ["a", "b"])
            .groupBy("a", "b")
            .agg(
                count("*").alias("row_count"),
                try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)).alias(
                    "correlation"
                ),
            )
        )

    correlation = col("correlation")
    return correlations_df.select(
        get(lit(column_names), "a").alias("column_a"),
        get(lit(column_names), "b").alias("column_b"),
        "row_count",
        when(F.abs(correlation) > 1, signum(correlation))
        .otherwise(correlation)
        .alias("correlation"),
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payments with fixed-size sketches: distinct count, median and 99th percentile, by month and overall.

    Monthly sketches are merged into the overall sketch, so each row is sketched only once.
    """
    auths_df = spark.read.parquet(f"{data_dir}/card_auths.parquet")

    sketch_exprs = []
    for name in auths_df.columns:
        # Hash values to 64 bits so that the sketch accepts any column type.
        hll_sketch = hll_sketch_agg(
            when(isnotnull(name), xxhash64(name)), HLL_LG_CONFIG_K
        )
        kll_sketch = lit(None).cast("binary")
        if name in MEASURES:
            value = col(name).cast("double")
            kll_sketch = kll_sketch_agg_double(
                when(F.abs(value) < math.inf, value), QUANTILE_SKETCH_SIZE
            )
        sketch_struct = struct(
            count(name).alias("non_null"),
            hll_sketch.alias("distinct"),
            kll_sketch.alias("ranks"),
        )
        sketch_exprs.append(sketch_struct.alias(name))

    # Salt the month key so that no single task has to merge the partial sketches from all the others.
    salt = spark_partition_id() % int(spark.conf.get("spark.sql.shuffle.partitions"))
    has_quantiles = kll_sketch_get_n_double("ranks") > 0
    return (
        auths_df.groupBy(
            trunc(col("auth_ts").cast("date"), "month").alias("month"), salt
        )
        .agg(*sketch_exprs)
        .unpivot("month", auths_df.columns, "column_name", "sketch")
        .withColumn(
            "period",
            explode(array(col("month").cast("string").substr(1, 7), lit("all"))),
        )
        .groupBy("column_name", "period")
        .agg(
            F.sum("sketch.non_null").alias("non_null"),
            hll_sketch_estimate(hll_union_agg("sketch.distinct")).alias(
                "distinct_values"
            ),
            kll_merge_agg_double("sketch.ranks", QUANTILE_SKETCH_SIZE).alias("ranks"),
        )
        .withColumn(
            "p50",
            when(has_quantiles, kll_sketch_get_quantile_double("ranks", lit(0.5))),
        )
        .withColumn(
            "p99",
            when(has_quantiles, kll_sketch_get_quantile_double("ranks", lit(0.99))),
        )
        .drop("ranks")
    )


def approx_top_merchants(
    spark: SparkSession,
    data_dir: str,
    *,
    min_share: float = 0.005,
    error: float = 0.001,
) -> DataFrame:
    """Find all merchants with at least ``min_share`` of the rows, and none below ``min_share - error``.

    A frequent-items sketch selects at most 1 / (``min_share`` - ``error``) candidates without
    shuffling by key. Row counts and approximate distinct customer counts are computed only for those.
    """
    auths_df = spark.read.parquet(f"{data_dir}/card_auths.parquet")

    max_candidates = math.ceil(1 / (min_share - error))
    num_counters = math.ceil(COUNTERS_PER_ERROR / error)
    sketch = call_function(
        "approx_top_k", "merchant_id", lit(max_candidates), lit(num_counters)
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    total_rows, frequent_items = (
        auths_df.coalesce(num_partitions).agg(count("*"), sketch).first()
    )
    candidates = [
        entry["item"]
        for entry in frequent_items
        if entry["count"] >= (min_share - error) * total_rows
    ]
    return (
        auths_df.filter(col("merchant_id").isin(candidates))
        .groupBy("merchant_id")
        .agg(
            count("*").alias("row_estimate"),
            hll_sketch_estimate(hll_sketch_agg("cust_xref_id", HLL_LG_CONFIG_K)).alias(
                "customer_estimate"
            ),
        )
        .filter(col("row_estimate") >= (min_share - error / 2) * total_rows)
        .withColumn("total_rows", lit(total_rows).cast("long"))
    )
