"""Reconcile a source table with its migrated target, and clean up the target.

Metrics are defined over the row pairs of an inner join, so a key with m source and n target rows
contributes m * n pairs. Pairs are counted without being materialized, because a single hot key
would otherwise cause a quadratic join explosion. Results are grouped by the source row's market
(US or INTL).
"""

import math
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    btrim,
    col,
    concat,
    count_if,
    get,
    isnotnull,
    least,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    zip_with,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
)

from tallyglass.functions.text import WHITESPACE, quoted
from tallyglass.plans.skew import hot_key_salts, with_running_totals
from tallyglass.sources.schemas import CUSTOMER_ID_COLUMNS
from tallyglass.sources.storage import (
    validate_no_path_overlap,
    validate_overwrite_target,
    ensure_checkpoint_dir,
    escape_partition_value,
    sample_input_files,
    new_scratch_path,
)

CUSTOMER_KEY = "cust_xref_id"
MARKET_CODE = "cust_mkt_cd"
HOME_MARKET, OTHER_MARKET = "US", "INTL"

# Types for which zero counts and means are computed. Decimals are compared by non-null count only.
NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")
# Substrings that mark a column as numeric when classifying by name instead of by type.
NUMERIC_NAME_PARTS = ("amt", "cnt", "id", "score", "val")

# Intended types of the columns that the migrated table stores as raw strings.
RAW_TEXT_TYPES = {
    "employer_name": "string",
    "income_amt": "decimal(12,2)",
    "dependents_cnt": "int",
    "opened_dt": "date",
    "is_homeowner": "boolean",
}
# Required literal format for each type. Spark's casts alone would also accept 1e3, 2021 or yes.
LITERAL_PATTERNS = {
    IntegralType: r"-?[0-9]+",
    FractionalType: r"-?[0-9]+(\.[0-9]+)?",
    DateType: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    TimestampNTZType: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?",
    BooleanType: r"(?i:true|false)",
    StringType: r"(?s).*",
}


def get_comparable_columns(
    src: DataFrame, trg: DataFrame, exclude: Collection[str] = ()
) -> dict[str, str]:
    """Return ``{name: type}`` for columns with the same name and type in both tables. Raise if there are none."""
    trg_dtypes = set(trg.dtypes)
    columns = {
        name: dtype
        for name, dtype in src.dtypes
        if (name, dtype) in trg_dtypes and name not in exclude
    }
    if not columns:
        raise ValueError(
            "nothing to compare: the tables share no column of equal name and type"
        )
    return columns


def class_by_name(name: str) -> str:
    return (
        "NUMERIC"
        if any(part in name.lower() for part in NUMERIC_NAME_PARTS)
        else "CATEGORICAL"
    )


def compare_columns(
    src: DataFrame,
    trg: DataFrame,
    src_key: str,
    trg_key: str,
    market_code: str = MARKET_CODE,
    by_name: bool = False,
) -> DataFrame:
    """Compute the pair count and each side's non-null count, zero count and mean per shared column and market.

    Columns are matched and classified by type, or by name alone if ``by_name`` is set. Each row is
    weighted by its number of matches on the other side, so the wide tables are only joined to
    narrow key counts, and all columns are aggregated in one pass.
    """
    if by_name:
        trg_columns = set(trg.columns)
        columns = {
            name: class_by_name(name) for name in src.columns if name in trg_columns
        }
        if not columns:
            raise ValueError("nothing to compare: the tables share no column name")
    else:
        columns = get_comparable_columns(src, trg)
    numeric_columns = [
        name for name, dtype in columns.items() if dtype in ("NUMERIC", *NUMERIC_TYPES)
    ]

    # Pack each row into an array of doubles. Unmeasured columns become non-null flags to avoid shuffling strings.
    measured_columns, value_arrays = {}, {}
    for side, df in (("src", src), ("trg", trg)):
        numeric_fields = {
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        }
        measured_columns[side] = [
            name for name in numeric_columns if name in numeric_fields
        ]
        exprs = [
            (
                quoted(name)
                if name in measured_columns[side]
                else when(isnotnull(quoted(name)), 1.0)
            )
            for name in columns
        ]
        value_arrays[side] = F.array(*exprs).cast("array<double>").alias("readings")
    segment = (
        when(col(quoted(market_code)) == HOME_MARKET, HOME_MARKET)
        .otherwise(OTHER_MARKET)
        .alias("segment")
    )
    src_rows = src.select(
        col(quoted(src_key)).alias("key"), segment, value_arrays["src"]
    ).filter(isnotnull("key"))
    trg_rows = trg.select(
        col(quoted(trg_key)).alias("key"), value_arrays["trg"]
    ).filter(isnotnull("key"))

    salt, all_salts = hot_key_salts(
        src_rows.select("key").union(trg_rows.select("key")), ["key"]
    )
    value = col("value")
    match_count = col("count")
    non_null_count = F.sum(when(value.isNotNull(), match_count).otherwise(0))
    totals = {}
    for side, df, match_counts in (
        ("src", src_rows, trg_rows.groupBy("key").count()),
        ("trg", trg_rows, src_rows.groupBy("key", "segment").count()),
    ):
        is_measured = ~col("column_no").isin(
            [i for i, name in enumerate(columns) if name not in measured_columns[side]]
        )
        totals[side] = (
            df.withColumn("salt", salt)
            # The hint keeps Spark from sorting these wide rows, or broadcasting them as if an array had one element.
            .join(
                match_counts.withColumn("salt", all_salts).hint("shuffle_hash"),
                ["key", "salt"],
            )
            .select(
                "segment",
                match_count,
                posexplode_outer("readings").alias("column_no", "value"),
            )
            .groupBy("segment", "column_no")
            .agg(
                F.sum(match_count).alias("tot_cnt"),
                non_null_count.alias(f"{side}_count"),
                when(
                    is_measured, F.sum(when(value == 0, match_count).otherwise(0))
                ).alias(f"{side}_zero_count"),
                when(
                    is_measured, try_divide(F.sum(value * match_count), non_null_count)
                ).alias(f"{side}_mean"),
            )
        )

    joined = totals["src"].join(totals["trg"].drop("tot_cnt"), ["segment", "column_no"])
    return joined.select(
        get(lit(list(columns)), "column_no").alias("variable"),
        get(lit(list(columns.values())), "column_no").alias("data_type"),
        "segment",
        "tot_cnt",
        "src_count",
        "trg_count",
        "src_zero_count",
        "trg_zero_count",
        "src_mean",
        "trg_mean",
    )


def with_alerts(metrics: DataFrame) -> DataFrame:
    """Add each metric's difference divided by its sum, or null if the sum is 0. Only the count difference is signed."""
    src_count = col("src_count")
    trg_count = col("trg_count")
    src_zeros = col("src_zero_count")
    trg_zeros = col("trg_zero_count")
    src_mean = col("src_mean")
    trg_mean = col("trg_mean")
    return metrics.select(
        "*",
        try_divide(src_count - trg_count, src_count + trg_count).alias("count_alert"),
        try_divide(F.abs(src_zeros - trg_zeros), src_zeros + trg_zeros).alias(
            "zero_alert"
        ),
        try_divide(F.abs(src_mean - trg_mean), src_mean + trg_mean).alias("mean_alert"),
    )


def reconcile_tables(
    spark: SparkSession,
    source: str,
    target: str,
    metrics_table: str,
    report_table: str,
    *,
    key: str = CUSTOMER_KEY,
    market_code: str = MARKET_CODE,
) -> DataFrame:
    """Compare two tables, and overwrite a metrics table and a report table that adds the alerts.

    A table identifier is a Parquet path if it contains a slash, and a catalog name otherwise. Both
    outputs are fully rebuilt, so a rerun also recovers from a failure between the two writes.
    """
    src = spark.read.parquet(source) if "/" in source else spark.table(source)
    trg = spark.read.parquet(target) if "/" in target else spark.table(target)
    validate_no_path_overlap(
        spark,
        [metrics_table, report_table],
        {source, target, *sample_input_files(src, trg)},
    )

    metrics = compare_columns(src, trg, key, key, market_code)
    if "/" in metrics_table:
        validate_overwrite_target(spark, metrics_table)
        metrics.write.mode("overwrite").parquet(metrics_table)
        report = with_alerts(spark.read.schema(metrics.schema).parquet(metrics_table))
    else:
        metrics.write.mode("overwrite").saveAsTable(metrics_table)
        report = with_alerts(spark.table(metrics_table))

    if "/" in report_table:
        validate_overwrite_target(spark, report_table)
        report.write.mode("overwrite").parquet(report_table)
        return spark.read.schema(report.schema).parquet(report_table)
    report.write.mode("overwrite").saveAsTable(report_table)
    return spark.table(report_table)


def reconcile_to_csv(
    spark: SparkSession,
    source: str,
    target: str,
    folder: str,
    report_name: str,
    *,
    key: str = CUSTOMER_KEY,
    market_code: str = MARKET_CODE,
) -> DataFrame:
    """Compare two tables and overwrite a CSV report. A count of zero on both sides gives an alert of 0, not null."""
    src = spark.read.parquet(source) if "/" in source else spark.table(source)
    trg = spark.read.parquet(target) if "/" in target else spark.table(target)

    no_values = col("src_count") + col("trg_count") == 0
    no_zeros = col("src_zero_count") + col("trg_zero_count") == 0
    report = (
        with_alerts(compare_columns(src, trg, key, key, market_code))
        .withColumn("count_alert", when(no_values, 0.0).otherwise(col("count_alert")))
        .withColumn("zero_alert", when(no_zeros, 0.0).otherwise(col("zero_alert")))
    )

    path = f"{folder}/{escape_partition_value(report_name)}.csv"
    validate_no_path_overlap(
        spark, [path], {source, target, *sample_input_files(src, trg)}
    )
    validate_overwrite_target(spark, path)
    # The report has one row per column and market, so it fits in a single file regardless of table size.
    sorted_report = report.repartition(1).sortWithinPartitions("variable", "segment")
    sorted_report.write.mode("overwrite").csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return spark.read.csv(path, report.schema, header=True, escape='"', multiLine=True)


def reconcile_by_name(
    spark: SparkSession,
    source: str,
    target: str,
    source_key: str,
    target_key: str,
    result_table: str,
    *,
    market_code: str = MARKET_CODE,
) -> DataFrame:
    """Compare all columns with the same name in two tables, regardless of type, and overwrite the result table.

    Also writes the report's column list to the table ``<result_table>_columns``.
    """
    src = spark.read.parquet(source) if "/" in source else spark.table(source)
    trg = spark.read.parquet(target) if "/" in target else spark.table(target)
    columns_table = f"{result_table.rstrip('/')}_columns"
    validate_no_path_overlap(
        spark,
        [result_table, columns_table],
        {source, target, *sample_input_files(src, trg)},
    )

    metrics = compare_columns(
        src, trg, source_key, target_key, market_code, by_name=True
    )
    column_list = spark.tvf.posexplode(lit(metrics.columns)).select(
        (col("pos") + 1).alias("position"), col("col").alias("column_name")
    )

    for df, table in ((metrics, result_table), (column_list, columns_table)):
        if "/" in result_table:
            validate_overwrite_target(spark, table)
            df.write.mode("overwrite").parquet(table)
        else:
            df.write.mode("overwrite").saveAsTable(table)
    return (
        spark.read.parquet(result_table)
        if "/" in result_table
        else spark.table(result_table)
    )


def reconcile_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reconcile the customer tables and write counts, zero counts, means and alert ratios per column and market."""
    output = output or new_scratch_path(spark, "reconcile")
    source = f"{data_dir}/risk_customers.parquet"
    target = f"{data_dir}/bureau_customers.parquet"
    return reconcile_tables(
        spark, source, target, f"{output}/metrics", f"{output}/report"
    )


def reconcile_csv_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the customer tables' alert report as CSV."""
    source = f"{data_dir}/risk_customers.parquet"
    target = f"{data_dir}/bureau_customers.parquet"
    return reconcile_to_csv(
        spark,
        source,
        target,
        output or new_scratch_path(spark, "reconcile"),
        "customers",
    )


def reconcile_by_column_name(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write metrics for all customer columns with matching names, using the account reference as the join key."""
    output = output or new_scratch_path(spark, "reconcile")
    source = f"{data_dir}/risk_customers.parquet"
    target = f"{data_dir}/bureau_customers.parquet"
    return reconcile_by_name(
        spark, source, target, "account_ref", "bureau_ref", f"{output}/metrics"
    )


def schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the schemas of the customer tables and flag the comparable columns, without reading any rows."""
    src = spark.read.parquet(f"{data_dir}/risk_customers.parquet")
    trg = spark.read.parquet(f"{data_dir}/bureau_customers.parquet")
    src_fields = spark.createDataFrame(
        [
            (name, position, dtype)
            for position, (name, dtype) in enumerate(src.dtypes, 1)
        ],
        "column_name string, src_position int, src_type string",
    )
    trg_fields = spark.createDataFrame(
        [
            (name, position, dtype)
            for position, (name, dtype) in enumerate(trg.dtypes, 1)
        ],
        "column_name string, trg_position int, trg_type string",
    )

    src_type = col("src_type")
    trg_type = col("trg_type")
    status = (
        when(src_type.isNull(), "missing_in_src")
        .when(trg_type.isNull(), "missing_in_trg")
        .when(src_type != trg_type, "type_differs")
        .otherwise("comparable")
    )
    type_class = when(src_type.isin(*NUMERIC_TYPES), "NUMERIC").otherwise("CATEGORICAL")
    name_class = when(
        lower("column_name").rlike("|".join(NUMERIC_NAME_PARTS)), "NUMERIC"
    ).otherwise("CATEGORICAL")
    return src_fields.join(trg_fields, "column_name", "full").select(
        "column_name",
        "src_position",
        "trg_position",
        "src_type",
        "trg_type",
        status.alias("status"),
        when(src_type == trg_type, type_class).alias("class_by_type"),
        name_class.alias("class_by_name"),
    )


def unmatched_keys(
    spark: SparkSession, data_dir: str, *, key: str = CUSTOMER_KEY
) -> DataFrame:
    """List the customer keys found in only one table, which inner join metrics miss. Null keys never match."""
    src = spark.read.parquet(f"{data_dir}/risk_customers.parquet").select(
        key, lit(True).alias("in_src")
    )
    trg = spark.read.parquet(f"{data_dir}/bureau_customers.parquet").select(
        key, lit(False).alias("in_src")
    )
    return (
        src.unionByName(trg)
        .groupBy(key)
        .agg(
            count_if("in_src").alias("src_only"),
            count_if(~col("in_src")).alias("trg_only"),
        )
        .filter(col(key).isNull() | (least("src_only", "trg_only") == 0))
        .unpivot(key, ["src_only", "trg_only"], "side", "row_count")
        .filter(col("row_count") > 0)
        .select("side", key, "row_count")
    )


def reconcile_value_mismatches(
    spark: SparkSession,
    data_dir: str,
    *,
    key: str = CUSTOMER_KEY,
    market_code: str = MARKET_CODE,
) -> DataFrame:
    """Count row pairs with a lost, gained or changed value per column and market, and report the smallest such key.

    Keys that are unique in the target are compared row by row. For duplicate keys, the number of
    equal pairs is derived from the value frequencies on each side.
    """
    ensure_checkpoint_dir(spark)
    src = spark.read.parquet(f"{data_dir}/risk_customers.parquet")
    trg = spark.read.parquet(f"{data_dir}/bureau_customers.parquet")

    # Pack each row into one array per type, so that a few expressions cover any number of columns.
    names_by_type = defaultdict(list)
    for name, dtype in get_comparable_columns(src, trg, exclude=[key]).items():
        names_by_type[dtype].append(name)
    column_names = [name for names in names_by_type.values() for name in names]
    arrays = {}
    for i, (dtype, names) in enumerate(names_by_type.items()):
        array = F.array(*map(quoted, names))
        if dtype in ("float", "double"):
            # Adding zero normalizes -0.0 to 0.0, so that equal values also cast to the same string.
            array = transform(array, lambda x: x + 0.0)
        elif dtype.startswith(("array", "map", "struct")):
            array = transform(array, lambda x: to_json(x))
        arrays[f"type{i}"] = array.alias(f"type{i}")
    segment = (
        when(col(market_code) == HOME_MARKET, HOME_MARKET)
        .otherwise(OTHER_MARKET)
        .alias("segment")
    )
    packed_columns = [col(key).alias("key"), struct(*arrays.values()).alias("row")]
    src_rows = src.filter(isnotnull(key)).select(*packed_columns, segment)
    trg_rows = trg.filter(isnotnull(key)).select(*packed_columns)

    salt, all_salts = hot_key_salts(
        src_rows.select("key").union(trg_rows.select("key")), ["key"]
    )
    duplicate_keys = (
        trg_rows.groupBy("key")
        .count()
        .filter(col("count") > 1)
        .checkpoint()
        .withColumn("salt", all_salts)
    )
    # Spark estimates an array as one element wide, and without the hints would broadcast these rows.
    src_rows = src_rows.withColumn("salt", salt).hint("merge")
    trg_rows = trg_rows.withColumn("salt", salt).hint("merge")

    unchanged, lost, gained, changed = range(4)

    def classify_change(src_value: Column, trg_value: Column) -> Column:
        return (
            when(src_value.eqNullSafe(trg_value), unchanged)
            .when(trg_value.isNull(), lost)
            .when(src_value.isNull(), gained)
            .otherwise(changed)
        )

    unique_trg = trg_rows.join(duplicate_keys, ["key", "salt"], "left_anti").select(
        "key", col("row").alias("copy")
    )
    outcomes = concat(
        *[
            zip_with(f"row.{array}", f"copy.{array}", classify_change)
            for array in arrays
        ]
    )
    unique_key_metrics = (
        src_rows.join(unique_trg.withColumn("salt", all_salts), ["key", "salt"])
        .select("key", "segment", outcomes.alias("outcomes"))
        .select(
            "key", "segment", posexplode_outer("outcomes").alias("column_no", "outcome")
        )
        .select(
            "key",
            "segment",
            "column_no",
            lit(1).alias("pairs"),
            (col("outcome") == lost).cast("long").alias("lost"),
            (col("outcome") == gained).cast("long").alias("gained"),
            (col("outcome") == changed).cast("long").alias("changed"),
        )
    )

    duplicate_key_src = src_rows.join(duplicate_keys, ["key", "salt"], "left_semi")
    key_markets = (
        duplicate_key_src.select("key", "segment")
        .distinct()
        .withColumn("salt", all_salts)
    )
    duplicate_key_trg = trg_rows.join(key_markets, ["key", "salt"])
    string_values = concat(
        *[col(f"row.{array}").cast("array<string>") for array in arrays]
    )
    non_null_flag = col("value").isNotNull().cast("long")
    src_non_nulls = F.sum(non_null_flag * col("src"))
    trg_non_nulls = F.sum(non_null_flag * col("trg"))
    duplicate_key_metrics = (
        duplicate_key_src.withColumn("in_src", lit(True))
        .unionByName(duplicate_key_trg.withColumn("in_src", lit(False)))
        .select(
            "key",
            "segment",
            "in_src",
            posexplode(string_values).alias("column_no", "value"),
        )
        .groupBy("key", "segment", "column_no", "value")
        .agg(count_if("in_src").alias("src"), count_if(~col("in_src")).alias("trg"))
        .groupBy("key", "segment", "column_no")
        .agg(
            (F.sum("src") * F.sum("trg")).alias("pairs"),
            (src_non_nulls * (F.sum("trg") - trg_non_nulls)).alias("lost"),
            ((F.sum("src") - src_non_nulls) * trg_non_nulls).alias("gained"),
            (
                src_non_nulls * trg_non_nulls
                - F.sum(non_null_flag * col("src") * col("trg"))
            ).alias("changed"),
        )
    )

    count_columns = ("pairs", "lost", "gained", "changed")
    has_mismatch = col("lost") + col("gained") + col("changed") > 0
    return (
        unique_key_metrics.unionByName(duplicate_key_metrics)
        .groupBy("column_no", "segment")
        .agg(
            *[F.sum(name).alias(name) for name in count_columns],
            F.min(when(has_mismatch, col("key"))).alias("example_key"),
        )
        .select(
            get(lit(column_names), "column_no").alias("variable"),
            "segment",
            *count_columns,
            "example_key",
        )
    )


def reconcile_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each numeric column's distribution drift, which comparing means can miss.

    ``max_gap`` is the exact two-sample Kolmogorov-Smirnov statistic over all finite values.
    """
    ensure_checkpoint_dir(spark)
    src = spark.read.parquet(f"{data_dir}/risk_customers.parquet")
    trg = spark.read.parquet(f"{data_dir}/bureau_customers.parquet")
    names = [
        name
        for name, dtype in get_comparable_columns(src, trg, CUSTOMER_ID_COLUMNS).items()
        if dtype in NUMERIC_TYPES
    ]
    if not names:
        raise ValueError("nothing to compare: the tables share no numeric column")
    columns = [quoted(name) for name in names]

    value_counts = (
        src.select(*columns, lit(True).alias("in_src"))
        .union(trg.select(*columns, lit(False)))
        .unpivot("in_src", None, "variable", "value")
        .filter(F.abs(col("value").cast("double")) < math.inf)
        .groupBy("variable", "value")
        .agg(
            count_if("in_src").alias("src_rows"),
            count_if(~col("in_src")).alias("trg_rows"),
        )
        .checkpoint()
    )
    cumulative = with_running_totals(
        value_counts, ["variable"], ["value"], src=col("src_rows"), trg=col("trg_rows")
    )
    ks_stats = cumulative.groupBy("variable").agg(
        F.max("src_total").alias("src_count"),
        F.max("trg_total").alias("trg_count"),
        F.max(
            F.abs(try_divide("src", "src_total") - try_divide("trg", "trg_total"))
        ).alias("max_gap"),
    )
    variables = spark.tvf.explode(lit(names)).toDF("variable")
    return variables.join(ks_stats, "variable", "left").fillna(
        0, ["src_count", "trg_count"]
    )


def table_cleanup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    table: str = "bureau_customers",
    types: Mapping[str, str] = RAW_TEXT_TYPES,
    keep: Sequence[str] = (CUSTOMER_KEY,),
) -> DataFrame:
    """Cast a table's raw string columns to their declared types, and track the values that fail to convert.

    Blank strings and ``N/A`` become null without being reported. Invalid values also become null,
    and their column is listed in ``lost_columns``. Writes the tables ``cleaned`` and ``lost_values``.
    """
    output = output or new_scratch_path(spark, "cleanup")
    raw = spark.read.parquet(f"{data_dir}/{table}.parquet")

    cast_columns, cast_failures = [], []
    for name, type_name in types.items():
        data_type = DataType.fromDDL(type_name)
        literal_pattern = next(
            (
                pattern
                for cls, pattern in LITERAL_PATTERNS.items()
                if isinstance(data_type, cls)
            ),
            None,
        )
        if literal_pattern is None:
            raise ValueError(f"text cannot be converted to {type_name}")
        trimmed = btrim(quoted(name), lit(WHITESPACE))
        has_value = ~trimmed.isin("", "N/A")
        value = when(
            has_value & trimmed.rlike(rf"\A{literal_pattern}\z"),
            trimmed.try_cast(data_type),
        )
        cast_columns.append(value.alias(name))
        cast_failures.append(when(has_value & value.isNull(), name))
    lost_columns = sort_array(array_compact(F.array(*cast_failures))).alias(
        "lost_columns"
    )
    raw.select(*keep, *cast_columns, lost_columns).write.mode("overwrite").parquet(
        f"{output}/cleaned"
    )

    cleaned = spark.read.parquet(f"{output}/cleaned")
    failure_counts = cleaned.agg(
        *[count_if(array_contains("lost_columns", name)).alias(name) for name in types]
    )
    failure_counts.unpivot([], None, "column_name", "lost_values").write.mode(
        "overwrite"
    ).parquet(f"{output}/lost_values")
    return cleaned
