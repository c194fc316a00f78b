"""Infer column types, candidate keys and functional dependencies for datasets that do not declare them.

Keys and dependencies use a level-wise search, as in TANE (Huhtala et al., 1999): a column set is evaluated
only if its subsets do not rule it out. Candidates are generated from the schema; all counts cover every row.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, btrim, col, count, lit, posexplode, when
from pyspark.sql.types import DoubleType, FloatType, StringType

from tallyglass.functions.text import WHITESPACE, to_lossless_string, quoted
from tallyglass.operators.insights import without_copies
from tallyglass.plans.column_groups import (
    Candidate,
    CandidateStats,
    RankedTable,
    measure_candidates,
    build_ranked_table,
)
from tallyglass.sources.storage import (
    ensure_checkpoint_dir,
    escape_partition_value,
    get_latest_version_path,
    new_scratch_path,
    get_next_version_path,
)

DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
# Type name -> (Spark type, regex for valid values), ordered from narrowest to widest.
CANDIDATE_TYPES = {
    "boolean": ("boolean", r"(?i:true|false)"),
    "bigint": ("bigint", r"-?[0-9]+"),
    "decimal": ("decimal(38,18)", r"-?[0-9]{1,20}(?:\.[0-9]{1,18})?"),
    "date": ("date", DATE_PATTERN),
    "timestamp": (
        "timestamp_ntz",
        rf"{DATE_PATTERN}(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{{1,6}})?)?",
    ),
}
NULL_MARKERS = ("", "N/A")
# A column is assigned the first type that matches at least this percentage of its non-missing values.
MIN_TYPE_MATCH_PERCENT = 90

CUSTOMER_TABLES = ("bureau_customers", "risk_customers")
TYPE_REPORT_SCHEMA = "dataset string, column_name string, inferred_type string, present bigint, lost bigint"


def _nullify_missing(value: Column) -> Column:
    stripped = btrim(value, lit(WHITESPACE))
    return when(~stripped.isin(*NULL_MARKERS), stripped)


def _try_cast(value: Column, name: str) -> Column:
    """Cast a non-missing value to the named type, returning null if it is not valid for that type."""
    if name == "string":
        return value
    spark_type, pattern = CANDIDATE_TYPES[name]
    return when(value.rlike(rf"\A{pattern}\z"), value.try_cast(spark_type))


def infer_types(rows: DataFrame) -> dict[str, tuple[str, int, int]]:
    """Return the inferred type, non-missing value count and failed cast count for each string column."""
    string_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]
    column_counts = (
        rows.select(
            posexplode(array(*map(quoted, string_columns)).cast("array<string>")).alias(
                "column", "value"
            )
        )
        .select("column", _nullify_missing(col("value")).alias("value"))
        .groupBy("column")
        .agg(
            count("value"),
            *[count(_try_cast(col("value"), name)) for name in CANDIDATE_TYPES],
        )
        .collect()
    )
    inferred = dict.fromkeys(string_columns, ("string", 0, 0))
    for column_idx, non_null_count, *match_counts in column_counts:
        matching_types = [
            (name, n)
            for name, n in zip(CANDIDATE_TYPES, match_counts)
            if n and 100 * n >= MIN_TYPE_MATCH_PERCENT * non_null_count
        ]
        type_name, match_count = (
            matching_types[0] if matching_types else ("string", non_null_count)
        )
        inferred[string_columns[column_idx]] = (
            type_name,
            non_null_count,
            non_null_count - match_count,
        )
    return inferred


def discover_schema(
    spark: SparkSession, location: str, name: str, library: str
) -> DataFrame:
    """Infer types for a dataset's string columns, write the typed dataset, and return a report of failed casts.

    The data is written as the next version of ``cleaned/<name>`` in the library, with the report under ``_schema``.
    Missing values and values that fail to cast become null. Other datasets are not modified.
    """
    df = spark.read.parquet(location)
    version_path = get_next_version_path(
        spark, f"{library}/cleaned/{escape_partition_value(name)}"
    )
    inferred = infer_types(df)
    report = spark.createDataFrame(
        [(name, column, *stats) for column, stats in inferred.items()],
        TYPE_REPORT_SCHEMA,
    )
    report.coalesce(1).write.parquet(f"{version_path}/_schema/columns")
    casts = {
        column: _try_cast(_nullify_missing(col(quoted(column))), dtype)
        for column, (dtype, _, _) in inferred.items()
    }
    df.withColumns(casts).write.mode("append").parquet(version_path)
    return spark.read.schema(TYPE_REPORT_SCHEMA).parquet(
        f"{version_path}/_schema/columns"
    )


def read_cleaned(spark: SparkSession, library: str, name: str) -> DataFrame:
    """Read the latest version of a dataset written by ``discover_schema``."""
    if not (
        version_path := get_latest_version_path(
            spark, f"{library}/cleaned/{escape_partition_value(name)}"
        )
    ):
        raise FileNotFoundError(f"{library} has no cleaned dataset {name!r}")
    return spark.read.parquet(version_path)


def schema_discovery(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    datasets: Sequence[str] = CUSTOMER_TABLES,
) -> DataFrame:
    """Infer the type of every string column in the customer tables and write the cleaned tables."""
    library = output or new_scratch_path(spark, "library")
    reports = [
        discover_schema(spark, f"{data_dir}/{name}.parquet", name, library)
        for name in datasets
    ]
    return reduce(DataFrame.unionByName, reports)


def _expand_column_sets(
    table: RankedTable, level: dict[tuple, tuple], needed: int
) -> dict[tuple, tuple]:
    """Return complete-row and distinct counts for each next-level column set whose subsets are all in ``level``.

    Counts are exact for sets that may reach ``needed`` distinct combinations, and upper bounds otherwise:
    adding a column multiplies the distinct count by at most that column's cardinality.
    """
    upper_bounds = {}
    for columns in (
        (*prefix, last)
        for prefix in level
        for last in range(prefix[-1] + 1, len(table.names))
    ):
        subsets = dict(zip(combinations(columns, len(columns) - 1), reversed(columns)))
        if all(subset in level for subset in subsets):
            upper_bounds[columns] = min(
                level[subset][1] * table.distinct[omitted]
                for subset, omitted in subsets.items()
            )
    candidate_stats = measure_candidates(
        table,
        [
            Candidate(columns)
            for columns, bound in upper_bounds.items()
            if bound >= needed
        ],
        lambda stats: stats.rows - stats.groups <= table.size - needed,
    )
    next_level = {
        columns: (table.size, min(bound, needed - 1))
        for columns, bound in upper_bounds.items()
    }
    return next_level | {
        candidate.determinant: (stats.rows, stats.groups)
        for candidate, stats in candidate_stats.items()
    }


def discover_keys(
    spark: SparkSession,
    rows: DataFrame,
    *,
    most_columns: int = 3,
    least_uniqueness: float = 0.9,
) -> DataFrame:
    """Find approximate candidate keys: minimal column sets that uniquely identify nearly all distinct rows.

    ``uniqueness`` is the number of distinct null-free key values divided by the number of distinct rows.
    Floating-point columns are treated as measurements and excluded from keys.
    """
    ensure_checkpoint_dir(spark)
    serialized_maps = {
        field.name: to_lossless_string(field)
        for field in rows.schema
        if "map<" in field.dataType.simpleString()
    }
    eligible_columns = [
        field.name
        for field in rows.schema
        if not isinstance(field.dataType, FloatType | DoubleType)
    ]
    table = build_ranked_table(
        rows.withColumns(serialized_maps)
        .distinct()
        .select(*map(quoted, eligible_columns))
    )
    min_distinct = math.ceil(Fraction(str(least_uniqueness)) * table.size)

    keys = []
    level = {
        (column,): counts
        for column, counts in enumerate(zip(table.filled, table.distinct))
    }
    for size in range(1, most_columns + 1):
        level = _expand_column_sets(table, level, min_distinct) if size > 1 else level
        keys += [
            (columns, *counts)
            for columns, counts in level.items()
            if counts[1] >= min_distinct
        ]
        level = {
            columns: counts
            for columns, counts in level.items()
            if counts[0] >= min_distinct > counts[1]
        }
    return spark.createDataFrame(
        [
            (
                _format_column_names(table.names, key),
                len(key),
                num_complete,
                num_distinct,
                num_distinct / table.size,
            )
            for key, num_complete, num_distinct in keys
        ],
        "key_columns string, size int, complete_rows bigint, distinct_keys bigint, uniqueness double",
    )


def _format_column_names(names: Sequence[str], columns: Sequence[int]) -> str:
    return ",".join(sorted(names[column] for column in columns))


def key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact and approximate keys of up to three columns in the migrated customer table."""
    return discover_keys(
        spark, spark.read.parquet(f"{data_dir}/bureau_customers.parquet")
    )


def discover_dependencies(
    spark: SparkSession,
    rows: DataFrame,
    *,
    most_columns: int = 2,
    tolerated_percent: int = 1,
) -> DataFrame:
    """Find minimal approximate functional dependencies and count the rows that violate each one.

    Rows with a null in any column involved are ignored. Each row after the first in its determinant group is a test.
    A dependency holds if it has at least one test and violations are at most ``tolerated_percent`` of the tests.
    """
    ensure_checkpoint_dir(spark)
    table = build_ranked_table(rows)
    columns, dependencies = range(len(table.names)), {}

    def dependency_holds(stats: CandidateStats) -> bool:
        num_tests = stats.rows - stats.groups
        return num_tests > 0 and 100 * stats.violations <= tolerated_percent * num_tests

    for size in range(1, most_columns + 1):
        candidates = sorted(
            Candidate(determinant, dependent)
            for determinant in combinations(columns, size)
            for dependent in set(columns) - set(determinant)
            if not any(
                (subset, dependent) in dependencies
                for n in range(1, size)
                for subset in combinations(determinant, n)
            )
        )
        # The smallest non-null count among a candidate's columns bounds the number of rows tested.
        max_rows = [
            min(
                table.filled[column]
                for column in (*candidate.determinant, candidate.dependent)
            )
            for candidate in candidates
        ]
        violation_limits = tolerated_percent * np.array(max_rows)
        candidate_stats = measure_candidates(
            table,
            candidates,
            lambda stats, limits=violation_limits: 100 * stats.violations <= limits,
        )
        dependencies |= {
            candidate: stats
            for candidate, stats in candidate_stats.items()
            if dependency_holds(stats)
        }
    return spark.createDataFrame(
        [
            (
                _format_column_names(table.names, dep.determinant),
                table.names[dep.dependent],
                *dependencies[dep],
            )
            for dep in dependencies
        ],
        "determinant string, dependent string, row_count bigint, group_count bigint, violations bigint",
    )


def dependency_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one- and two-column functional dependencies among the payments' merchant, customer and string columns."""
    auths = spark.read.parquet(f"{data_dir}/card_auths.parquet")
    string_columns = [name for name, dtype in auths.dtypes if dtype == "string"]
    deduplicated = without_copies(
        auths.select("auth_id", "merchant_id", "cust_xref_id", *string_columns)
    )
    return discover_dependencies(spark, deduplicated.drop("auth_id"))
