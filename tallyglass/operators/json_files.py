"""Schema inference and structure profiling for uploaded JSON files that have no schema.

The table ``json_files`` has one row per file, with the full text in ``body``. A file's *records*
are the items of its root array or the values of its root object. Each body is parsed once on an
executor and reduced to counts per path; Spark aggregates those across the files of a dataset.
"""

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_sort,
    col,
    collect_list,
    collect_set,
    exists,
    flatten,
    format_string,
    inline,
    lit,
    pandas_udf,
    regexp_replace,
    struct,
    to_json,
    try_validate_utf8,
    when,
)

from tallyglass.functions.text import to_compact_json, parse_json
from tallyglass.plans.skew import hot_key_salts, repartition_if_small
from tallyglass.sources.storage import ensure_checkpoint_dir, new_scratch_path

OK = "ok"
INVALID = "invalid"
UNSUPPORTED_ROOT = "unsupported_root"
# Number of items sampled from each array, and number of sample records reported per file.
SAMPLE_SIZE = 3
# Null and empty types, which are ignored when checking a key for type consistency.
ABSENT_TYPES = ["NoneType", "empty_list"]
# Maps Python type names to JSON Schema types.
SCHEMA_TYPES = {
    "dict": "object",
    "list": "array",
    "str": "string",
    "int": "integer",
    "float": "number",
    "bool": "boolean",
    "NoneType": "null",
}


def open_file(body: str | None) -> tuple[str, dict | list, list]:
    """Parse a file body into its status, root and records. Unless the status is ok, the root is an empty object."""
    try:
        root = parse_json(body)
    except ValueError:
        return INVALID, {}, []
    if isinstance(root, dict):
        return OK, root, list(root.values())
    return (OK, root, root) if isinstance(root, list) else (UNSUPPORTED_ROOT, {}, [])


def type_name(value: Any) -> str:
    """Return the type name of a parsed JSON value: dict, list, str, int, float, bool or NoneType."""
    if isinstance(value, bytes):
        return "int" if value.lstrip(b"-").isdigit() else "float"
    return type(value).__name__


def iter_leaf_paths(
    root: Any, items_per_array: int | None = None
) -> Iterator[tuple[str, str]]:
    """Yield the dotted path and type of every scalar and empty array, in source order. Arrays append ``[]``."""
    stack = [(None, root)]
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            prefix = "" if path is None else path + "."
            stack += [(prefix + key, child) for key, child in reversed(value.items())]
        elif not isinstance(value, list):
            yield path or "", type_name(value)
        elif value:
            stack += [
                (f"{path or ''}[]", item) for item in reversed(value[:items_per_array])
            ]
        else:
            yield f"{path or ''}[]", "empty_list"


def summarize_path_usage(records: list) -> list[tuple[str, int, list[str]]]:
    """Return each leaf path in a file's records, with the number of records containing it and its observed types."""
    record_counts = Counter()
    types_by_path = defaultdict(set)
    for record in records:
        leaves = set(iter_leaf_paths(record))
        record_counts.update({path for path, _ in leaves})
        for path, leaf_type in leaves:
            types_by_path[path].add(leaf_type)
    return [
        (path, record_counts[path], sorted(types_by_path[path]))
        for path in sorted(record_counts)
    ]


def describe_files(files: DataFrame) -> DataFrame:
    """Replace ``body`` with the parse status and, if it is ok, the record count, paths, samples, issues and summary."""
    profile_fields = {
        "status": "string",
        "records": "bigint",
        "unique_keys": "array<string>",
        "samples": "string",
        "root_type": "string",
        "record_types": "array<string>",
        "usage": "array<struct<path: string, records: bigint, types: array<string>>>",
    }

    @pandas_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in profile_fields.items())
    )
    def profile_udf(bodies: pd.Series) -> pd.DataFrame:
        rows = []
        for status, root, records in map(open_file, bodies):
            if status != OK:
                rows.append((status, None, None, None, None, None, None))
                continue
            paths = sorted({path for path, _ in iter_leaf_paths(root, SAMPLE_SIZE)})
            samples = to_compact_json(records[:SAMPLE_SIZE])
            record_types = sorted(set(map(type_name, records)))
            rows.append(
                (
                    status,
                    len(records),
                    paths,
                    samples,
                    type_name(root),
                    record_types,
                    summarize_path_usage(records),
                )
            )
        return pd.DataFrame(rows, columns=list(profile_fields))

    def has_mixed_types(usage: Column) -> Column:
        return F.size(array_except(usage["types"], lit(ABSENT_TYPES))) > 1

    summary = format_string(
        "1. Records: %d\n2. Keys: %s\n3. Nesting: %s\n4. Samples: %s\n"
        "5. Structural issues: %d keys missing from some records, %d keys of changing type\n"
        "6. Data structure: %s of %s",
        "records",
        to_json("unique_keys"),
        when(col("has_nested"), "nested").otherwise("flat"),
        "samples",
        F.size("missing_keys"),
        F.size("inconsistent_keys"),
        "root_type",
        when(col("records") == 0, "nothing").otherwise(
            array_join("record_types", " | ")
        ),
    )
    # JSON may contain unescaped line breaks other than the line feed, and the summary must stay six lines long.
    sanitized_summary = regexp_replace(summary, r"[\v&&[^\n]]", " ")
    return (
        repartition_if_small(files)
        .withColumn("facts", profile_udf("body"))
        .select("*", "facts.*")
        .withColumn(
            "has_nested",
            exists(
                "unique_keys", lambda path: path.contains(".") | path.contains("[]")
            ),
        )
        .withColumn(
            "missing_keys",
            F.filter("usage", lambda usage: usage["records"] < col("records"))["path"],
        )
        .withColumn("inconsistent_keys", F.filter("usage", has_mixed_types)["path"])
        .withColumn("summary", when(col("status") == OK, sanitized_summary))
        .drop("body", "facts", "usage")
    )


def json_file_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a report of each file's record count, keys, nesting, samples and summary. Invalid files are listed too."""
    output = output or new_scratch_path(spark, "json-report")
    files = spark.read.parquet(f"{data_dir}/json_files.parquet").select(
        "file_id", "body"
    )
    report = describe_files(files).select(
        "file_id",
        "status",
        "records",
        "unique_keys",
        "has_nested",
        "samples",
        "summary",
    )
    report.write.mode("overwrite").parquet(f"{output}/file_report")
    return spark.read.schema(report.schema).parquet(f"{output}/file_report")


def report_json_folder(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Write the file report for a folder, reading each file as one multi-line JSON document. Files must be UTF-8."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(folder)
        .select("path", try_validate_utf8(col("content").cast("string")).alias("body"))
    )
    report = describe_files(files).select(
        "path", "status", "records", "unique_keys", "has_nested", "samples", "summary"
    )
    report.write.mode("overwrite").parquet(f"{output}/file_report")
    return spark.read.schema(report.schema).parquet(f"{output}/file_report")


def json_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the files into the table ``records``, and list those that cannot be split in ``quarantine``."""
    ensure_checkpoint_dir(spark)
    output = output or new_scratch_path(spark, "json-records")
    files = spark.read.parquet(f"{data_dir}/json_files.parquet").select(
        "file_id", "body"
    )

    def split_records(body: str | None) -> list[tuple]:
        status, root, records = open_file(body)
        if status != OK:
            return [(None, None, None, None, None, status)]
        keys = root if isinstance(root, dict) else [None] * len(records)
        rows = []
        for record_no, (key, record) in enumerate(zip(keys, records), 1):
            size = len(record) if isinstance(record, (dict, list)) else None
            rows.append(
                (record_no, key, type_name(record), size, to_compact_json(record), None)
            )
        return rows

    @pandas_udf(
        "array<struct<record_no: bigint, record_key: string, record_type: string, size: int, record: string,"
        " reason: string>>"
    )
    def split_records_udf(bodies: pd.Series) -> pd.Series:
        return bodies.map(split_records)

    parsed = (
        repartition_if_small(files)
        .select("file_id", inline(split_records_udf("body")))
        .checkpoint()
    )
    rejected = parsed.where(col("reason").isNotNull()).select("file_id", "reason")
    rejected.hint("rebalance").write.mode("overwrite").parquet(f"{output}/quarantine")
    records = parsed.where(col("reason").isNull()).drop("reason")
    records.write.mode("overwrite").parquet(f"{output}/records")
    return spark.read.schema(records.schema).parquet(f"{output}/records")


def json_path_types(
    spark: SparkSession, data_dir: str, *, items_per_array: int = SAMPLE_SIZE
) -> DataFrame:
    """Map every leaf path from each file's root to its last observed type, sampling the first items of each array."""
    files = spark.read.parquet(f"{data_dir}/json_files.parquet").select(
        "file_id", "body"
    )

    @pandas_udf("array<struct<path: string, value_type: string>>")
    def path_types_udf(bodies: pd.Series) -> pd.Series:
        roots = (root for _, root, _ in map(open_file, bodies))
        return pd.Series(
            [
                list(dict(iter_leaf_paths(root, items_per_array)).items())
                for root in roots
            ]
        )

    return repartition_if_small(files).select("file_id", inline(path_types_udf("body")))


def json_key_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag keys that are missing from some records or have inconsistent types, across all files of each dataset."""
    ensure_checkpoint_dir(spark)
    files = spark.read.parquet(f"{data_dir}/json_files.parquet").select(
        "dataset", "body"
    )

    @pandas_udf("array<struct<path: string, records: bigint, types: array<string>>>")
    def path_usage_udf(bodies: pd.Series) -> pd.Series:
        # The entry with a null path holds the file's total record count.
        parsed_files = map(open_file, bodies)
        return pd.Series(
            [
                [(None, len(records), []), *summarize_path_usage(records)]
                for _, _, records in parsed_files
            ]
        )

    # There are only a few possible lists of types, so the collected sets stay small.
    distinct_types = array_sort(array_distinct(flatten(collect_set("types"))))
    usage = (
        repartition_if_small(files)
        .select("dataset", inline(path_usage_udf("body")))
        .groupBy("dataset", "path")
        .agg(F.sum("records").alias("records"), distinct_types.alias("types"))
        .checkpoint()
    )
    paths = usage.where(col("path").isNotNull())
    totals = usage.where(col("path").isNull()).select(
        "dataset", col("records").alias("all_records")
    )

    salt, all_salts = hot_key_salts(paths, ["dataset"])
    return (
        paths.withColumn("salt", salt)
        .join(totals.withColumn("salt", all_salts), ["dataset", "salt"])
        .select(
            "dataset",
            "path",
            "records",
            (col("records") / col("all_records")).alias("share"),
            "types",
            (col("records") < col("all_records")).alias("missing"),
            (F.size(array_except("types", lit(ABSENT_TYPES))) > 1).alias(
                "inconsistent"
            ),
        )
    )


def json_merged_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer one JSON Schema that covers every record of each dataset.

    Values are first counted per schema node and type across all files, so the data collected for a
    dataset scales with the size of its schema rather than its record count.
    """
    files = spark.read.parquet(f"{data_dir}/json_files.parquet").select(
        "dataset", "body"
    )

    def count_values(body: str | None) -> list[tuple]:
        """Count a file's values per schema node and type.

        A node is identified by its parent's id and its key, which is None for array items. Records have no parent.
        """
        counts, node_ids = Counter(), {("", None): "root"}
        stack = [("", None, record) for record in open_file(body)[2]]
        while stack:
            parent_id, key, value = stack.pop()
            if (parent_id, key) not in node_ids:
                # Hashing keeps node ids short at any nesting depth.
                node_ids[parent_id, key] = hashlib.blake2b(
                    f"{parent_id}{key!r}".encode(), digest_size=16
                ).hexdigest()
            node_id = node_ids[parent_id, key]
            counts[parent_id, key, SCHEMA_TYPES[type_name(value)], node_id] += 1
            if isinstance(value, dict):
                stack += [
                    (node_id, child_key, child) for child_key, child in value.items()
                ]
            elif isinstance(value, list):
                stack += [(node_id, None, item) for item in value]
        return [(*group_key, count) for group_key, count in counts.items()]

    def build_schema(counts: list[dict]) -> str:
        """Build a JSON Schema from sorted node counts, preserving the order of keys and types.

        A key is required when its value count equals its parent's object count.
        """
        type_counts_by_node = defaultdict(Counter)
        node_ids = {}
        for row in counts:
            type_counts_by_node[row["place"]][row["type"]] = row["values"]
            node_ids[row["parent"], row["key"]] = row["place"]
        nodes = {node_id: {} for node_id in type_counts_by_node}
        for node_id, type_counts in type_counts_by_node.items():
            if (node_id, None) in node_ids:
                nodes[node_id]["items"] = nodes[node_ids[node_id, None]]
            if "object" in type_counts:
                nodes[node_id].update(properties={}, required=[])
            nodes[node_id]["type"] = [
                name
                for name in type_counts
                if name != "integer" or "number" not in type_counts
            ]
        for (parent_id, key), node_id in node_ids.items():
            if key is not None:
                nodes[parent_id]["properties"][key] = nodes[node_id]
                if (
                    type_counts_by_node[node_id].total()
                    == type_counts_by_node[parent_id]["object"]
                ):
                    nodes[parent_id]["required"].append(key)
        return to_compact_json(nodes["root"])

    @pandas_udf(
        "array<struct<parent: string, key: string, type: string, place: string, values: bigint>>"
    )
    def count_values_udf(bodies: pd.Series) -> pd.Series:
        return bodies.map(count_values)

    @pandas_udf("string")
    def build_schema_udf(node_counts: pd.Series) -> pd.Series:
        return node_counts.map(build_schema)

    return (
        repartition_if_small(files)
        .select("dataset", inline(count_values_udf("body")))
        .groupBy("dataset", "parent", "key", "type", "place")
        .agg(F.sum("values").alias("values"))
        .groupBy("dataset")
        .agg(
            F.sum(when(col("parent") == "", col("values"))).alias("records"),
            array_sort(
                collect_list(struct("parent", "key", "type", "place", "values"))
            ).alias("outline"),
        )
        .select(
            "dataset", "records", build_schema_udf("outline").alias("merged_schema")
        )
    )
