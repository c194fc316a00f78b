"""Result caching and incremental refresh for analyses.

Analyses are identified by a fingerprint of their query plan. Redefining an analysis under the same name
therefore invalidates its cached results, with no manual versioning.
"""

import hashlib
import json
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    try_divide,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tallyglass.functions.text import quoted
from tallyglass.sources.storage import (
    fingerprint_dataset,
    list_dataset_files,
    glob_paths,
    escape_partition_value,
    get_latest_version_path,
    get_next_version_path,
    read_files,
    version_number,
    write_version,
)

# Fan-in of the rollup tree: the number of loads, or lower-level rollups, merged into one rollup.
LOADS_PER_ROLLUP = 8

# Match session-specific ids in a plan's JSON, and plan nodes whose content the JSON omits.
_SESSION_ID_PATTERN = re.compile(r'"jvmId":"[^"]*"')
_OPAQUE_NODE_PATTERN = re.compile(r"UDF|UDAF|UDTF|LocalRelation|LogicalRDD|InSet")
_CURRENT_TIME_PATTERN = re.compile(
    r'expressions\.(?:CurrentDate|CurrentTimestamp|LocalTimestamp|Now)"'
)
_LOAD_FILES_SCHEMA = "path string, stamp bigint"


class Measure(NamedTuple):
    """A mergeable aggregate: partial aggregates (``parts``), plus functions to ``merge`` and ``finish`` them."""

    parts: Sequence[Column]
    merge: Callable[[Column], Column]
    finish: Callable[..., Column] = lambda merged: merged


def count_of(condition: Column | None = None) -> Measure:
    return Measure(
        [count("*") if condition is None else count_if(condition)], F.sum, zeroifnull
    )


def sum_of(value: Column | str) -> Measure:
    return Measure([F.sum(value)], F.sum)


def min_of(value: Column | str) -> Measure:
    return Measure([F.min(value)], F.min)


def max_of(value: Column | str) -> Measure:
    return Measure([F.max(value)], F.max)


def mean_of(value: Column | str) -> Measure:
    return Measure(
        [F.sum(value), count(value)],
        F.sum,
        lambda total, n: try_divide(total.cast("double"), n),
    )


class Analysis(NamedTuple):
    """An aggregation of named ``measures``, grouped by ``keys``, with an optional ``where`` filter."""

    keys: Sequence[str]
    measures: Mapping[str, Measure]
    where: Column | None = None

    def partial(self, rows: DataFrame) -> DataFrame:
        parts = [part for measure in self.measures.values() for part in measure.parts]
        filtered = rows if self.where is None else rows.filter(self.where)
        return filtered.groupBy(*map(quoted, self.keys)).agg(
            *[part.alias(f"_part{i}") for i, part in enumerate(parts)]
        )

    def rolled_up(self, partials: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per key, preserving the schema so the result can be merged again."""
        merge_fns = [
            measure.merge for measure in self.measures.values() for _ in measure.parts
        ]
        return partials.groupBy(*map(quoted, self.keys)).agg(
            *[
                merge_fn(col(field.name)).cast(field.dataType).alias(field.name)
                for merge_fn, field in zip(
                    merge_fns, partials.schema.fields[len(self.keys) :]
                )
            ]
        )

    def merged(self, partials: DataFrame) -> DataFrame:
        part_columns = iter(partials.columns[len(self.keys) :])
        return partials.groupBy(*map(quoted, self.keys)).agg(
            *[
                measure.finish(
                    *[measure.merge(col(next(part_columns))) for _ in measure.parts]
                ).alias(name)
                for name, measure in self.measures.items()
            ]
        )


def plan_fingerprint(
    rows: DataFrame, analysis: Callable[[DataFrame], DataFrame]
) -> str:
    """Return a session-independent hash of the analysis's query plan for the schema of ``rows``.

    The hash covers the canonicalized plan, the input and result schemas, the time zone, and the files of any
    other table the analysis reads. UDFs and inline data are covered by Spark's semantic hash, which may differ
    between sessions; at worst this causes a recomputation. An analysis that uses the current date or time
    gets a new fingerprint on every call.
    """
    spark = rows.sparkSession
    result = analysis(spark.read.schema(rows.schema).parquet())
    plan = _SESSION_ID_PATTERN.sub(
        "", result._jdf.queryExecution().analyzed().canonicalized().toJSON()
    )
    hash_inputs = [
        plan,
        rows.schema.json(),
        result.schema.json(),
        spark.conf.get("spark.sql.session.timeZone"),
    ]
    hash_inputs += [result.semanticHash()] if _OPAQUE_NODE_PATTERN.search(plan) else []
    hash_inputs += [uuid.uuid4().hex] if _CURRENT_TIME_PATTERN.search(plan) else []
    hash_inputs += [
        fingerprint_dataset(spark, folder)
        for folder in sorted({_parent_dir(path) for path in result.inputFiles()})
    ]
    return hashlib.sha256(
        json.dumps([*hash_inputs, sorted(result.inputFiles())]).encode()
    ).hexdigest()


def _parent_dir(file: str) -> str:
    return unquote(file).rsplit("/", 1)[0]


def count_auths_by_dimension(auths: DataFrame, dimension: str) -> DataFrame:
    """Count distinct authorizations for each ``value`` of a dimension, including null."""
    return auths.groupBy(col(dimension).alias("value")).agg(
        count_distinct("auth_id").alias("auths")
    )


def run_cached_analysis(
    spark: SparkSession,
    cache: str,
    dataset: str,
    name: str,
    analysis: Callable[..., DataFrame],
    **parameters: object,
) -> tuple[DataFrame, bool]:
    """Return ``analysis(rows, **parameters)`` for the Parquet files at ``dataset``, and whether it was a cache hit.

    Results are cached across sessions, keyed by ``name``, plan, parameters, dataset and data version. The plan
    is fingerprinted on an empty table, so the analysis should only apply lazy transformations. A cache entry
    is committed by its metadata record, which is written last and only if the data did not change during the run.
    """
    data_version = fingerprint_dataset(spark, dataset)
    rows = spark.read.parquet(dataset)
    metadata = {
        "analysis": name,
        "plan": plan_fingerprint(rows, lambda df: analysis(df, **parameters)),
        "parameters": json.dumps(parameters, sort_keys=True),
        "dataset": dataset,
        "data_version": data_version,
    }
    entry_dir = f"{cache}/{escape_partition_value(name)}/{hashlib.sha256(json.dumps(metadata).encode()).hexdigest()}"
    if success_markers := glob_paths(spark, f"{entry_dir}/*/record/_SUCCESS"):
        return (
            spark.read.parquet(
                success_markers[0].removesuffix("record/_SUCCESS") + "result"
            ),
            True,
        )

    attempt_dir = f"{entry_dir}/{uuid.uuid4().hex}"
    result = analysis(rows, **parameters)
    result.write.parquet(f"{attempt_dir}/result")
    if fingerprint_dataset(spark, dataset) == data_version:
        spark.createDataFrame(pa.Table.from_pylist([metadata])).write.json(
            f"{attempt_dir}/record"
        )
    return spark.read.schema(result.schema).parquet(f"{attempt_dir}/result"), False


def _partial_aggregate_dirs(
    spark: SparkSession,
    loads: str,
    current: Sequence[str],
    analysis: Analysis,
    schema: StructType,
) -> list[str]:
    """Return O(log n) directories whose partial aggregates cover exactly the ``current`` loads.

    Loads form a tree by version number, and every full subtree has a rollup that is written on first use.
    Rollups are keyed by the loads they cover, so invalidating a load rebuilds only its ancestors, from their
    remaining children.
    """
    latest_version = max(map(version_number, current), default=0)

    def resolve_dirs(load_dirs: Sequence[str], span: int) -> list[str]:
        if span == 1 or len(load_dirs) == 1:
            return [f"{load_dir}/partial" for load_dir in load_dirs]
        partial_dirs = []
        for subtree_index, group in groupby(
            load_dirs, lambda load_dir: (version_number(load_dir) - 1) // span
        ):
            leaves = list(group)
            if (subtree_index + 1) * span > latest_version or len(leaves) == 1:
                partial_dirs += resolve_dirs(leaves, span // LOADS_PER_ROLLUP)
                continue
            rollup = f"{loads}/rollups/{hashlib.sha256(json.dumps([*map(version_number, leaves)]).encode()).hexdigest()}"
            if not get_latest_version_path(spark, rollup):
                child_partials = spark.read.schema(schema).parquet(
                    *resolve_dirs(leaves, span // LOADS_PER_ROLLUP)
                )
                write_version(analysis.rolled_up(child_partials), rollup)
            partial_dirs.append(get_latest_version_path(spark, rollup))
        return partial_dirs

    root_span = 1
    while root_span < latest_version:
        root_span *= LOADS_PER_ROLLUP
    return resolve_dirs(sorted(current), root_span)


def refresh_analysis(
    spark: SparkSession, store: str, dataset: str, name: str, analysis: Analysis
) -> tuple[DataFrame, int]:
    """Incrementally refresh an analysis of the Parquet ``dataset``; return the result and the number of rows read.

    Each refresh writes partial aggregates for the unprocessed files, then commits the load by writing a manifest
    of those files. If a file is later modified or deleted, its load is invalidated and the load's other files
    are reprocessed. Older loads are read through stored rollups.
    """
    schema = spark.read.parquet(dataset).schema
    loads_dir = f"{store}/{escape_partition_value(name)}/{plan_fingerprint(spark.createDataFrame([], schema), analysis.partial)}"

    source_files = list_dataset_files(spark, dataset)
    manifest_dirs = [
        marker.removesuffix("/_SUCCESS")
        for marker in glob_paths(spark, f"{loads_dir}/*/files/_SUCCESS")
    ]
    manifests = spark.read.schema(f"{_LOAD_FILES_SCHEMA}, load string").parquet(
        *manifest_dirs
    )
    # A load stays invalid once a later load has reprocessed its files, even if its missing file is restored.
    is_current = col("length").isNotNull() & (
        col("load") == F.max("load").over(Window.partitionBy("path"))
    )
    file_status = manifests.join(source_files, ["path", "stamp"], "left").withColumn(
        "is_own", is_current
    )
    valid_loads = [
        load
        for load, valid in file_status.groupBy("load").agg(bool_and("is_own")).collect()
        if valid
    ]

    processed_files = manifests.filter(col("load").isin(valid_loads))
    pending = (
        source_files.join(processed_files, "path", "left_anti")
        .select("path", "stamp")
        .toArrow()
    )
    paths = pending["path"].to_pylist()
    rows = read_files(spark, dataset, schema, paths)
    rows_read = 0
    partial = analysis.partial(rows)
    if paths:
        version_dir = get_next_version_path(spark, loads_dir)
        rows_read = rows.count()
        valid_loads.append(version_dir.rsplit("/", 1)[1])
        partial.write.parquet(f"{version_dir}/partial")
        spark.createDataFrame(pending).withColumn(
            "load", lit(valid_loads[-1])
        ).write.parquet(f"{version_dir}/files")
    partial_dirs = _partial_aggregate_dirs(
        spark,
        loads_dir,
        [f"{loads_dir}/{load}" for load in valid_loads],
        analysis,
        partial.schema,
    )
    return (
        analysis.merged(spark.read.schema(partial.schema).parquet(*partial_dirs)),
        rows_read,
    )


def merchant_summary(where: Column | None = None) -> Analysis:
    """Build an analysis of row count, approved count and mean amount per merchant."""
    approved = count_of(col("approval_status") == "approved")
    measures = {
        "row_count": count_of(),
        "approved": approved,
        "mean_amount": mean_of("amount"),
    }
    return Analysis(["merchant_id"], measures, where)
