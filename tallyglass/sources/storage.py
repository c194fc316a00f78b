"""Path and table management on shared storage.

Jobs read and write their own tables. This module resolves the paths, and writes the one kind
of output that Spark's writers cannot: files with custom names.

Plain Parquet cannot be updated in place, so a table that receives upserts is *versioned*::

    catalog/0000000001-january/bucket=0, bucket=1, ..., _SUCCESS
    catalog/0000000002-february/bucket=1, _SUCCESS

A load writes the affected partitions to a new version, which is committed once Spark writes its
``_SUCCESS`` marker. A job that fails midway therefore leaves the table unchanged.

When a small load touches most partitions, the table is stored as *deltas* instead. A load writes only
its own rows, deltas are merged on read, and small deltas are compacted periodically::

    states/0000000001-table
    states/0000000002-batch0, ..., 0000000009-batch7
    states/0000000010-+0000000002        (supersedes the deltas from version 2 up to this one)

Readers scan from the latest version and stop once they have what they need, so a long history costs one listing.
Only one writer at a time is supported, and superseded directories are left to the storage retention policy.
"""

import os
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, collect_set, count, lit, trunc, xxhash64
from pyspark.sql.types import StructType

# Environment variable that sets the checkpoint directory for local sessions started without one.
LOCAL_CHECKPOINT_ENV_VAR = "TALLYGLASS_LOCAL_CHECKPOINT_DIR"
# A table's latest deltas are compacted once this many of them are of similar size.
DELTAS_PER_COMPACTION = 8

_VERSION_NUMBER = "[0-9]" * 10


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the folder that ``spark.checkpoint.dir`` names, and return that folder.

    Checkpoints must outlive any executor, so a cluster has to name one. A local session without
    the setting takes the folder from the environment, or else uses one in its warehouse.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        default_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints"
        sc.setCheckpointDir(
            configured_dir or os.environ.get(LOCAL_CHECKPOINT_ENV_VAR, default_dir)
        )
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path on shared storage, for jobs run without an output path."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/tallyglass/{label}-{uuid.uuid4().hex}"


def escape_partition_value(name: str) -> str:
    """Escape ``name`` as a single path segment, compatible with Spark's partition value encoding."""
    if not name.strip("."):
        raise ValueError(f"{name!r} cannot be used as a name")
    return "".join(quote(char, safe="") if char.isascii() else char for char in name)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern. Reading zero paths with a schema gives an empty DataFrame."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def validate_overwrite_target(spark: SparkSession, path: str) -> None:
    """Raise if the path contains anything but a Spark-written table, to avoid accidentally overwriting other data."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    names = [entry.rsplit("/", 1)[1] for entry in glob_paths(spark, f"{path}/*")]
    if fs.isFile(hadoop_path) or not all(
        name.startswith(("part-", "_", ".")) for name in names
    ):
        raise ValueError(
            f"{path} holds something other than a table, and is not replaced"
        )


def resolve_table_location(spark: SparkSession, table: str) -> str:
    """Return the canonical location of a table given as a path (containing a slash) or a catalog name."""
    if "/" not in table:
        if not spark.catalog.tableExists(table):
            return f"catalog:{table.replace('`', '').lower().removeprefix(spark.catalog.currentDatabase() + '.')}"
        describe_rows = spark.sql("DESCRIBE EXTENDED IDENTIFIER(?)", [table]).collect()
        metadata = {row.col_name: row.data_type for row in describe_rows}
        if "/" not in metadata.get("Location", ""):
            return f"catalog:{metadata.get('Database')}.{metadata.get('Table', table)}"
        table = metadata["Location"]
    fs, hadoop_path = _get_fs_and_path(spark, table)
    qualified = fs.makeQualified(hadoop_path).toString().rstrip("/")
    return (
        f"file:{os.path.realpath(qualified[5:])}"
        if qualified.startswith("file:")
        else qualified
    )


def validate_no_path_overlap(
    spark: SparkSession, outputs: Collection[str], inputs: Collection[str]
) -> None:
    """Raise if an output's canonical location equals, contains or is nested in an input or another output."""
    used_locations = [resolve_table_location(spark, table) + "/" for table in inputs]
    for table in outputs:
        location = resolve_table_location(spark, table) + "/"
        if any(
            location.startswith(other) or other.startswith(location)
            for other in used_locations
        ):
            raise ValueError(
                f"{table} is in use by this job; each output needs a table of its own"
            )
        used_locations.append(location)


def sample_input_files(*dfs: DataFrame) -> set[str]:
    """Return one input file per directory read by the DataFrames, including through views and glob patterns."""
    return set(
        {
            path.rsplit("/", 1)[0]: unquote(path)
            for df in dfs
            for path in df.inputFiles()
        }.values()
    )


def _iter_committed_versions(spark: SparkSession, table: str) -> Iterator[str]:
    """Yield a table's committed version paths, latest first, skipping those superseded by a compaction.

    The listing stays in the JVM, and each version's commit marker is checked lazily.
    """
    fs, hadoop_path = _get_fs_and_path(spark, f"{table}/{_VERSION_NUMBER}-*")
    versions = fs.globStatus(hadoop_path) or []
    index = len(versions)
    while index:
        index -= 1
        version_path = versions[index].getPath().toString()
        if fs.exists(versions[index].getPath().suffix("/_SUCCESS")):
            yield version_path
            if first_compacted := version_path.rsplit("/", 1)[1].partition("-+")[2]:
                index = bisect_left(
                    versions,
                    first_compacted,
                    hi=index,
                    key=lambda status: status.getPath().getName(),
                )


def get_latest_partition_paths(
    spark: SparkSession, table: str, partitions: Collection | None = None
) -> list[str]:
    """Return the latest committed path for each partition of a versioned table, or for the given partition values.

    Every version is scanned only when all partitions are requested, or a requested one was never written.
    """
    requested = None if partitions is None else {str(value) for value in partitions}
    latest_paths: dict[str, str] = {}
    for version_path in _iter_committed_versions(spark, table):
        for path in glob_paths(spark, f"{version_path}/*=*"):
            latest_paths.setdefault(path.rsplit("/", 1)[1].split("=", 1)[1], path)
        if requested is not None and requested <= latest_paths.keys():
            break
    return [
        path
        for value, path in sorted(latest_paths.items())
        if requested is None or value in requested
    ]


def version_number(folder: str) -> int:
    return int(folder.rsplit("/", 1)[1][:10])


def get_next_version_path(
    spark: SparkSession, table: str, load_id: str | None = None
) -> str | None:
    """Return the path for a versioned table's next version, or None if ``load_id`` is already committed."""
    suffix = escape_partition_value(load_id) if load_id else ""
    if load_id and glob_paths(spark, f"{table}/{_VERSION_NUMBER}-{suffix}/_SUCCESS"):
        return None
    fs, hadoop_path = _get_fs_and_path(spark, f"{table}/{_VERSION_NUMBER}-*")
    versions = fs.globStatus(hadoop_path)
    latest_version = (
        version_number(versions[-1].getPath().toString()) if versions else 0
    )
    return f"{table}/{latest_version + 1:010d}-{suffix}"


def write_version(df: DataFrame, table: str) -> DataFrame:
    """Write a full snapshot as the table's next version and read it back. Earlier versions are retained."""
    version_path = get_next_version_path(df.sparkSession, table)
    df.write.parquet(version_path)
    return df.sparkSession.read.schema(df.schema).parquet(version_path)


def get_latest_version_path(spark: SparkSession, table: str) -> str | None:
    """Return the latest committed version path of a full-snapshot table, or None if there is none."""
    return next(_iter_committed_versions(spark, table), None)


def list_dataset_files(spark: SparkSession, dataset: str) -> DataFrame:
    """List each dataset file's ``path``, ``length`` and ``stamp`` (a change-detection hash) without opening it."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(glob_paths(spark, dataset))
    )
    return files.select(
        "path", "length", xxhash64("path", "length", "modificationTime").alias("stamp")
    )


def read_files(
    spark: SparkSession, dataset: str, schema: StructType, paths: Collection[str]
) -> DataFrame:
    """Read selected Parquet files from ``list_dataset_files``, including the dataset's partition columns."""
    if not paths:
        return spark.createDataFrame([], schema)
    escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
    return spark.read.schema(schema).option("basePath", dataset).parquet(*escaped_paths)


def fingerprint_dataset(spark: SparkSession, dataset: str) -> str:
    """Return a fingerprint of a dataset's file paths, sizes and modification times."""
    file_count, digest = (
        list_dataset_files(spark, dataset).agg(count("*"), bit_xor("stamp")).first()
    )
    return f"{file_count}-{(digest or 0) % 2**64:016x}"


def commit_staged_folder(
    spark: SparkSession, staging_path: str, final_path: str
) -> None:
    """Move this run's staging directory to its final path, which must not already exist."""
    (fs, source), (_, target) = _get_fs_and_path(spark, staging_path), _get_fs_and_path(
        spark, final_path
    )
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(f"{staging_path} could not be moved to {final_path}")


def list_active_deltas(spark: SparkSession, table: str) -> list[str]:
    """List a table's committed deltas that have not been superseded by a compaction, oldest first."""
    return sorted(_iter_committed_versions(spark, table))


def append_delta(
    df: DataFrame,
    table: str,
    merge_fn: Callable[[DataFrame], DataFrame],
    load_id: str | None = None,
) -> None:
    """Append rows to a table as a new delta, unless ``load_id`` is already committed.

    ``merge_fn`` reduces any subset of the table's rows to those that must be retained. Compaction is size-tiered:
    a delta is merged only with newer deltas of comparable total size, so a row is rewritten a logarithmic
    number of times and a small load never rewrites the bulk of the table.
    """
    spark = df.sparkSession
    version_path = get_next_version_path(spark, table, load_id)
    if version_path is None:
        return
    delta = merge_fn(df)
    delta.write.parquet(version_path)

    candidates, candidate_bytes = [], 0
    for delta_path in reversed(list_active_deltas(spark, table)):
        fs, hadoop_path = _get_fs_and_path(spark, delta_path)
        delta_bytes = fs.getContentSummary(hadoop_path).getLength()
        if candidates and delta_bytes > 2 * candidate_bytes:
            break
        candidates = [delta_path, *candidates]
        candidate_bytes = candidate_bytes + delta_bytes
    if len(candidates) >= DELTAS_PER_COMPACTION:
        compacted = merge_fn(spark.read.schema(delta.schema).parquet(*candidates))
        compacted.write.parquet(
            f"{get_next_version_path(spark, table)}+{candidates[0].rsplit('/', 1)[1][:10]}"
        )


def deduplicate_across_loads(
    df: DataFrame, ledger_path: str, load_id: str, key: str, time_col: str
) -> DataFrame:
    """Return a load's distinct rows whose ``key`` has not appeared in any other load, however old.

    The table at ``ledger_path`` assigns each key to the first load that contains it, so rerunning a load
    returns the same rows. Duplicates share their ``time_col``, so only that date range of the ledger is read, once.
    The result reads only the files written by this call, however often it is evaluated.
    """
    spark = df.sparkSession
    day = col(time_col).cast("date")
    min_day, max_day, months = df.agg(
        F.min(day), F.max(day), collect_set(trunc(day, "month"))
    ).first()
    incoming = df.distinct().withColumns({"load": lit(load_id), "ledger_day": day})
    pattern = f"{ledger_path}/month={{{','.join(map(str, months or [None]))}}}"

    ledger = spark.read.schema(incoming.schema).parquet(*glob_paths(spark, pattern))
    existing_files = set(ledger.inputFiles())
    other_loads = ledger.filter(
        col("ledger_day").between(min_day, max_day) & (col("load") != load_id)
    )
    new_rows = incoming.join(other_loads, key, "left_anti")
    new_rows.withColumn("month", trunc(day, "month")).write.mode("append").partitionBy(
        "month"
    ).parquet(ledger_path)

    updated_ledger = spark.read.schema(incoming.schema).parquet(
        *glob_paths(spark, pattern)
    )
    new_files = {
        path.rsplit("/", 1)[1]
        for path in set(updated_ledger.inputFiles()) - existing_files
    }
    return updated_ledger.filter(
        col("_metadata.file_name").isin(sorted(new_files))
    ).select(*df.columns)


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a Spark path to a URI that tasks can open with PyArrow."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        fs.makeQualified(hadoop_path).toUri().toASCIIString().replace("s3a://", "s3://")
    )


@contextmanager
def whole_file(folder_address: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file that is renamed to ``name`` on success, so task retries are safe."""
    fs, root = FileSystem.from_uri(folder_address)
    fs.create_dir(root)
    temp_path = f"{root}/.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, buffer_size=1 << 16) as stream:
        yield stream
    fs.move(temp_path, f"{root}/{name}")


def write_named_files(chunks: DataFrame, folder: str) -> DataFrame:
    """Write or overwrite one file per ``name``, concatenating its text or binary ``content`` in ``place`` order.

    Chunks are sorted by Spark and streamed, so no file has to fit in memory. Each file is moved to its
    final path once complete, so task retries are safe. Returns a manifest of each file's
    ``name`` and ``bytes``, stored at ``<folder>_files``.
    """
    spark = chunks.sparkSession
    folder_uri = to_arrow_uri(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["name"].to_pylist(), batch["content"])
        )
        for name, file_rows in groupby(rows, itemgetter(0)):
            with whole_file(folder_uri, escape_partition_value(name)) as stream:
                bytes_written = sum(
                    stream.write(content.as_buffer()) for _, content in file_rows
                )
            yield pa.record_batch(
                {"name": [escape_partition_value(name)], "bytes": [bytes_written]}
            )

    manifest_path = f"{folder.rstrip('/')}_files"
    manifest = (
        chunks.select("name", "place", col("content").cast("binary"))
        .repartition("name")
        .sortWithinPartitions("name", "place")
        .mapInArrow(write_partition, "name string, bytes bigint")
    )
    manifest.write.mode("overwrite").parquet(manifest_path)
    return spark.read.schema(manifest.schema).parquet(manifest_path)
