"""Parallel reader for a single JSON file whose root array is too large for one task.

Whether a comma delimits a record depends on the preceding bytes, so a byte range cannot be parsed in isolation.
However, the only parser state needed is whether the range starts inside a string, and at what nesting depth.

1. Each task summarizes its range for both cases: starting inside and outside a string.
2. A prefix scan over the summaries resolves each range's initial state and the number of preceding records.
3. Each task extracts the records that begin in its range and validates that each is a single JSON value.

If the root brackets are in place and every record is valid, the whole file is valid.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, get, when, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from tallyglass.functions.text import parse_json
from tallyglass.sources.storage import (
    to_arrow_uri,
    ensure_checkpoint_dir,
    glob_paths,
    commit_staged_folder,
)

RECORDS_SCHEMA = "record_no bigint, start_byte bigint, record string"
SPLIT_BYTES = 16 << 20
# Spark's maximum string size.
MAX_RECORD_BYTES = 2**31 - 1

_WHITESPACE = b" \t\n\r"
_QUOTE, _COMMA = b'",'
_LOOKBACK_BYTES = 4096
_RANGES_PER_TASK = 8
# Summary of a range for one initial state (outside or inside a string): the net change in nesting depth, the minimum
# comma depth relative to the range start, the number of commas at that depth, and the byte offset of the first.
_CASE_TYPE = pa.struct(
    dict.fromkeys(("change", "comma_depth", "commas", "first_comma"), pa.int64())
)
_SUMMARY_SCHEMA = pa.schema(
    dict.fromkeys(("start", "quotes", "first_sign", "last_sign"), pa.int64())
    | {"cases": pa.list_(_CASE_TYPE)}
)


def _open_input_file(uri: str) -> pa.NativeFile:
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_file(path)


def _starts_escaped(file: pa.NativeFile, start: int) -> bool:
    """Return whether the byte at ``start`` is immediately preceded by an odd number of backslashes."""
    end = start
    while end:
        size = min(end, _LOOKBACK_BYTES)
        stripped_length = len(file.read_at(size, end - size).rstrip(b"\\"))
        end -= size - stripped_length
        if stripped_length:
            break
    return (start - end) % 2 == 1


def _scan_structure(
    data: bytes, is_escaped: bool
) -> tuple[int, list[tuple[int, np.ndarray, np.ndarray]]]:
    """Return the unescaped quote count and, for each initial state, the depth change, comma offsets and comma depths."""
    masked = (
        (b"_" + data[1:] if is_escaped else data)
        .replace(b"\\\\", b"__")
        .replace(b'\\"', b"__")
    )
    byte_values = np.frombuffer(masked, np.uint8)
    offsets = np.flatnonzero(np.isin(np.arange(256), list(b'"[]{},'))[byte_values])
    tokens = byte_values[offsets]
    quote_parity = np.bitwise_xor.accumulate(tokens == _QUOTE)
    depth_deltas = np.isin(tokens, list(b"[{")).astype(np.int8) - np.isin(
        tokens, list(b"]}")
    )
    cases = []
    for outside_string in (~quote_parity, quote_parity):
        depths = np.cumsum(depth_deltas[outside_string], dtype=np.int32)
        is_comma = tokens[outside_string] == _COMMA
        cases.append(
            (
                int(depth_deltas[outside_string].sum()),
                offsets[outside_string][is_comma],
                depths[is_comma],
            )
        )
    return int(np.count_nonzero(tokens == _QUOTE)), cases


def _summarize_range(file: pa.NativeFile, start: int, size: int) -> dict:
    data = file.read_at(size, start)
    quote_count, cases = _scan_structure(data, _starts_escaped(file, start))
    summary = {"start": start, "quotes": quote_count, "cases": []}
    if stripped_length := len(data.rstrip(_WHITESPACE)):
        summary |= {
            "first_sign": start + len(data) - len(data.lstrip(_WHITESPACE)),
            "last_sign": start + stripped_length - 1,
        }
    for depth_change, comma_offsets, depths in cases:
        outermost = comma_offsets[depths == depths.min(initial=len(data))]
        comma_stats = (
            (int(depths.min()), len(outermost), start + int(outermost[0]))
            if len(comma_offsets)
            else (None, 0, None)
        )
        summary["cases"].append((depth_change, *comma_stats))
    return summary


def _resolve_range_states(summaries: DataFrame) -> DataFrame:
    """Add each range's initial parser state, preceding delimiter count (``commas_before``) and ``next_comma`` offset.

    The unpartitioned windows process only one row per range: about 65,000 per terabyte.
    """
    preceding, following = (
        Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        for order in (asc("start"), desc("start"))
    )
    has_delimiters = col("comma_depth") == 1
    return (
        summaries.withColumn(
            "in_string", (zeroifnull(F.sum("quotes").over(preceding)) % 2).cast("int")
        )
        .withColumn("case", get("cases", "in_string"))
        .withColumn("depth", zeroifnull(F.sum("case.change").over(preceding)))
        .withColumn("comma_depth", col("depth") + col("case.comma_depth"))
        .withColumn(
            "commas_before",
            zeroifnull(F.sum(when(has_delimiters, col("case.commas"))).over(preceding)),
        )
        .withColumn(
            "next_comma",
            F.min(when(has_delimiters, col("case.first_comma"))).over(following),
        )
    )


def _read_range_records(
    file: pa.NativeFile, part: dict, size: int, root_start: int, root_end: int
) -> pa.RecordBatch:
    """Read and validate the records whose leading delimiter (opening bracket or top-level comma) is in this range."""
    start = part["start"]
    data = file.read_at(size, start)
    _, comma_offsets, depths = _scan_structure(data, _starts_escaped(file, start))[1][
        part["in_string"]
    ]
    has_root_start = start <= root_start < start + size
    delimiters = [root_start - start] * has_root_start + comma_offsets[
        depths + np.int64(part["depth"]) == 1
    ].tolist()
    end = (part["next_comma"] or root_end) - start
    if delimiters and end - delimiters[-1] > MAX_RECORD_BYTES:
        raise ValueError(
            f"the record after byte {start + delimiters[-1]} is too long, or is never closed"
        )
    if delimiters and end > len(data):
        data += file.read_at(end - len(data), start + len(data))

    record_offsets, records = [], []
    for left, right in zip(delimiters, [*delimiters[1:], end]):
        record = data[left + 1 : right].lstrip(_WHITESPACE)
        if record or (start + left, start + right) != (root_start, root_end):
            record_offsets.append(start + right - len(record))
            try:
                records.append(record.rstrip(_WHITESPACE).decode())
                parse_json(records[-1])
            except ValueError as error:
                raise ValueError(
                    f"the record at byte {record_offsets[-1]} is malformed: {error}"
                ) from None
    record_numbers = (
        np.arange(len(records)) + part["commas_before"] + 2 - has_root_start
    )
    return pa.record_batch(
        {
            "record_no": record_numbers,
            "start_byte": pa.array(record_offsets, pa.int64()),
            "record": pa.array(records, pa.string()),
        }
    )


def read_json_array(
    spark: SparkSession, path: str, *, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read a UTF-8 file's root array as rows of 1-based ``record_no``, 0-based ``start_byte`` and raw ``record`` text.

    ``split_bytes`` never affects the result. A truncated file or non-array root raises immediately; a malformed
    record fails the job that reads it. Each task holds its range and the rest of its last record in memory.
    """
    ensure_checkpoint_dir(spark)
    uri = to_arrow_uri(spark, path)
    with _open_input_file(uri) as file:
        file_size = file.size()
    num_cores = spark.sparkContext.defaultParallelism
    range_size = max(1, min(split_bytes, -(-file_size // num_cores)))
    num_ranges = -(-file_size // range_size)
    num_partitions = max(
        1,
        min(num_ranges, num_cores),
        num_ranges * range_size // (SPLIT_BYTES * _RANGES_PER_TASK),
    )

    def summarize_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _open_input_file(uri) as file:
            for batch in batches:
                summaries = [
                    _summarize_range(file, start, range_size)
                    for start in batch["id"].to_pylist()
                ]
                yield pa.RecordBatch.from_pylist(summaries, _SUMMARY_SCHEMA)

    summaries = spark.range(0, file_size, range_size, num_partitions).mapInArrow(
        summarize_ranges, from_arrow_schema(_SUMMARY_SCHEMA)
    )
    range_states = _resolve_range_states(summaries).checkpoint()
    root_start, root_end, quote_count, final_depth, min_comma_depth = range_states.agg(
        F.min("first_sign"),
        F.max("last_sign"),
        F.sum("quotes"),
        F.sum("case.change"),
        F.min("comma_depth"),
    ).first()
    with _open_input_file(uri) as file:
        brackets = (
            b""
            if root_start is None
            else file.read_at(1, root_start) + file.read_at(1, root_end)
        )
    if (
        brackets != b"[]"
        or quote_count % 2
        or final_depth
        or (min_comma_depth is not None and min_comma_depth < 1)
    ):
        raise ValueError(
            f"{path} is malformed: it is cut off, or its root is not one array"
        )

    def extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _open_input_file(uri) as file:
            yield from (
                _read_range_records(file, part, range_size, root_start, root_end)
                for batch in batches
                for part in batch.to_pylist()
            )

    return (
        range_states.select(
            "start", "in_string", "depth", "commas_before", "next_comma"
        )
        .repartitionByRange(num_partitions, "start")
        .sortWithinPartitions("start")
        .mapInArrow(extract_records, RECORDS_SCHEMA)
    )


def load_json_export(
    spark: SparkSession, path: str, table: str, *, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Load the records of a large JSON array into a new table, committing it only if the whole file is valid."""
    if glob_paths(spark, table):
        raise FileExistsError(f"{table} exists already")
    staging_path = f"{table.rstrip('/')}.{uuid.uuid4().hex}.draft"
    read_json_array(spark, path, split_bytes=split_bytes).write.parquet(staging_path)
    commit_staged_folder(spark, staging_path, table)
    return spark.read.schema(RECORDS_SCHEMA).parquet(table)
