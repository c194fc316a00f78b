"""Find multi-dimensional slices whose outcome rate stands out more than that of any parent slice.

An *item* is one value of one dimension, a *slice* is a set of items, and its *parents* have one item fewer. A slice's
score is ``abs(rate - overall_rate) * sqrt(rows)``. Twenty dimensions have about 6,000 combinations of up to four, so
the full cube is never materialized. It is searched level by level as an iceberg cube, with two pruning rules:

- Minimum support: if a slice has too few rows, so do all its descendants.
- Score upper bound: no descendant can score more than all the slice's failures, or all its successes, would alone.
  A pilot beam search over the best slices sets a score threshold, and slices whose bound is below it are pruned.

A slice is counted only if all its parents survive pruning, by intersecting bitmaps within each task; no input row
is shuffled.

In a large table whose best slices have low scores, neither rule prunes much. Tasks then aggregate whole *cuboids*
(all slices of a set of dimensions) in arrays. That costs one step per row and cuboid, regardless of the slice count.
"""

import json
import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations, groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_remove,
    asc_nulls_last,
    col,
    concat,
    count,
    count_if,
    desc,
    element_at,
    explode,
    from_json,
    get,
    greatest,
    lit,
    pmod,
    posexplode,
    row_number,
    sort_array,
    sqrt,
    transform,
    try_divide,
    xxhash64,
    zeroifnull,
)

from tallyglass.functions.batches import combine_batches
from tallyglass.functions.text import quoted
from tallyglass.operators.insights import without_copies
from tallyglass.plans.skew import (
    BROADCAST_ROWS,
    BROADCAST_SETTING,
    repartition_if_small,
)
from tallyglass.sources.schemas import DIMENSIONS
from tallyglass.sources.storage import (
    ensure_checkpoint_dir,
    new_scratch_path,
    write_version,
)

# Scores are rounded to this many decimal places for comparison.
SCORE_DECIMALS = 9
# Beam width of the pilot search: the number of slices extended at each size.
PILOT_SLICES = 30
# For broadcast sizing, this many slices equal one row of a narrow table. Sets over the limit take multiple passes.
SLICES_PER_ROW = 20
# Maximum number of frequent items across all dimensions; each needs one bit per row of a chunk.
MAX_ITEMS = 10_000
ROWS_PER_CHUNK, WORDS_PER_STEP = 65_536, 1 << 15
# Aggregating a cuboid costs about as much as intersecting the bitmaps of this many slices.
SLICES_PER_CUBOID = 32
# Maximum number of cells in an aggregated cuboid, and the number of chunks a task aggregates at once.
MOST_CELLS, CHUNKS_PER_TALLY = 1 << 20, 12


class _ItemEncoding(NamedTuple):
    """Encoding of each value as its index among its dimension's items. Infrequent values share one extra final code."""

    # Index of each dimension's first item, followed by the total item count.
    starts: np.ndarray
    # Number of distinct codes per dimension.
    widths: list[int]

    @property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(max(self.widths))


def _encode_chunks(
    rows: DataFrame, item_values: pa.Array, coding: _ItemEncoding
) -> DataFrame:
    """Encode each chunk as one binary ``codes`` matrix, with a row per dimension and a final row for the outcome."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in combine_batches(batches, ROWS_PER_CHUNK):
            codes = [
                pc.index_in(chunk[f"value_{dim}"], item_values[start:end])
                .fill_null(end - start)
                .to_numpy()
                for dim, (start, end) in enumerate(pairwise(coding.starts.tolist()))
            ]
            yield pa.record_batch(
                {
                    "codes": [
                        np.array(
                            [*codes, chunk["hit"].to_numpy()], coding.dtype
                        ).tobytes()
                    ]
                }
            )

    return rows.mapInArrow(encode_partition, "codes binary").checkpoint()


def _iter_code_matrices(
    batches: Iterator[pa.RecordBatch], coding: _ItemEncoding
) -> Iterator[np.ndarray]:
    for batch in batches:
        for codes in batch["codes"]:
            yield np.frombuffer(codes.as_buffer(), coding.dtype).reshape(
                len(coding.starts), -1
            )


def _build_item_bitmaps(codes: np.ndarray, coding: _ItemEncoding) -> np.ndarray:
    """Build a bitmap of each item's rows in the chunk, in 64-bit words, plus a final all-ones bitmap for padding."""
    bitmaps = np.zeros((coding.starts[-1] + 1, 8 * -(-codes.shape[1] // 64)), np.uint8)
    bitmaps[-1] = 255
    for dim_codes, (start, end) in zip(codes, pairwise(coding.starts.tolist())):
        for item in range(start, end):
            bits = np.packbits(dim_codes == item - start)
            bitmaps[item, : len(bits)] = bits
    return bitmaps.view(np.uint64)


def _count_block(
    chunks: DataFrame, coding: _ItemEncoding, slices: pa.ListArray
) -> DataFrame:
    """Broadcast a block of slices and count their ``rows`` and ``hits`` in each partition."""
    lengths = pc.list_value_length(slices).to_numpy()
    padded_slices = np.full((len(slices), lengths.max(initial=1)), -1, np.int16)
    padded_slices[np.arange(padded_slices.shape[1]) < lengths[:, None]] = (
        slices.flatten().to_numpy()
    )
    broadcast_slices = chunks.sparkSession.sparkContext.broadcast(padded_slices)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidates = broadcast_slices.value
        totals = np.zeros((2, len(candidates)), np.int64)
        for codes in _iter_code_matrices(batches, coding):
            for outcome, outcome_totals in zip((False, True), totals):
                bitmaps = _build_item_bitmaps(
                    codes.compress(codes[-1] == outcome, axis=1), coding
                )
                step = WORDS_PER_STEP // (bitmaps.shape[1] + 1) + 1
                for start in range(0, len(candidates), step):
                    matches = reduce(
                        np.bitwise_and,
                        (
                            bitmaps[column]
                            for column in candidates[start : start + step].T
                        ),
                    )
                    outcome_totals[start : start + step] += np.bitwise_count(
                        matches
                    ).sum(axis=1, dtype=np.int64)
        observed_indices = np.flatnonzero(totals.any(axis=0))
        for indices in np.array_split(
            observed_indices, len(observed_indices) // ROWS_PER_CHUNK + 1
        ):
            is_item = candidates[indices] >= 0
            offsets = np.append(0, is_item.sum(axis=1).cumsum()).astype(np.int32)
            items = pa.ListArray.from_arrays(
                offsets, candidates[indices][is_item].astype(np.int32)
            )
            yield pa.record_batch(
                {
                    "items": items,
                    "rows": totals[:, indices].sum(axis=0),
                    "hits": totals[1, indices],
                }
            )

    return chunks.mapInArrow(
        count_partition, "items array<int>, rows bigint, hits bigint"
    )


def _count_slices(
    chunks: DataFrame, coding: _ItemEncoding, slices: DataFrame
) -> DataFrame:
    """Count ``rows`` and ``hits`` for any number of distinct slices, scanning the data once per broadcast block."""
    slices = slices.select("items").checkpoint()
    block_size = SLICES_PER_ROW * int(
        chunks.sparkSession.conf.get(BROADCAST_SETTING, BROADCAST_ROWS)
    )
    num_blocks = max(1, math.ceil(slices.count() / block_size))
    block_id = pmod(xxhash64("items"), lit(num_blocks))
    partial_counts = [
        _count_block(
            chunks,
            coding,
            slices.filter(block_id == index).toArrow()["items"].combine_chunks(),
        )
        for index in range(num_blocks)
    ]
    sums = [F.sum(name).alias(name) for name in ("rows", "hits")]
    return (
        reduce(DataFrame.union, partial_counts)
        .groupBy("items")
        .agg(*sums)
        .withColumn("stands_for", lit(1))
    )


def _select_candidate_cells(
    counts: np.ndarray, cells: np.ndarray, top: int
) -> np.ndarray:
    """Return the cells (at least one) that may be among a cuboid's ``top`` qualifying slices, allowing for rounding."""

    def compute_scores(
        cuboid_counts: np.ndarray, coordinates: np.ndarray
    ) -> np.ndarray:
        misses, hits = (
            outcome_counts[tuple(coordinates.T)] for outcome_counts in cuboid_counts
        )
        return np.abs(hits / (hits + misses) - overall_rate) * np.sqrt(hits + misses)

    overall_rate = counts[1].sum() / counts.sum()
    tolerance = 4 * 10.0**-SCORE_DECIMALS
    # A cuboid covers every row, so summing along one dimension gives the counts of the parent slices.
    parent_scores = [
        compute_scores(counts.sum(axis=axis + 1), np.delete(cells, axis, axis=1))
        for axis in range(cells.shape[1])
    ]
    scores = compute_scores(counts, cells)
    gains = scores - np.max(parent_scores, axis=0)
    qualifying = np.sort(scores[gains > tolerance])
    is_candidate = (gains > -tolerance) & (
        scores >= (qualifying[-top] if len(qualifying) >= top > 0 else 0) - tolerance
    )
    is_candidate[0] = True
    return cells[is_candidate]


def _aggregate_cuboids(
    chunks: DataFrame,
    coding: _ItemEncoding,
    cuboids: Sequence[tuple[int, ...]],
    least_rows: int,
    top: int | None,
) -> DataFrame:
    """Count ``rows`` and ``hits`` in one pass for the slices of ``cuboids`` that have at least ``least_rows`` rows.

    If ``top`` is set, only each cuboid's candidates are returned, and the first one's ``stands_for`` count also
    includes the omitted slices.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrices = _iter_code_matrices(batches, coding)
        while buffer := list(islice(matrices, CHUNKS_PER_TALLY)):
            codes = np.hstack(buffer)
            for prefix, group in groupby(
                enumerate(cuboids), lambda entry: entry[1][:-1]
            ):
                prefix_cell_ids = codes[-1].astype(np.uint32)
                compressed = {}
                for dim in prefix:
                    prefix_cell_ids = prefix_cell_ids * coding.widths[dim] + codes[dim]
                for cuboid_id, cuboid in group:
                    cell_ids = (
                        prefix_cell_ids * coding.widths[cuboid[-1]] + codes[cuboid[-1]]
                    )
                    counts = np.bincount(
                        cell_ids,
                        minlength=2 * math.prod(coding.widths[i] for i in cuboid),
                    )
                    compressed[cuboid_id] = pa.compress(
                        counts.astype(np.uint32), "zstd", asbytes=True
                    )
                yield pa.record_batch(
                    {"cuboid": list(compressed), "counts": list(compressed.values())}
                )

    def merge_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_counts = (
            row
            for batch in batches
            for row in zip(batch["cuboid"].to_pylist(), batch["counts"])
        )
        for cuboid_id, group in groupby(partial_counts, itemgetter(0)):
            cuboid = list(cuboids[cuboid_id])
            counts = np.zeros((2, *(coding.widths[dim] for dim in cuboid)), np.int64)
            for _, compressed in group:
                decompressed = pa.decompress(
                    compressed.as_buffer(), 4 * counts.size, "zstd"
                )
                counts += np.frombuffer(decompressed, np.uint32).reshape(counts.shape)
            row_counts = counts.sum(axis=0)
            frequent = np.argwhere(
                row_counts[tuple(map(slice, np.diff(coding.starts)[cuboid]))]
                >= max(least_rows, 1)
            )
            if not len(frequent):
                continue
            cells = (
                frequent
                if top is None
                else _select_candidate_cells(counts, frequent, top)
            )
            slice_counts = np.ones(len(cells), np.int64)
            slice_counts[0] += len(frequent) - len(cells)
            offsets = np.arange(0, cells.size + 1, len(cuboid), dtype=np.int32)
            yield pa.record_batch(
                {
                    "items": pa.ListArray.from_arrays(
                        offsets,
                        (cells + coding.starts[cuboid]).astype(np.int32).ravel(),
                    ),
                    "rows": row_counts[tuple(cells.T)],
                    "hits": counts[1][tuple(cells.T)],
                    "stands_for": slice_counts,
                }
            )

    return (
        chunks.mapInArrow(count_partition, "cuboid bigint, counts binary")
        .repartition(
            int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions")), "cuboid"
        )
        .sortWithinPartitions("cuboid")
        .mapInArrow(
            merge_partial_counts,
            "items array<int>, rows bigint, hits bigint, stands_for bigint",
        )
    )


def _explode_parent_slices() -> Column:
    return explode(transform("items", lambda item: array_remove("items", item)))


def _join_parent_scores(slices: DataFrame, parents: DataFrame) -> DataFrame:
    """Keep the slices whose parents are all in ``parents``, adding the highest parent score as ``best_parent``."""
    return (
        slices.withColumn("parent", _explode_parent_slices())
        .join(
            parents.select(
                col("items").alias("parent"), col("rounded").alias("parent_score")
            ),
            "parent",
        )
        .groupBy(*slices.columns)
        .agg(F.max("parent_score").alias("best_parent"), count("*").alias("parents"))
        .filter(col("parents") == F.size("items"))
    )


def _select_top_slices(
    slices: DataFrame, parents: DataFrame, top: int, *tie_breakers: Column
) -> DataFrame:
    qualifying = _join_parent_scores(slices, parents).filter(
        col("rounded") > col("best_parent")
    )
    return qualifying.orderBy(desc("rounded"), *tie_breakers).limit(top)


def find_top_interactions(
    rows: DataFrame,
    dimensions: Sequence[str],
    outcome: str,
    *,
    max_size: int = 4,
    least_rows: int = 30,
    top: int = 10,
) -> DataFrame:
    """Return the ``top`` slices that score higher than all their parents, for each ``size`` from 2 to ``max_size``.

    ``outcome`` is a boolean column, and rows where it is null are excluded. Null is a valid dimension value.
    ``counted`` is the number of slices of that size that survived pruning with at least ``least_rows`` rows.
    """
    spark, dimensions = rows.sparkSession, sorted(dimensions)
    ensure_checkpoint_dir(spark)
    value_columns = [
        col(quoted(name)).cast("string").alias(f"value_{dim}")
        for dim, name in enumerate(dimensions)
    ]
    rows = repartition_if_small(
        rows.select(*value_columns, col(quoted(outcome)).alias("hit")).dropna(
            subset="hit"
        )
    )
    rows = write_version(rows, new_scratch_path(spark, "interactions"))

    # Item ids follow the sort order used to break ties between slices.
    items = (
        rows.select(
            "hit", posexplode(array(*rows.columns[:-1])).alias("dimension", "value")
        )
        .groupBy("dimension", "value")
        .agg(count("*").alias("rows"), count_if("hit").alias("hits"))
        .filter(col("rows") >= least_rows)
        .orderBy("dimension", asc_nulls_last("value"))
        .limit(MAX_ITEMS + 1)
        .toArrow()
    )
    if len(items) > MAX_ITEMS:
        raise ValueError(
            f"the dimensions have over {MAX_ITEMS} frequent values; leave out those that are identifiers"
        )
    total_rows, overall_rate = rows.agg(
        count("*"), zeroifnull(try_divide(count_if("hit"), count("*")))
    ).first()
    starts = np.searchsorted(
        items["dimension"].to_numpy(), np.arange(len(dimensions) + 1)
    )
    widths = [
        len(support) + int(support.sum() < total_rows)
        for support in np.split(items["rows"].to_numpy(), starts[1:-1])
    ]
    coding, items = _ItemEncoding(starts, widths), items.append_column(
        "width", pa.array(np.repeat(widths, np.diff(starts)))
    )
    chunks = _encode_chunks(rows, items["value"].combine_chunks(), coding)

    def build_lookup(name: str, element_type: str) -> Column:
        return from_json(
            lit(json.dumps(items[name].to_pylist())), f"array<{element_type}>"
        )

    def score_slices(counts: DataFrame) -> DataFrame:
        hits = col("hits")
        misses = col("rows") - col("hits")
        return (
            counts.filter(col("rows") >= least_rows)
            .withColumn(
                "score", F.abs(hits / col("rows") - overall_rate) * sqrt("rows")
            )
            .withColumn("rounded", F.round("score", SCORE_DECIMALS))
            .withColumn(
                "reach",
                greatest(overall_rate * sqrt(misses), (1 - overall_rate) * sqrt(hits))
                + 1e-6,
            )
            .checkpoint()
        )

    slice_dims = transform(
        "items", lambda item: get(build_lookup("dimension", "int"), item)
    )
    has_distinct_dims = F.size(array_distinct(slice_dims)) == F.size("items")

    def extend_slices(slices: DataFrame) -> DataFrame:
        pairs = slices.select(
            "items",
            posexplode(build_lookup("dimension", "int")).alias("item", "dimension"),
        )
        return pairs.select(
            sort_array(array_append("items", col("item"))).alias("items")
        ).filter(has_distinct_dims)

    singletons = pa.array(
        [[item_id] for item_id in range(len(items))], pa.list_(pa.int32())
    )
    levels = {
        1: score_slices(
            spark.createDataFrame(
                items.select(["rows", "hits"]).append_column("items", singletons)
            )
        )
    }
    levels[2] = pilot_slices = score_slices(
        _count_slices(chunks, coding, extend_slices(levels[1]).distinct())
    )

    thresholds = {}
    for size in range(3, max_size + 1):
        children = extend_slices(
            pilot_slices.orderBy(desc("rounded"), "items").limit(PILOT_SLICES)
        )
        scored = score_slices(
            _count_slices(
                chunks,
                coding,
                children.union(children.select(_explode_parent_slices())).distinct(),
            )
        )
        pilot_slices = scored.filter(F.size("items") == size)
        num_found, min_score = (
            _select_top_slices(pilot_slices, scored, top)
            .agg(count("*"), F.min("rounded"))
            .first()
        )
        thresholds[size] = min_score if num_found == top else 0.0

    active_dims = np.flatnonzero(np.diff(starts)).tolist()
    num_cells = aggregate(
        "items",
        lit(1.0),
        lambda cells, item: cells * get(build_lookup("width", "int"), item),
    )
    for size in range(3, max_size + 1):
        parents = levels[size - 1].filter(
            col("reach") >= min(thresholds[n] for n in range(size, max_size + 1))
        )
        prefixes = parents.select(
            F.slice("items", 1, size - 2).alias("stem"),
            element_at("items", -1).alias("last"),
        )
        candidates = (
            prefixes.join(prefixes.toDF("stem", "next"), "stem")
            .filter(col("last") < col("next"))
            .select(concat("stem", array("last", "next")).alias("items"))
        )
        num_candidates = (
            prefixes.groupBy("stem")
            .count()
            .agg(F.sum(col("count") * (col("count") - 1) / 2))
            .first()[0]
            or 0
        )
        total_cuboids, cuboids, counts = math.comb(len(active_dims), size), [], []
        if num_candidates > SLICES_PER_CUBOID * total_cuboids:
            cuboids = [
                dims
                for dims in combinations(active_dims, size)
                if math.prod(widths[n] for n in dims) <= MOST_CELLS
            ]
        if cuboids:
            counts.append(
                _aggregate_cuboids(
                    chunks,
                    coding,
                    cuboids,
                    least_rows,
                    top if size == max_size else None,
                )
            )
            candidates = candidates.filter(num_cells > MOST_CELLS)
        if not cuboids or len(cuboids) < total_cuboids:
            counts.append(
                _count_slices(
                    chunks,
                    coding,
                    _join_parent_scores(candidates.filter(has_distinct_dims), parents),
                )
            )
        levels[size] = score_slices(reduce(DataFrame.unionByName, counts))

    tie_breakers = [slice_dims, col("items")]
    top_slices = [
        _select_top_slices(
            levels[size].filter(col("rounded") >= thresholds.get(size, 0)),
            levels[size - 1],
            top,
            *tie_breakers,
        ).withColumns(
            {
                "size": lit(size),
                "counted": levels[size]
                .select(zeroifnull(F.sum("stands_for")))
                .scalar(),
            }
        )
        for size in range(2, max_size + 1)
    ]
    return reduce(DataFrame.unionByName, top_slices).select(
        "size",
        row_number()
        .over(Window.partitionBy("size").orderBy(desc("rounded"), *tie_breakers))
        .alias("place"),
        transform(slice_dims, lambda dim: get(lit(dimensions), dim)).alias(
            "dimensions"
        ),
        transform(
            "items", lambda item: get(build_lookup("value", "string"), item)
        ).alias("slice_values"),
        "rows",
        (col("hits") / col("rows")).alias("rate"),
        lit(overall_rate).alias("overall_rate"),
        "score",
        "counted",
    )


def interaction_findings(
    spark: SparkSession, data_dir: str, *, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Find the top slices of two to four payment dimensions whose approval rate score exceeds that of every parent."""
    auths = spark.read.parquet(f"{data_dir}/card_auths.parquet")
    approved = (col("approval_status") == "approved").alias("approved")
    rows = without_copies(auths.select("auth_id", *dimensions, approved))
    return (
        find_top_interactions(rows, dimensions, "approved")
        .withColumnRenamed("rows", "auths")
        .drop("counted")
    )
