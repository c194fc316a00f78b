"""Compute exact group counts for thousands of column combinations without a shuffle per combination.

A *candidate* consists of grouping columns (the determinant) and an optional dependent column. Its *anchor* is
the determinant column with the highest cardinality. A group never spans two anchor values, so one shuffle on the
anchor serves all of its candidates: each task sees complete groups, and the partial counts can be summed.

Rows with a hot anchor value are not shuffled. They are counted map-side in chunks, which may split groups and so
can only overcount groups and undercount violations. These bounds safely prune most candidates; for the rest,
Spark aggregates the per-chunk value counts. Likewise, an initial pass over a sample prunes clearly failing
candidates before any rows are shuffled. The shuffle itself runs in progressively larger steps over disjoint anchor
values, so only candidates that hold or nearly hold are evaluated on all rows.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyglass.functions.batches import combine_batches
from tallyglass.functions.text import to_lossless_string
from tallyglass.sources.storage import new_scratch_path, write_version

# Session config key and default for the number of rows a task processes at once.
CHUNK_SETTING = "spark.tallyglass.chunkRows"
CHUNK_ROWS = "100000"
# Maximum candidates per Spark aggregation job, which bounds the job's shuffle size.
CANDIDATES_PER_SHUFFLE = 64
# Fraction of rows sampled for the initial pruning pass.
INITIAL_SAMPLE_FRACTION = 1 / 8
# Cumulative fraction of anchor values processed after each shuffle step.
SAMPLE_FRACTIONS = (1 / 32, 1 / 8, 1 / 3, 1)
# Columns with at most this many distinct values are dictionary-encoded as small integers.
MAX_ENCODED_VALUES = 255

_STATS_SCHEMA = "candidate bigint, rows bigint, groups bigint, violations bigint"


class Candidate(NamedTuple):
    """A column combination, as indices into ``RankedTable.names``. Determinant indices are in ascending order."""

    determinant: tuple[int, ...]
    dependent: int | None = None


class CandidateStats(NamedTuple):
    """Per-candidate counts of rows with no nulls in its columns, groups, and rows differing from their group's mode."""

    rows: np.ndarray
    groups: np.ndarray
    violations: np.ndarray


class RankedTable(NamedTuple):
    """A table with its columns renamed to ``cell_0``, ``cell_1``, etc. in descending order of cardinality."""

    cells: DataFrame
    size: int
    names: list[str]
    filled: list[int]
    distinct: list[int]
    # Predicates matching hot values (too frequent for one task), for the columns that have any.
    is_common: dict[int, Column]


# (candidate ID, candidate) pairs keyed by anchor column index.
_CandidatesByAnchor = dict[int, list[tuple[int, Candidate]]]


def build_ranked_table(df: DataFrame) -> RankedTable:
    """Compute value counts for every column and store the table in a compact encoding. ``df`` is scanned once."""
    spark = df.sparkSession
    text_cols = [f"text_{index}" for index in range(len(df.columns))]
    # Add a placeholder because Parquet cannot store a table with no columns.
    scratch_path = new_scratch_path(spark, "column-groups")
    placeholder = lit(0).alias("filler")
    text_df = df.select(
        placeholder,
        *[
            to_lossless_string(field).alias(text_col)
            for field, text_col in zip(df.schema, text_cols)
        ],
    )
    staged_df = write_version(text_df, f"{scratch_path}/texts")
    row_count = staged_df.count()
    chunk_rows = int(spark.conf.get(CHUNK_SETTING, CHUNK_ROWS))
    # With this threshold, a column has at most two hot values per shuffle partition.
    rows_per_partition = row_count / int(spark.conf.get("spark.sql.shuffle.partitions"))
    is_hot = col("count") > max(rows_per_partition, chunk_rows) / 2
    value_counts = (
        staged_df.select(
            posexplode(array(*text_cols).cast("array<string>")).alias("column", "value")
        )
        .filter(col("value").isNotNull())
        .groupBy("column", "value")
        .count()
        .select("column", "count", xxhash64("value").alias("hash"))
        .checkpoint()
    )
    column_stats = (
        value_counts.groupBy("column")
        .agg(F.sum("count"), count("*"), collect_list(when(is_hot, col("hash"))))
        .collect()
    )
    column_stats.sort(key=lambda row: (-row[2], df.columns[row.column]))
    dictionaries = dict(
        value_counts.filter(
            col("column").isin(
                [row.column for row in column_stats if row[2] <= MAX_ENCODED_VALUES]
            )
        )
        .groupBy("column")
        .agg(sort_array(collect_list(struct("count", "hash")), asc=False))
        .collect()
    )

    cells, hot_predicates = [], {}
    for rank, (column, _, cardinality, hot_hashes) in enumerate(column_stats):
        cell, dictionary = col(text_cols[column]), dictionaries.get(column, [])
        # Dictionary-encode by hash only if there are no hash collisions.
        if is_encoded := len({entry.hash for entry in dictionary}) == cardinality:
            hash_array = expr(
                f"array({', '.join(f'{entry.hash}L' for entry in dictionary)})"
            )
            cell = when(
                cell.isNotNull(),
                array_position(hash_array, xxhash64(cell)).cast("smallint"),
            )
            # Cardinality is low enough to treat every value that would overflow a bucket as hot.
            hot_hashes = [
                entry.hash for entry in dictionary if entry["count"] > chunk_rows / 2
            ]
        cells.append(cell.alias(name := f"cell_{rank}"))
        if hot_hashes:
            hot_predicates[rank] = (
                col(name) <= len(hot_hashes)
                if is_encoded
                else xxhash64(name).isin(hot_hashes)
            )
    names = [df.columns[row.column] for row in column_stats]
    encoded_df = write_version(
        staged_df.select(placeholder, *cells), f"{scratch_path}/cells"
    )
    return RankedTable(
        encoded_df,
        row_count,
        names,
        [row[1] for row in column_stats],
        [row[2] for row in column_stats],
        hot_predicates,
    )


def _refine_groups(
    group_ids: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split groups by an additional column.

    Return each row's new group ID, and each new group's size and parent group ID. 0 represents null.
    """
    radix = int(codes.max()) + 1
    keys = (group_ids * radix + codes) * ((group_ids > 0) & (codes > 0))
    if (int(group_ids.max()) + 1) * radix <= 2 * len(keys):
        sizes = np.bincount(keys)
        return keys, sizes[1:], np.arange(1, len(sizes)) // radix
    unique_keys, dense_ids, sizes = np.unique(
        np.append(keys, 0), return_inverse=True, return_counts=True
    )
    return dense_ids[:-1], sizes[1:], unique_keys[1:] // radix


def _get_candidate_columns(candidates: Iterable[tuple[int, Candidate]]) -> list[int]:
    return sorted(
        {
            column
            for _, candidate in candidates
            for column in (*candidate.determinant, candidate.dependent)
        }
        - {None}
    )


def _get_cell_column_names(candidates_by_anchor: _CandidatesByAnchor) -> list[str]:
    return [
        f"cell_{column}"
        for column in _get_candidate_columns(chain(*candidates_by_anchor.values()))
    ]


def _encode_columns(
    cells: pa.Table, candidates: Iterable[tuple[int, Candidate]]
) -> dict[int, np.ndarray]:
    """Dictionary-encode the candidates' columns within a chunk. Codes start at 1, and 0 represents null."""
    codes = {}
    for column in _get_candidate_columns(candidates):
        indices = cells[f"cell_{column}"].combine_chunks().dictionary_encode().indices
        codes[column] = indices.fill_null(-1).to_numpy().astype(np.int64) + 1
    return codes


def _compute_chunk_stats(
    codes: dict[int, np.ndarray], candidates: Sequence[tuple[int, Candidate]]
) -> pa.Table:
    """Compute candidate stats for a chunk. Consecutive candidates reuse the groups of a shared determinant prefix."""
    stats = []
    for prefix, prefix_candidates in groupby(
        candidates, lambda entry: entry[1].determinant[:-1]
    ):
        prefix_group_ids = np.ones_like(next(iter(codes.values())))
        for column in prefix:
            prefix_group_ids = _refine_groups(prefix_group_ids, codes[column])[0]
        for last_column, determinant_candidates in groupby(
            prefix_candidates, lambda entry: entry[1].determinant[-1]
        ):
            group_ids, group_sizes, _ = _refine_groups(
                prefix_group_ids, codes[last_column]
            )
            for candidate_id, (_, dependent) in determinant_candidates:
                sizes = mode_counts = group_sizes
                if dependent is not None:
                    _, sizes, parent_ids = _refine_groups(group_ids, codes[dependent])
                    mode_counts = np.maximum.reduceat(
                        sizes, np.flatnonzero(np.diff(parent_ids, prepend=-1))
                    )
                stats.append(
                    (
                        candidate_id,
                        sizes.sum(),
                        np.count_nonzero(mode_counts),
                        sizes.sum() - mode_counts.sum(),
                    )
                )
    return pa.table(
        list(np.array(stats, np.int64).T), ["candidate", *CandidateStats._fields]
    )


def _iter_anchor_chunks(
    batches: Iterator[pa.RecordBatch],
    candidates_by_anchor: _CandidatesByAnchor,
    chunk_rows: int,
) -> Iterator[
    tuple[pa.Table, np.ndarray, dict[int, np.ndarray], list[tuple[int, Candidate]]]
]:
    """Yield (chunk, flagged row indices, codes of those rows, candidates) for each chunk and anchor."""
    for chunk in combine_batches(batches, chunk_rows):
        chunk = chunk.combine_chunks()
        codes = _encode_columns(chunk, chain(*candidates_by_anchor.values()))
        for anchor, candidates in candidates_by_anchor.items():
            if len(row_indices := np.flatnonzero(chunk[f"for_{anchor}"].to_numpy())):
                yield chunk, row_indices, {
                    column: codes[column][row_indices]
                    for column in _get_candidate_columns(candidates)
                }, candidates


def _flag_anchor_rows(
    cells: DataFrame,
    candidates_by_anchor: _CandidatesByAnchor,
    predicates: dict[int, Column],
) -> DataFrame:
    """Select the candidates' columns, add one flag per anchor, and keep rows with at least one flag set.

    A flag is set when the anchor value is non-null and satisfies the anchor's predicate, if it has one.
    """
    flags = {
        f"for_{anchor}": col(f"cell_{anchor}").isNotNull()
        & predicates.get(anchor, True)
        for anchor in candidates_by_anchor
    }
    return (
        cells.select(_get_cell_column_names(candidates_by_anchor))
        .withColumns(flags)
        .filter(greatest(lit(False), *flags))
    )


def _compute_bucket_stats(
    table: RankedTable,
    candidates_by_anchor: _CandidatesByAnchor,
    num_buckets: int,
    bucket_range: range,
) -> DataFrame:
    """Compute candidate stats over rows whose anchor value is not hot and hashes into ``bucket_range``."""

    def build_partition_key(anchor: int) -> Column:
        value = col(f"cell_{anchor}")
        bucket = pmod(xxhash64(value), lit(num_buckets))
        is_not_hot = value.isNotNull() & ~table.is_common.get(anchor, lit(False))
        return when(
            is_not_hot & bucket.between(bucket_range.start, bucket_range.stop - 1),
            anchor * num_buckets + bucket,
        )

    def compute_stats(chunk: pa.Table) -> pa.Table:
        candidates = candidates_by_anchor[chunk["place"][0].as_py() // num_buckets]
        return _compute_chunk_stats(_encode_columns(chunk, candidates), candidates)

    num_partitions = max(
        int(table.cells.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        len(bucket_range) // 4,
    )
    return (
        table.cells.select(
            *_get_cell_column_names(candidates_by_anchor),
            explode(array(*map(build_partition_key, candidates_by_anchor))).alias(
                "place"
            ),
        )
        .filter(col("place").isNotNull())
        .repartition(num_partitions, "place")
        .groupBy("place")
        .applyInArrow(compute_stats, _STATS_SCHEMA)
    )


def _sum_partial_stats(partial_stats: DataFrame, num_candidates: int) -> np.ndarray:
    summed = (
        partial_stats.groupBy("candidate")
        .agg(*[F.sum(name).alias(name) for name in CandidateStats._fields])
        .toArrow()
    )
    totals = np.zeros((len(CandidateStats._fields), num_candidates), np.int64)
    totals[:, summed["candidate"].to_numpy()] = [
        summed[name].to_numpy() for name in CandidateStats._fields
    ]
    return totals


def _compute_group_stats(
    flagged_df: DataFrame, candidates_by_anchor: _CandidatesByAnchor, chunk_rows: int
) -> DataFrame:
    """Compute candidate stats over the rows flagged for each candidate's anchor, returning one row per group."""

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, row_indices, codes, candidates in _iter_anchor_chunks(
            batches, candidates_by_anchor, chunk_rows
        ):
            for candidate_id, (determinant, dependent) in candidates:
                columns, group_ids = (
                    *determinant,
                    determinant[0] if dependent is None else dependent,
                ), np.ones_like(row_indices)
                for column in columns:
                    group_ids, sizes, _ = _refine_groups(group_ids, codes[column])
                # Codes are local to the chunk, so key each combination by the values of a representative row.
                representatives = np.zeros(len(sizes) + 1, np.int64)
                representatives[group_ids] = row_indices
                representatives = representatives[1:][sizes > 0]
                *key, value = (
                    chunk[f"cell_{index}"]
                    .chunk(0)
                    .take(representatives)
                    .cast(pa.string())
                    for index in columns
                )
                row_major_indices = (
                    np.arange(len(key) * len(representatives))
                    .reshape(len(key), len(representatives))
                    .T.ravel()
                )
                offsets = np.arange(
                    0, len(row_major_indices) + 1, len(key), dtype=np.int32
                )
                yield pa.record_batch(
                    {
                        "candidate": np.full(len(representatives), candidate_id),
                        "key": pa.ListArray.from_arrays(
                            offsets, pa.concat_arrays(key).take(row_major_indices)
                        ),
                        "value": value,
                        "count": sizes[sizes > 0],
                    }
                )

    return (
        flagged_df.mapInArrow(
            count_values,
            "candidate bigint, key array<string>, value string, count bigint",
        )
        .groupBy("candidate", "key", "value")
        .agg(F.sum("count").alias("count"))
        .groupBy("candidate", "key")
        .agg(
            F.sum("count").alias("rows"),
            (F.sum("count") - F.max("count")).alias("violations"),
        )
        .withColumn("groups", lit(1))
    )


def measure_candidates(
    table: RankedTable,
    candidates: Sequence[Candidate],
    may_hold: Callable[[CandidateStats], np.ndarray],
) -> dict[Candidate, CandidateStats]:
    """Return exact stats for every candidate that is not pruned by ``may_hold``.

    ``may_hold`` receives partial stats in sorted candidate order. They cover a subset of the rows and may split
    groups, so the violations and the difference between rows and groups are lower bounds on the true values.
    """
    if not candidates:
        return {}
    spark, candidates = table.cells.sparkSession, sorted(candidates)
    chunk_rows = int(spark.conf.get(CHUNK_SETTING, CHUNK_ROWS))
    num_candidates = len(candidates)

    def group_by_anchor(mask: np.ndarray) -> _CandidatesByAnchor:
        selected = [
            (candidate_id, candidates[candidate_id])
            for candidate_id in np.flatnonzero(mask).tolist()
        ]
        return {
            anchor: list(entries)
            for anchor, entries in groupby(
                selected, lambda entry: entry[1].determinant[0]
            )
        }

    def compute_map_side_stats(
        cells: DataFrame,
        candidates_by_anchor: _CandidatesByAnchor,
        predicates: dict[int, Column],
    ) -> np.ndarray:
        def compute_partition_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, _, codes, anchor_candidates in _iter_anchor_chunks(
                batches, candidates_by_anchor, chunk_rows
            ):
                yield from _compute_chunk_stats(codes, anchor_candidates).to_batches()

        return _sum_partial_stats(
            _flag_anchor_rows(cells, candidates_by_anchor, predicates).mapInArrow(
                compute_partition_stats, _STATS_SCHEMA
            ),
            num_candidates,
        )

    is_active, exact_stats = np.ones(num_candidates, bool), np.zeros(
        (len(CandidateStats._fields), num_candidates), np.int64
    )
    # Skip the sample pass for anchors whose cardinality approaches the chunk size: a group's rows rarely share a chunk.
    if candidates_by_anchor := group_by_anchor(
        np.array(
            [
                2 * table.distinct[candidate.determinant[0]] <= chunk_rows
                for candidate in candidates
            ]
        )
    ):
        is_active &= may_hold(
            CandidateStats(
                *compute_map_side_stats(
                    table.cells.sample(INITIAL_SAMPLE_FRACTION, seed=0),
                    candidates_by_anchor,
                    {},
                )
            )
        )

    num_buckets = math.ceil(2 * table.size / chunk_rows)
    for start, end in pairwise(
        sorted({0, *(int(fraction * num_buckets) for fraction in SAMPLE_FRACTIONS)})
    ):
        if candidates_by_anchor := group_by_anchor(is_active):
            exact_stats += _sum_partial_stats(
                _compute_bucket_stats(
                    table, candidates_by_anchor, num_buckets, range(start, end)
                ),
                num_candidates,
            )
            is_active &= may_hold(CandidateStats(*exact_stats))

    has_hot_values = np.array(
        [candidate.determinant[0] in table.is_common for candidate in candidates]
    )
    if candidates_by_anchor := group_by_anchor(is_active & has_hot_values):
        is_active &= may_hold(
            CandidateStats(
                *(
                    exact_stats
                    + compute_map_side_stats(
                        table.cells, candidates_by_anchor, table.is_common
                    )
                )
            )
        )
        remaining_ids = np.flatnonzero(is_active & has_hot_values)
        for start in range(0, len(remaining_ids), CANDIDATES_PER_SHUFFLE):
            candidates_by_anchor = group_by_anchor(
                np.isin(
                    np.arange(num_candidates),
                    remaining_ids[start : start + CANDIDATES_PER_SHUFFLE],
                )
            )
            hot_df = _flag_anchor_rows(
                table.cells, candidates_by_anchor, table.is_common
            )
            exact_stats += _sum_partial_stats(
                _compute_group_stats(hot_df, candidates_by_anchor, chunk_rows),
                num_candidates,
            )
    return {
        candidates[candidate_id]: CandidateStats(*exact_stats[:, candidate_id].tolist())
        for candidate_id in np.flatnonzero(is_active)
    }
