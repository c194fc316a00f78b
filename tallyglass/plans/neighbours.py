"""Batch k-nearest-neighbour join between query vectors and stored item vectors.

Queries are only matched with items in the same *scope*, such as a session. The unit of work is a
*tile*, a bounded set of queries and items compared in one task. Each tile emits only the top ``k``
per query, so the full set of pairs is never shuffled.

Large item sets are partitioned into Voronoi cells around sampled centres. A query searches its own
cell first, then only the cells whose boundary is closer than its current k-th neighbour, so the
result is exact. In high dimensions this still covers a large fraction of the cells, so fine-grained
cells are built within a tile, where probing another cell does not replicate any rows.

A typical scope fits in one tile, and a large one is hash-partitioned into several. A very large one
is split recursively into cells of about half a tile until they fit. These cells become the scopes
``<scope>/0``, ``<scope>/1`` and so on.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from tallyglass.plans.skew import BROADCAST_ROWS, BROADCAST_SETTING
from tallyglass.sources.storage import ensure_checkpoint_dir

# Session config key and default for the maximum number of queries, and of items, per tile.
TILE_SETTING = "spark.tallyglass.tileRows"
TILE_ROWS = "65536"
# Number of rows compared with all centres in one matrix multiplication.
ROWS_PER_MATMUL = 1024

_POINT_COLUMNS = ("scope", "is_query", "id", "vector", "time", "tie")
_PAIRS_PER_MATMUL = 1 << 20
# Upper bound on the relative error of a squared distance computed by matrix multiplication.
_ROUNDING_TOLERANCE = 1e-10
# Target two cells per tile when splitting a scope, leaving headroom for uneven cell sizes.
_SAMPLES_PER_CELL = 16
_CELLS_PER_TILE = 2
_MAX_SAMPLED_TILES = 4
_MAX_SAMPLES = 16_384
# Break-even point: when each side fills this many tiles, splitting into cells shuffles about as much as tiling.
_MIN_TILES_TO_SPLIT = 8
# Target cell size within a tile. A tile is split only if its queries and its items would each fill a few cells.
_ITEMS_PER_CELL, _FEWEST_CELLS = 256, 4
# Each split produces up to about a thousand cells, so this depth is enough for any dataset.
_MAX_SPLIT_DEPTH = 4


class _SearchConfig(NamedTuple):
    k: int
    radius: float
    by_direction: bool
    tile_rows: int
    tasks: int


def find_nearest_neighbours(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    *,
    radius: float = math.inf,
    by_direction: bool = False,
) -> DataFrame:
    """Return ``query_id``, ``place``, ``item_id``, ``distance`` and ``cosine`` for each query's ``k`` nearest items.

    Both inputs need ``scope``, a unique ``id`` and ``vector``, all non-null. If they also have
    ``time`` and optionally the tie-breaker ``tie``, a query only matches items that sort strictly
    before it on those columns. Items within ``radius`` are ranked by Euclidean distance, then by
    ascending id. ``by_direction`` normalises all vectors to unit length first, which ranks by cosine
    similarity. If a query appears in several scopes, the result contains at least its ``k`` nearest
    items across all of them.
    """
    spark = queries.sparkSession
    ensure_checkpoint_dir(spark)
    tile_rows = int(spark.conf.get(TILE_SETTING, TILE_ROWS))
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    config = _SearchConfig(k, radius, by_direction, tile_rows, num_partitions)

    points = items.withColumn("is_query", lit(False)).unionByName(
        queries.withColumn("is_query", lit(True))
    )
    defaults = {"time": col("is_query").cast("int"), "tie": lit(0)}
    points = points.select(
        *[
            name if name in points.columns else defaults[name].alias(name)
            for name in _POINT_COLUMNS
        ]
    )
    oversized = _find_oversized_scopes(points, config)
    if oversized is None:
        return _search_tiles(points, None, config)
    small_scope_matches = _search_tiles(
        points.join(oversized, "scope", "left_anti"), None, config
    )

    # Hex-encode scope names so they cannot collide with another scope's cell names.
    root_scope = F.hex("scope")
    remaining = points.join(oversized, "scope", "left_semi").withColumns(
        {"scope": root_scope, "top": root_scope, "reach": lit(None).cast("double")}
    )
    oversized = oversized.withColumn("scope", root_scope)
    completed, splits = [], []
    # If either side spans only a few tiles, replicating it is cheaper than splitting into cells.
    should_split = not oversized.filter(
        least("queries", "items") > _MIN_TILES_TO_SPLIT * tile_rows
    ).isEmpty()
    while should_split and oversized is not None and len(splits) < _MAX_SPLIT_DEPTH:
        centres = _fit_cells(
            remaining.filter(~col("is_query")), oversized, config
        ).checkpoint()
        if centres.isEmpty():
            break
        splits.append((oversized, centres))
        remaining = _assign_to_cells(remaining, oversized, centres, config).checkpoint()
        oversized = _find_oversized_scopes(remaining, config)
        if oversized is not None:
            completed.append(remaining.join(oversized, "scope", "left_anti"))
            remaining = remaining.join(oversized, "scope", "left_semi")
    if oversized is not None:
        # Scopes that are still oversized may be mostly duplicates of one vector, which splitting cannot separate.
        remaining = _drop_redundant_duplicates(remaining, config).checkpoint()
        oversized = _find_oversized_scopes(remaining, config)
    assigned = reduce(DataFrame.unionByName, completed, remaining)

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(
            desc("cosine") if by_direction else "distance", "item_id"
        )
    )
    own_cell_matches = (
        _search_tiles(assigned, oversized, config)
        .withColumn("place", rank)
        .filter(col("place") <= k)
    )
    if not splits:
        return small_scope_matches.unionByName(own_cell_matches)

    own_cell_matches = own_cell_matches.checkpoint()
    kth_distances = own_cell_matches.filter(col("place") == k).select(
        col("query_id").alias("id"), "distance"
    )
    probes = (
        assigned.filter(col("is_query"))
        .join(kth_distances, "id", "left")
        .withColumn("reach", coalesce("distance", lit(radius)))
        .withColumns({"home": col("scope"), "scope": col("top")})
    )
    for split_scopes, centres in splits:
        probes = _assign_to_cells(probes, split_scopes, centres, config)
    probes = (
        probes.filter(col("scope") != col("home")).select(*_POINT_COLUMNS).checkpoint()
    )
    probe_points = (
        assigned.filter(~col("is_query")).select(*_POINT_COLUMNS).unionByName(probes)
    )
    other_cell_matches = _search_tiles(
        probe_points, _find_oversized_scopes(probe_points, config), config
    )
    large_scope_matches = (
        own_cell_matches.unionByName(other_cell_matches)
        .withColumn("place", rank)
        .filter(col("place") <= k)
    )
    return small_scope_matches.unionByName(large_scope_matches)


def _find_oversized_scopes(
    points: DataFrame, config: _SearchConfig
) -> DataFrame | None:
    """Return the scopes whose ``queries`` or ``items`` count exceeds the tile size, or None if there are none.

    A small result carries a broadcast hint.
    """
    oversized = (
        points.groupBy("scope")
        .agg(
            count_if("is_query").alias("queries"),
            count_if(~col("is_query")).alias("items"),
        )
        .filter(greatest("queries", "items") > config.tile_rows)
        .checkpoint()
    )
    count = oversized.count()
    if not count:
        return None
    can_broadcast = count <= int(
        points.sparkSession.conf.get(BROADCAST_SETTING, BROADCAST_ROWS)
    )
    return broadcast(oversized) if can_broadcast else oversized


def _fit_cells(
    items: DataFrame, scope_sizes: DataFrame, config: _SearchConfig
) -> DataFrame:
    """Fit cell ``centres`` for each scope with more than a tile of items, using a bounded sample in a single task."""

    def fit_centres(sample: pa.Table) -> pa.Table:
        vectors = as_matrix(sample["vector"].combine_chunks(), config.by_direction)
        centres = seed_centres(
            np.unique(vectors, axis=0), max(1, len(vectors) // _SAMPLES_PER_CELL)
        )
        return pa.table(
            {
                "scope": sample["scope"][:1],
                "cells": [len(centres)],
                "centres": [centres.tobytes()],
            }
        )

    sample_fraction = _SAMPLES_PER_CELL * _CELLS_PER_TILE / config.tile_rows
    sample_size = least(
        col("items") * sample_fraction,
        lit(min(_MAX_SAMPLED_TILES * config.tile_rows, _MAX_SAMPLES)),
    )
    return (
        items.join(scope_sizes, "scope")
        .filter(
            (col("items") > config.tile_rows)
            & (pmod(xxhash64("scope", "vector"), "items") < sample_size)
        )
        .select("scope", "vector")
        .distinct()
        .groupBy("scope")
        .applyInArrow(fit_centres, "scope string, cells bigint, centres binary")
        .filter(col("cells") > 1)
        .drop("cells")
    )


def _assign_to_cells(
    points: DataFrame, scope_sizes: DataFrame, centres: DataFrame, config: _SearchConfig
) -> DataFrame:
    """Assign each point in a split scope to its nearest cell and replicate it to other cells within its ``reach``."""

    def assign_chunk(
        rows: pa.RecordBatch, scope: str, flat_centres: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        vectors = as_matrix(rows["vector"], config.by_direction)
        scope_centres = flat_centres.reshape(-1, vectors.shape[1])
        sq_distances = _squared_distances(vectors, scope_centres)
        row_idx = np.arange(len(rows))
        cell_idx = sq_distances.argmin(axis=1)
        if rows["reach"].null_count < len(rows):
            lower_bounds = _cell_distance_lower_bounds(
                vectors, scope_centres, sq_distances
            )
            row_idx, cell_idx = np.nonzero(
                lower_bounds <= rows["reach"].fill_null(0).to_numpy()[:, None]
            )
        cell_names = pa.array([f"{scope}/{i}" for i in range(len(scope_centres))])
        for offset in range(0, len(row_idx), 8 * ROWS_PER_MATMUL):
            chunk = slice(offset, offset + 8 * ROWS_PER_MATMUL)
            yield rows.take(row_idx[chunk]).set_column(
                rows.schema.get_field_index("scope"),
                "scope",
                cell_names.take(cell_idx[chunk]),
            )

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres_by_scope = {}
        for batch in batches:
            for start, end in _find_key_runs(batch["scope"]):
                run = batch[start:end]
                scope = run["scope"][0].as_py()
                header = run["centres"][0]
                if header.is_valid:
                    centres_by_scope = {scope: np.frombuffer(header.as_py())}
                rows = run.filter(run["centres"].is_null()).drop_columns(["centres"])
                for offset in range(0, len(rows), ROWS_PER_MATMUL):
                    chunk = rows.slice(offset, ROWS_PER_MATMUL)
                    yield from (
                        assign_chunk(chunk, scope, centres_by_scope[scope])
                        if scope in centres_by_scope
                        else [chunk]
                    )

    # Salt each scope and replicate its centres to every salt, sorted first so the points can be streamed.
    scope_size = coalesce(col("items") + col("queries"), lit(1))
    num_salts = least(ceil(scope_size / ROWS_PER_MATMUL), lit(config.tasks))
    salted_points = points.join(scope_sizes, "scope", "left").withColumn(
        "part", pmod(xxhash64("id"), num_salts)
    )
    replicated_centres = centres.join(scope_sizes, "scope").withColumn(
        "part", explode(sequence(lit(0), num_salts - 1))
    )
    sorted_rows = (
        salted_points.unionByName(replicated_centres, allowMissingColumns=True)
        .repartition(config.tasks, "scope", "part")
        .sortWithinPartitions("scope", col("centres").isNull())
        .select(*points.columns, "centres")
    )
    return sorted_rows.mapInArrow(assign_partition, sorted_rows.drop("centres").schema)


def _drop_redundant_duplicates(points: DataFrame, config: _SearchConfig) -> DataFrame:
    """Drop items that have ``k`` earlier duplicates with lower ids, since no query can return them.

    The rule holds within any subset of the duplicates, so they are salted across all tasks. Each
    running minimum passes the id it rejects to the next one, so the last yields the k-th lowest id.
    """
    salt = pmod(xxhash64("id"), lit(config.tasks))
    preceding_duplicates = (
        Window.partitionBy("scope", "vector", "part")
        .orderBy("time", "tie", "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    items = points.filter(~col("is_query")).withColumns(
        {"part": salt, "offered": col("id")}
    )
    for _ in range(config.k):
        items = items.withColumn(
            "lowest", F.min("offered").over(preceding_duplicates)
        ).withColumn(
            "offered", when(col("lowest").isNotNull(), greatest("offered", "lowest"))
        )
    retained_items = items.filter(col("lowest").isNull() | (col("id") < col("lowest")))
    return retained_items.select(*points.columns).unionByName(
        points.filter(col("is_query"))
    )


def _search_tiles(
    points: DataFrame, oversized: DataFrame | None, config: _SearchConfig
) -> DataFrame:
    """Return each query's top-k items per tile, hash-partitioning oversized scopes into multiple tiles."""
    tile_key = col("scope")
    if oversized is not None:
        points = points.join(oversized, "scope", "left")
        for side, is_on_side in (
            ("queries", col("is_query")),
            ("items", ~col("is_query")),
        ):
            num_salts = greatest(ceil(col(side) / config.tile_rows), lit(1))
            row_salt = array(pmod(xxhash64("id"), num_salts))
            all_salts = sequence(lit(0), num_salts - 1)
            points = points.withColumn(
                f"{side}_part", explode(when(is_on_side, row_salt).otherwise(all_salts))
            )
        tile_key = concat_ws("/", "scope", "queries_part", "items_part")

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Buffer the last tile of each batch, since it may continue in the next batch.
        buffered = []
        for batch in filter(len, batches):
            batch = pa.concat_batches([*buffered, batch])
            last_tile_start, _ = _find_key_runs(batch["tile"])[-1]
            if last_tile_start:
                yield _search_batch(batch[:last_tile_start], config)
            buffered = [batch[last_tile_start:]]
        for batch in buffered:
            yield _search_batch(batch, config)

    return (
        points.select(tile_key.alias("tile"), *_POINT_COLUMNS[1:])
        .repartition(config.tasks, "tile")
        .sortWithinPartitions("tile", "is_query")
        .mapInArrow(
            search_partition,
            "query_id bigint, place int, item_id bigint, distance double, cosine double",
        )
    )


def _cell_distance_lower_bounds(
    vectors: np.ndarray, centres: np.ndarray, sq_distances: np.ndarray
) -> np.ndarray:
    """Return a lower bound on each vector's distance to each cell, given its squared distances to the centres."""
    # A cell lies entirely beyond the hyperplane halfway between its centre and the vector's nearest centre.
    tolerance = _rounding_error_bound(vectors, centres)[:, None] + np.finfo(float).tiny
    centre_distances = np.sqrt(
        _squared_distances(centres, centres)[sq_distances.argmin(axis=1)] + tolerance
    )
    return (sq_distances - sq_distances.min(axis=1, keepdims=True) - tolerance) / (
        2 * centre_distances
    )


def _non_redundant_indices(
    vectors: np.ndarray, ids: np.ndarray, time_rank: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices left after pruning items that have ``k`` earlier duplicates with lower ids."""
    _, group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )
    redundant = np.lexsort((time_rank, group_ids))
    id_rank = np.argsort(np.argsort(ids)) - group_ids * len(ids)
    for _ in range(k):
        redundant = redundant[
            id_rank[redundant] > np.minimum.accumulate(id_rank[redundant])
        ]
    return np.delete(np.arange(len(ids)), redundant)


def _iter_candidate_pairs(
    vectors: np.ndarray,
    time_rank: np.ndarray,
    queries: np.ndarray,
    items: np.ndarray,
    config: _SearchConfig,
) -> Iterator[np.ndarray]:
    """Yield a tile's candidate (query, item) pairs in chunks, allowing for matrix multiplication rounding error."""
    tolerance = _rounding_error_bound(vectors[queries], vectors[items])
    # For each query, the k smallest squared distances so far and the cutoff for further candidates.
    top_k = np.full((len(queries), min(config.k, len(items))), np.inf)
    cutoff = config.radius**2 + tolerance

    def scan_items(
        query_idx: np.ndarray, cell_items: np.ndarray
    ) -> Iterator[np.ndarray]:
        chunk_size = max(1, _PAIRS_PER_MATMUL // len(cell_items))
        kth = top_k.shape[1] - 1
        for offset in range(0, len(query_idx), chunk_size):
            chunk = query_idx[offset : offset + chunk_size]
            approx_sq_distances = _squared_distances(
                vectors[queries[chunk]], vectors[cell_items]
            )
            if time_rank[cell_items].max() > time_rank[queries[chunk]].min():
                np.putmask(
                    approx_sq_distances,
                    time_rank[cell_items] > time_rank[queries[chunk], None],
                    np.inf,
                )
            has_candidates = approx_sq_distances.min(axis=1) <= cutoff[chunk]
            chunk = chunk[has_candidates]
            approx_sq_distances = approx_sq_distances[has_candidates]
            top_k[chunk] = np.partition(
                np.hstack([top_k[chunk], approx_sq_distances]), kth, axis=1
            )[:, : kth + 1]
            cutoff[chunk] = (
                np.minimum(top_k[chunk, kth], config.radius**2) + tolerance[chunk]
            )
            row_idx, col_idx = np.nonzero(
                approx_sq_distances
                <= np.minimum(cutoff[chunk, None], np.finfo(float).max)
            )
            yield np.stack([queries[chunk[row_idx]], cell_items[col_idx]])

    if min(len(queries), len(items)) < _FEWEST_CELLS * _ITEMS_PER_CELL:
        yield from scan_items(np.arange(len(queries)), items)
        return

    centres = seed_centres(
        vectors[items[:: _ITEMS_PER_CELL // _SAMPLES_PER_CELL]],
        len(items) // _ITEMS_PER_CELL,
    )
    item_chunks = np.split(items, range(ROWS_PER_MATMUL, len(items), ROWS_PER_MATMUL))
    item_cells = np.concatenate(
        [
            _squared_distances(vectors[chunk], centres).argmin(axis=1)
            for chunk in item_chunks
        ]
    )
    items_by_cell = {cell: items[item_cells == cell] for cell in np.unique(item_cells)}
    for query_idx in np.array_split(
        np.arange(len(queries)),
        math.ceil(len(queries) * len(centres) / _PAIRS_PER_MATMUL),
    ):
        query_vectors = vectors[queries[query_idx]]
        sq_distances = _squared_distances(query_vectors, centres)
        query_cells = sq_distances.argmin(axis=1)
        lower_bounds = _cell_distance_lower_bounds(query_vectors, centres, sq_distances)
        for cell, cell_items in items_by_cell.items():
            yield from scan_items(query_idx[query_cells == cell], cell_items)
        for cell, cell_items in items_by_cell.items():
            yield from scan_items(
                query_idx[
                    (query_cells != cell)
                    & (lower_bounds[:, cell] <= np.sqrt(cutoff[query_idx]))
                ],
                cell_items,
            )


def _search_batch(batch: pa.RecordBatch, config: _SearchConfig) -> pa.RecordBatch:
    """Search every tile in a batch. Within each tile, items must precede queries."""
    vectors = as_matrix(batch["vector"], config.by_direction)
    norms = np.linalg.norm(vectors, axis=1)
    ids = batch["id"].to_numpy().astype(np.int64)
    is_query = batch["is_query"].to_numpy(zero_copy_only=False)
    # Rank by time so that an item has a lower rank than a query if and only if it is strictly earlier.
    time_rank = np.argsort(
        np.lexsort((ids, ~is_query, batch["tie"].to_numpy(), batch["time"].to_numpy()))
    )

    def select_top_k(pairs: list[np.ndarray]) -> tuple[np.ndarray, pa.RecordBatch]:
        """Score candidate pairs exactly and return each query's top k, both as index pairs and as result rows."""
        query_idx, item_idx = np.concatenate(
            [np.empty((2, 0), np.int64), *pairs], axis=1
        )
        distance, dot = np.empty((2, len(query_idx)))
        for offset in range(0, len(query_idx), ROWS_PER_MATMUL):
            chunk = slice(offset, offset + ROWS_PER_MATMUL)
            query_vectors = vectors[query_idx[chunk]]
            item_vectors = vectors[item_idx[chunk]]
            distance[chunk], dot[chunk] = np.linalg.norm(
                query_vectors - item_vectors, axis=1
            ), (query_vectors * item_vectors).sum(axis=1)
        norm_product = norms[query_idx] * norms[item_idx]
        cosine = dot / np.where(norm_product > 0, norm_product, 1)
        order = np.lexsort(
            (ids[item_idx], -cosine if config.by_direction else distance, query_idx)
        )
        rank = np.arange(1, len(query_idx) + 1) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        is_match = (rank <= config.k) & (distance[order] <= config.radius)
        top_idx = order[is_match]
        columns = {
            "query_id": ids[query_idx[top_idx]],
            "place": rank[is_match].astype(np.int32),
            "item_id": ids[item_idx[top_idx]],
            "distance": distance[top_idx],
            "cosine": pa.array(cosine[top_idx], mask=norm_product[top_idx] == 0),
        }
        return np.stack([query_idx[top_idx], item_idx[top_idx]]), pa.record_batch(
            columns
        )

    candidates, num_new_pairs = [], 0
    for start, end in _find_key_runs(batch["tile"]):
        first_query = end - np.count_nonzero(is_query[start:end])
        if first_query in (start, end):
            continue
        items = np.arange(start, first_query)
        if len(items) > _ITEMS_PER_CELL:
            items = items[
                _non_redundant_indices(
                    vectors[start:first_query], ids[items], time_rank[items], config.k
                )
            ]
        for pairs in _iter_candidate_pairs(
            vectors, time_rank, np.arange(first_query, end), items, config
        ):
            candidates.append(pairs)
            num_new_pairs += pairs.shape[1]
            if num_new_pairs >= _PAIRS_PER_MATMUL:
                candidates = [select_top_k(candidates)[0]]
                num_new_pairs = 0
    return select_top_k(candidates)[1]


def as_matrix(vectors: pa.ListArray, unit_length: bool = False) -> np.ndarray:
    """Convert non-null vectors of equal dimension to the rows of a float64 matrix.

    With ``unit_length``, rows are normalised and must not be all zeros.
    """
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return (
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        if unit_length
        else matrix
    )


def seed_centres(sample: np.ndarray, max_centres: int) -> np.ndarray:
    """Pick up to ``max_centres`` k-means++ seeds from a small sample and return the mean of each seed's cluster."""
    rng = np.random.default_rng(0)
    sq_norms = np.vecdot(sample, sample)
    seeds = [0]
    min_sq_distances = np.full(len(sample), np.inf)
    while len(seeds) < max_centres:
        min_sq_distances = np.clip(
            sq_norms + sq_norms[seeds[-1]] - 2 * (sample @ sample[seeds[-1]]),
            0,
            min_sq_distances,
        )
        if not min_sq_distances.any():
            break
        seeds.append(
            rng.choice(len(sample), p=min_sq_distances / min_sq_distances.sum())
        )
    chunks = np.split(sample, range(ROWS_PER_MATMUL, len(sample), ROWS_PER_MATMUL))
    labels = np.concatenate(
        [_squared_distances(chunk, sample[seeds]).argmin(axis=1) for chunk in chunks]
    )
    return np.array(
        [sample[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between rows with a single matrix multiplication."""
    sq_distances = -2 * left @ right.T
    sq_distances += np.vecdot(left, left)[:, None]
    sq_distances += np.vecdot(right, right)
    return np.maximum(sq_distances, 0, out=sq_distances)


def _rounding_error_bound(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return an upper bound on the rounding error of ``_squared_distances`` for each row of ``left``."""
    return (
        _ROUNDING_TOLERANCE
        * 2
        * (np.vecdot(left, left) + np.vecdot(right, right).max())
    )


def _find_key_runs(keys: pa.Array) -> list[tuple[int, int]]:
    """Return the start and exclusive end offset of each run of equal keys."""
    ends = pc.run_end_encode(keys).run_ends.to_pylist()
    return list(zip([0, *ends], ends))
