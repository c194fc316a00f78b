"""Persistent IVF-PQ index for cosine search that scales with its table and supports incremental updates.

The n vectors are partitioned into about sqrt(n) inverted *lists* by a hierarchical k-means tree with as many
levels as needed. A query descends the tree to its nearest lists, where it is scored against compact
product-quantisation (PQ) codes (Jégou, Douze and Schmid, 2011). Only its top candidates are reranked
exactly. A search therefore shuffles a sixteenth of the probed vectors' bytes and does not read other lists.

An index is a directory with one version per build, each containing::

    centres     the child centres of each tree node
    lists       one directory per update, with one partition per affected list
    catalog     one delta per update, recording the affected lists; writing it commits the update
    model       the codebooks and calibrated search parameters; written last during a build

A deleted or changed row is invalidated by a *tombstone* in the same list, so a search finds all relevant
tombstones without reading any other data.

Rows and queries have a unique ``id`` and an ``embedding``; null and all-zero embeddings are skipped. Only
the codebooks, the tree's root, fixed-size samples and a few statistics per list are collected to the driver.
"""

import math
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DoubleType

from tallyglass.plans.neighbours import (
    ROWS_PER_MATMUL,
    TILE_SETTING,
    as_matrix,
    seed_centres,
)
from tallyglass.plans.skew import broadcast_if_small, salted_join
from tallyglass.plans.vector_index import (
    TRIAL_RECALL,
    sample_ground_truth_neighbours,
    filter_nonzero_embeddings,
)
from tallyglass.sources.storage import (
    list_active_deltas,
    ensure_checkpoint_dir,
    glob_paths,
    get_next_version_path,
)

# Default rows per tile for index searches, unless overridden in the session config.
TILE_ROWS = "4096"
# Maximum children per node, and the number of vectors sampled to fit each child's centre.
FAN_OUT, SAMPLES_PER_CENTRE = 256, 32
# Dimensions encoded by each byte of a PQ code, and the number of vectors sampled to fit the codebooks.
DIMENSIONS_PER_BYTE, CODEBOOK_SAMPLE = 4, 4096
KMEANS_ITERATIONS = 6
# Number of candidates reranked exactly for each requested result.
CANDIDATES_PER_ROW = 4
# ``sync_index`` rebuilds the index once the table has grown by this factor since the last build.
REBUILD_GROWTH_FACTOR = 4

# A tombstone has a null code and carries the ``update`` id of the entry it deletes.
ENTRIES_SCHEMA = """
    id bigint, update string, digest bigint, code binary, half_square float, embedding array<float>, list_no bigint
"""
CATALOG_SCHEMA = "update string, list_no bigint, change bigint"
CENTRES_SCHEMA = "level int, node bigint, children binary"
MODEL_SCHEMA = """
    rows_when_built bigint, levels bigint, fan_out bigint, root array<array<double>>,
    codebooks array<array<array<double>>>, beam bigint, probes bigint
"""


class _Index(NamedTuple):
    folder: str
    rows_when_built: int
    levels: int
    fan_out: int
    root: np.ndarray
    codebooks: np.ndarray | None = None
    # Beam width at the upper tree levels, and the number of lists probed per query.
    beam: int = 1
    probes: int = 1


def _load_index(spark: SparkSession, index_path: str) -> _Index | None:
    success_markers = glob_paths(spark, f"{index_path}/*/model/_SUCCESS")
    if not success_markers:
        return None
    version_path = success_markers[-1].removesuffix("/model/_SUCCESS")
    model = (
        spark.read.schema(MODEL_SCHEMA)
        .parquet(f"{version_path}/model")
        .first()
        .asDict()
    )
    return _Index(
        version_path,
        **model
        | {name: np.array(model[name], np.float32) for name in ("root", "codebooks")},
    )


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return as_matrix(combined, unit_length=True).astype(np.float32)


def _find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points @ centres.T - np.vecdot(centres, centres) / 2).argmax(axis=1)


def _refine_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Refine the centres with a fixed number of k-means iterations."""
    for _ in range(KMEANS_ITERATIONS):
        labels = _find_nearest_centres(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, labels, points)
        counts = np.bincount(labels, minlength=len(centres))[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres).astype(
            np.float32
        )
    return centres


def _split_subvectors(vectors: np.ndarray) -> np.ndarray:
    """Split vectors into one array of subvectors per PQ code byte, zero-padding the last subvector."""
    padded = np.pad(vectors, [(0, 0), (0, -vectors.shape[1] % DIMENSIONS_PER_BYTE)])
    return np.ascontiguousarray(
        padded.reshape(len(vectors), -1, DIMENSIONS_PER_BYTE).swapaxes(0, 1)
    )


def _sample_distinct_vectors(
    df: DataFrame, sample_size: int, num_distinct: int
) -> DataFrame:
    """Return a deduplicated sample of about ``sample_size`` of the ``num_distinct`` distinct vectors."""
    sample = df.filter(pmod(xxhash64("embedding"), lit(num_distinct)) < sample_size)
    return (
        sample.groupBy("embedding")
        .agg(F.min("id").alias("id"))
        .select("id", "embedding")
    )


def _assign_to_children(
    batch: pa.RecordBatch,
    centres: np.ndarray,
    fan_out: int,
    width: int,
    residuals: bool,
) -> pa.RecordBatch:
    """Replicate each row to the ``width`` nearest children of its node."""
    points = _to_unit_vectors(batch["embedding"])
    dot_products = points @ centres.T
    scores = dot_products - np.vecdot(centres, centres) / 2
    child_idx = (
        np.argsort(-scores, axis=1, kind="stable")[:, :width]
        if width > 1
        else scores.argmax(axis=1)[:, None]
    )
    row_idx = np.repeat(np.arange(len(batch)), child_idx.shape[1])
    child_idx = child_idx.ravel()
    residual_vectors = (points[row_idx] - centres[child_idx])[
        :, : points.shape[1] if residuals else 0
    ]
    list_offsets = residual_vectors.shape[1] * np.arange(
        len(row_idx) + 1, dtype=np.int32
    )
    return pa.record_batch(
        {
            "id": batch["id"].take(row_idx),
            "embedding": batch["embedding"].take(row_idx),
            "node": batch["node"].to_numpy()[row_idx] * fan_out + child_idx,
            "nearness": scores[row_idx, child_idx],
            "product": dot_products[row_idx, child_idx],
            "residual": pa.ListArray.from_arrays(
                list_offsets, residual_vectors.ravel()
            ),
        }
    )


def _descend_tree(
    df: DataFrame, index: _Index, *, residuals: bool = False
) -> DataFrame:
    """Route each row to its ``index.probes`` nearest leaf nodes, ranked by ``nearness``.

    ``product`` is the dot product of the normalised embedding and the node's centre. If requested,
    ``residual`` is their difference. Below the root, each node's rows are salted across several tasks
    and its child centres are replicated to each of them.
    """
    spark = df.sparkSession
    root = index.root
    fan_out = index.fan_out
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = "id bigint, embedding array<float>, node bigint, nearness float, product float, residual array<float>"

    def descend_level(points: DataFrame, width: int, with_residuals: bool) -> DataFrame:
        def assign_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            centres = root
            chunk_size = max(1, 8 * ROWS_PER_MATMUL // max(width, 8))
            for batch in batches:
                header_indices = np.flatnonzero(batch["children"].is_valid()).tolist()
                for header_idx, end in zip(
                    [-1, *header_indices], [*header_indices, len(batch)]
                ):
                    if header_idx >= 0:
                        centres = np.frombuffer(
                            batch["children"][header_idx].as_py(), np.float32
                        ).reshape(-1, root.shape[1])
                    for offset in range(header_idx + 1, end, chunk_size):
                        chunk = batch[offset : min(offset + chunk_size, end)]
                        yield _assign_to_children(
                            chunk, centres, fan_out, width, with_residuals
                        )

        return points.mapInArrow(assign_partition, schema)

    points = df.selectExpr(
        "bigint(id)",
        "CAST(embedding AS array<float>)",
        "0L AS node",
        "binary(NULL) AS children",
    )
    for level in range(index.levels):
        is_leaf_level = level == index.levels - 1
        width = index.probes if is_leaf_level else max(index.beam, index.probes)
        if level:
            num_salts = max(8, num_partitions // fan_out ** (level - 1))
            centres = (
                spark.read.schema(CENTRES_SCHEMA)
                .parquet(f"{index.folder}/centres")
                .filter(col("level") == level)
            )
            points = (
                points.select(
                    "id",
                    "embedding",
                    "node",
                    pmod(F.hash("id"), lit(num_salts)).alias("part"),
                )
                .unionByName(
                    centres.withColumn(
                        "part", explode(sequence(lit(0), lit(num_salts - 1)))
                    ),
                    True,
                )
                .repartition("node", "part")
                .sortWithinPartitions("node", col("children").isNull())
            )
        points = descend_level(points, width, residuals and is_leaf_level)
        if level and max(index.beam, index.probes) > 1:
            points = (
                points.withColumn("turn", _probe_rank())
                .filter(col("turn") <= width)
                .drop("turn")
            )
    return points


def _probe_rank() -> Column:
    return row_number().over(Window.partitionBy("id").orderBy(desc("nearness"), "node"))


def _fit_index(
    df: DataFrame, version_path: str, num_rows: int, num_distinct: int, max_fan_out: int
) -> _Index:
    """Fit the tree level by level, each node within a single task, then fit the PQ codebooks."""
    spark = df.sparkSession
    num_lists = max(math.isqrt(num_distinct), 2)
    num_levels = math.ceil(math.log(num_lists, max_fan_out) - 1e-9)
    fan_out = math.ceil(num_lists ** (1 / num_levels))

    def fit_node(sample: pa.Table) -> pa.Table:
        points = _to_unit_vectors(sample.sort_by("id")["embedding"])
        centres = _refine_centres(
            points, seed_centres(points.astype(np.float64), fan_out).astype(np.float32)
        )
        # Each level's sample includes the previous level's, so every non-empty child gets children of its own.
        centres = centres[np.unique(_find_nearest_centres(points, centres))]
        return pa.table(
            {
                "node": sample["node"][:1],
                "children": [centres.tobytes()],
                "dimensions": [points.shape[1]],
            }
        )

    index = _Index(version_path, num_rows, 0, fan_out, np.empty((0, 0)))
    for level in range(num_levels):
        sampled = _descend_tree(
            _sample_distinct_vectors(
                df, SAMPLES_PER_CENTRE * fan_out ** (level + 1), num_distinct
            ),
            index,
        )
        sample_rank = row_number().over(
            Window.partitionBy("node").orderBy(xxhash64("id"))
        )
        level_centres = (
            sampled.select("id", "embedding", "node", sample_rank.alias("draw"))
            .filter(col("draw") <= 4 * SAMPLES_PER_CENTRE * fan_out)
            .groupBy("node")
            .applyInArrow(fit_node, "node bigint, children binary, dimensions bigint")
            .withColumn("level", lit(level))
        )
        level_centres.write.mode("append").parquet(f"{version_path}/centres")
        if not level:
            root_row = (
                spark.read.schema(level_centres.schema)
                .parquet(f"{version_path}/centres")
                .first()
            )
            index = index._replace(
                root=np.frombuffer(root_row.children, np.float32).reshape(
                    -1, root_row.dimensions
                )
            )
        index = index._replace(levels=level + 1)

    sampled = (
        _descend_tree(
            _sample_distinct_vectors(df, CODEBOOK_SAMPLE, num_distinct),
            index,
            residuals=True,
        )
        .select("id", "residual")
        .toArrow()
    )
    subspaces = _split_subvectors(
        as_matrix(sampled.sort_by("id")["residual"].combine_chunks()).astype(np.float32)
    )
    seeds = np.random.default_rng(0).permutation(len(sampled))[:256]
    return index._replace(
        codebooks=np.stack(
            [_refine_centres(subspace, subspace[seeds]) for subspace in subspaces]
        )
    )


def _encode_entries(df: DataFrame, index: _Index) -> DataFrame:
    """Assign each row to its nearest list and PQ-encode it as an index entry.

    ``half_square`` is half the squared norm of the reconstructed vector.
    """
    codebooks = index.codebooks

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            subspaces = _split_subvectors(
                as_matrix(batch["residual"]).astype(np.float32)
            )
            codes = np.stack(
                [
                    _find_nearest_centres(subspace, codebook)
                    for subspace, codebook in zip(subspaces, codebooks)
                ]
            )
            reconstructed = (
                _split_subvectors(_to_unit_vectors(batch["embedding"]))
                - subspaces
                + np.take_along_axis(codebooks, codes[..., None], 1)
            )
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "code": pa.array(
                        np.ascontiguousarray(codes.T, np.uint8)
                        .view(f"V{len(codes)}")
                        .ravel()
                        .tolist()
                    ),
                    "half_square": np.square(reconstructed).sum(axis=(0, 2)) / 2,
                    "embedding": batch["embedding"],
                    "list_no": batch["node"],
                }
            )

    return (
        _descend_tree(df, index._replace(beam=1, probes=1), residuals=True)
        .mapInArrow(
            encode_partition,
            "id bigint, code binary, half_square float, embedding array<float>, list_no bigint",
        )
        .withColumn("digest", xxhash64("embedding"))
    )


def _commit_entries(
    entries: DataFrame, index: _Index, *, replaces_all: bool = False
) -> None:
    """Write entries and tombstones partitioned by list, then commit the update to the catalog."""
    spark = entries.sparkSession
    update_id = uuid.uuid4().hex
    update_col = (
        coalesce("update", lit(update_id))
        if "update" in entries.columns
        else lit(update_id)
    )
    update_path = f"{index.folder}/lists/{update_id}"
    entries = entries.withColumns({"update": update_col, "list": col("list_no")}).hint(
        "rebalance", "list"
    )
    entries.sortWithinPartitions("list", "id").write.partitionBy("list").parquet(
        update_path
    )

    catalog_delta = (
        spark.read.schema(ENTRIES_SCHEMA)
        .parquet(update_path)
        .groupBy(lit(update_id).alias("update"), "list_no")
        .agg((2 * count("half_square") - count("*")).alias("change"))
    )
    catalog_delta.write.parquet(
        get_next_version_path(spark, f"{index.folder}/catalog")
        + ("+0000000001" if replaces_all else "")
    )


def _read_catalog(spark: SparkSession, index: _Index) -> DataFrame:
    return spark.read.schema(CATALOG_SCHEMA).parquet(
        *list_active_deltas(spark, f"{index.folder}/catalog")
    )


def _read_live_entries(catalog: DataFrame, index: _Index) -> DataFrame:
    """Read only the list partitions referenced by the given catalog rows, excluding tombstoned entries."""
    partitions = catalog.select("update", "list_no").collect()
    paths = [
        f"{index.folder}/lists/{update_id}/list={list_no}"
        for update_id, list_no in partitions
    ]
    entries = catalog.sparkSession.read.schema(ENTRIES_SCHEMA).parquet(*paths)
    if len({update_id for update_id, _ in partitions}) <= 1:
        return entries
    is_tombstone = col("half_square").isNull()
    return entries.filter(~is_tombstone).join(
        entries.filter(is_tombstone), ["id", "update"], "left_anti"
    )


def _calibrate_search(df: DataFrame, index: _Index) -> _Index:
    """Tune the beam width and probe count to reach the target recall on a sample of the indexed vectors."""
    sample_queries, neighbours = sample_ground_truth_neighbours(
        df, index.rows_when_built
    )
    if neighbours is None:
        return index
    num_lists = index.fan_out**index.levels
    neighbour_lists = _descend_tree(
        neighbours.withColumnRenamed("trial", "id"), index
    ).select("id", "node")
    width = 8
    while True:
        index = index._replace(beam=min(width, num_lists), probes=min(width, num_lists))
        probed_lists = _descend_tree(sample_queries, index).select(
            "id", "node", _probe_rank().alias("turn")
        )
        probe_ranks = (
            neighbour_lists.join(probed_lists, ["id", "node"], "left")
            .toArrow()["turn"]
            .fill_null(num_lists)
            .to_numpy()
        )
        required_probes = (
            int(np.quantile(probe_ranks, TRIAL_RECALL, method="higher")) + 1
        )
        if required_probes <= width or width >= num_lists:
            return index._replace(probes=min(required_probes, num_lists))
        width *= 4


def build_index(df: DataFrame, index_path: str, *, fan_out: int = FAN_OUT) -> None:
    """Build an index from ``df``, replacing any existing one. If no row is valid, empty the existing index."""
    spark = df.sparkSession
    df = filter_nonzero_embeddings(df.select("id", "embedding"))
    ensure_checkpoint_dir(spark)
    num_rows, num_distinct = df.agg(
        count("*"), approx_count_distinct(xxhash64("embedding"))
    ).first()
    if not num_rows:
        if _load_index(spark, index_path):
            sync_index(df, index_path)
        return
    index = _fit_index(
        df, get_next_version_path(spark, index_path), num_rows, num_distinct, fan_out
    )
    _commit_entries(_encode_entries(df, index), index)
    model = _calibrate_search(df, index)._asdict() | {
        "root": index.root.tolist(),
        "codebooks": index.codebooks.tolist(),
    }
    spark.createDataFrame(pa.Table.from_pylist([model])).drop("folder").write.parquet(
        f"{index.folder}/model"
    )


def _apply_changes(
    index: _Index, df: DataFrame, affected_ids: DataFrame | None
) -> None:
    """Reconcile the entries for ``affected_ids`` (all ids if None) with ``df``, writing only the differences."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    existing = _read_live_entries(_read_catalog(spark, index), index).select(
        "id", "update", "digest", "list_no"
    )
    existing = (
        existing
        if affected_ids is None
        else existing.join(affected_ids, "id", "left_semi")
    )
    incoming = filter_nonzero_embeddings(
        df.selectExpr("id", "CAST(embedding AS array<float>)")
    )
    incoming = incoming.withColumn("digest", xxhash64("embedding"))

    tombstones = existing.join(incoming, ["id", "digest"], "left_anti")
    changes = (
        _encode_entries(incoming.join(existing, ["id", "digest"], "left_anti"), index)
        .unionByName(tombstones, True)
        .checkpoint()
    )
    if not changes.isEmpty():
        _commit_entries(changes, index)


def update_index(index_path: str, deletes: DataFrame, upserts: DataFrame) -> None:
    """Delete the ids in ``deletes`` and insert or update the embeddings in ``upserts``.

    Centres are not refitted. An id is deleted if it appears in both inputs or its new embedding is invalid.
    The update is atomic and idempotent.
    """
    df = upserts.select("id", "embedding").join(deletes, "id", "left_anti")
    if index := _load_index(upserts.sparkSession, index_path):
        _apply_changes(index, df, upserts.select("id").union(deletes.select("id")))
    else:
        build_index(df, index_path)


def sync_index(df: DataFrame, index_path: str) -> None:
    """Update the index to match ``df`` exactly, rebuilding it if it is missing or the table has outgrown it."""
    index = _load_index(df.sparkSession, index_path)
    if (
        index
        and filter_nonzero_embeddings(df).count()
        < REBUILD_GROWTH_FACTOR * index.rows_when_built
    ):
        _apply_changes(index, df, None)
    else:
        build_index(df, index_path)


def purge_index(spark: SparkSession, index_path: str) -> None:
    """Compact all updates into one and drop tombstoned entries, without refitting or re-encoding."""
    if index := _load_index(spark, index_path):
        _commit_entries(
            _read_live_entries(_read_catalog(spark, index), index).drop("update"),
            index,
            replaces_all=True,
        )


def _shortlist_candidates(
    query_probes: DataFrame,
    codes: DataFrame,
    codebooks: np.ndarray,
    num_candidates: int,
) -> DataFrame:
    """Return each query's top candidates by approximate PQ score.

    Both inputs need the tile keys ``list_no``, ``query_part`` and ``item_part``.
    """

    def scan_tile(tile_queries: pa.Table, tile_items: pa.Table) -> pa.Table:
        if not len(tile_queries) or not len(tile_items):
            return pa.schema(
                {"query_id": "int64", "item_id": "int64", "estimate": "float32"}
            ).empty_table()
        code_matrix = np.frombuffer(
            b"".join(tile_items["code"].to_pylist()), np.uint8
        ).reshape(len(tile_items), -1)
        query_vectors = _to_unit_vectors(tile_queries["embedding"])
        residuals = codebooks[np.arange(len(codebooks)), code_matrix].reshape(
            len(tile_items), -1
        )[:, : query_vectors.shape[1]]
        results = []
        top_n = min(num_candidates, len(tile_items))
        for offset in range(0, len(tile_queries), ROWS_PER_MATMUL):
            chunk = slice(offset, offset + ROWS_PER_MATMUL)
            # Equivalent to ranking by the distance between the query and the reconstructed vector.
            scores = (
                query_vectors[chunk] @ residuals.T
                - tile_items["half_square"].to_numpy()
            )
            top_idx = np.argpartition(scores, -top_n, axis=1)[:, -top_n:]
            results.append(
                pa.table(
                    {
                        "query_id": np.repeat(
                            tile_queries["id"].to_numpy()[chunk], top_n
                        ),
                        "item_id": tile_items["id"].to_numpy()[top_idx.ravel()],
                        "estimate": (
                            np.take_along_axis(scores, top_idx, 1)
                            + tile_queries["product"].to_numpy()[chunk, None]
                        ).ravel(),
                    }
                )
            )
        return pa.concat_tables(results)

    tile_keys = ["list_no", "query_part", "item_part"]
    rank_window = Window.partitionBy("query_id").orderBy(desc("estimate"), "item_id")
    return (
        query_probes.groupBy(*tile_keys)
        .cogroup(codes.groupBy(*tile_keys))
        .applyInArrow(scan_tile, "query_id bigint, item_id bigint, estimate float")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= num_candidates)
        .select("query_id", "item_id")
    )


def _salt_skewed_lists(
    df: DataFrame, skewed_lists: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Salt one side of each skewed list and replicate its rows across all salts of the other side."""
    return (
        df.join(skewed_lists, "list_no", "left")
        .fillna(1, [f"{side}_parts", f"{other_side}_parts"])
        .withColumn(f"{side}_part", pmod(xxhash64("id"), col(f"{side}_parts")))
        .withColumn(
            f"{other_side}_part",
            explode(sequence(lit(0), col(f"{other_side}_parts") - 1)),
        )
    )


@arrow_udf(DoubleType())
def _cosine(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array(
        np.vecdot(as_matrix(left, unit_length=True), as_matrix(right, unit_length=True))
    )


def search_index(
    queries: DataFrame,
    index_path: str,
    k: int,
    *,
    probes: int = 0,
    min_cosine: float = -2.0,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``place``, ``item_id`` and the exact ``cosine``.

    ``probes`` defaults to the value calibrated at build time for a recall of well over 90%.
    Duplicate queries are searched once. Comparison counts are appended to the index's ``searches`` table.
    """
    spark = queries.sparkSession
    ensure_checkpoint_dir(spark)
    index = _load_index(spark, index_path)
    if index is None:
        return spark.createDataFrame(
            [], "query_id bigint, place int, item_id bigint, cosine double"
        )
    index = index._replace(probes=probes or index.probes)
    valid_queries = (
        filter_nonzero_embeddings(queries)
        .select("id", "embedding", xxhash64("embedding").alias("digest"))
        .checkpoint()
    )
    distinct_queries = valid_queries.select(
        col("digest").alias("id"), "embedding"
    ).dropDuplicates(["id"])
    query_probes = (
        _descend_tree(distinct_queries, index)
        .selectExpr("id", "embedding", "product", "node AS list_no")
        .checkpoint()
    )

    catalog = _read_catalog(spark, index)
    tile_rows = int(spark.conf.get(TILE_SETTING, TILE_ROWS))
    list_sizes = (
        catalog.select("list_no", col("change").alias("items"))
        .unionByName(
            query_probes.select("list_no", lit(1).alias("queries")),
            allowMissingColumns=True,
        )
        .groupBy("list_no")
        .agg(*[zeroifnull(F.sum(name)).alias(name) for name in ("items", "queries")])
        .checkpoint()
    )
    is_probed = least("items", "queries") > 0
    is_skewed = is_probed & (greatest("items", "queries") > tile_rows)
    num_items, num_pq_pairs, num_skewed = list_sizes.agg(
        F.sum("items"),
        F.sum(col("items") * col("queries").cast("double")),
        count_if(is_skewed),
    ).first()
    salt_counts = [ceil(col(side) / tile_rows) for side in ("items", "queries")]
    skewed_lists = broadcast_if_small(
        list_sizes.filter(is_skewed).select("list_no", *salt_counts), num_skewed
    )
    skewed_lists = skewed_lists.toDF("list_no", "item_parts", "query_parts")

    entries = _read_live_entries(
        catalog.join(list_sizes.filter(is_probed), "list_no", "left_semi"), index
    )
    codes = entries.select("list_no", "id", "code", "half_square", "digest")
    if num_skewed:
        # Skew may come from duplicates of one vector, of which a query can return only the first k.
        duplicate_rank = row_number().over(Window.partitionBy("digest").orderBy("id"))
        codes = codes.withColumn("copy_no", duplicate_rank).filter(col("copy_no") <= k)
    codes = _salt_skewed_lists(
        codes.drop("digest", "copy_no"), skewed_lists, "item", "query"
    )
    query_probes = _salt_skewed_lists(query_probes, skewed_lists, "query", "item")
    candidates = _shortlist_candidates(
        query_probes, codes, index.codebooks, CANDIDATES_PER_ROW * k
    ).checkpoint()

    num_queries = valid_queries.count()
    num_exact_pairs = candidates.count()
    metrics = {
        "probes": index.probes,
        "centres_per_query": index.fan_out
        * (1 + (index.levels - 1) * max(index.beam, index.probes)),
        "coded_pairs": num_pq_pairs,
        "exact_pairs": num_exact_pairs,
        "share_of_pairs": ((num_pq_pairs or 0) + num_exact_pairs)
        / max(num_queries * (num_items or 0), 1),
    }
    spark.createDataFrame(pa.Table.from_pylist([metrics])).write.mode("append").json(
        f"{index_path}/searches"
    )

    candidate_ids = broadcast_if_small(
        candidates.select("item_id").distinct(), min(num_exact_pairs, num_items or 0)
    )
    candidate_vectors = entries.select(col("id").alias("item_id"), "embedding").join(
        candidate_ids, "item_id", "left_semi"
    )
    top_k = (
        salted_join(candidates, candidate_vectors, ["item_id"])
        .join(distinct_queries.toDF("query_id", "question"), "query_id")
        .select(
            col("query_id").alias("digest"),
            "item_id",
            _cosine("question", "embedding").alias("cosine"),
        )
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy("digest").orderBy(desc("cosine"), "item_id")
            ),
        )
        .filter((col("place") <= k) & (col("cosine") >= min_cosine))
    )
    results = salted_join(
        valid_queries.select(col("id").alias("query_id"), "digest"), top_k, ["digest"]
    )
    return results.select("query_id", "place", "item_id", "cosine")
