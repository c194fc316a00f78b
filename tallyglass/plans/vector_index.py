"""A persistent inverted file (IVF) index for cosine search. A query probes only the nearest lists of vectors.

The caller sets the number of lists, and search within the probed lists is exact. For a table that keeps growing
or changing, see ``quantised_index``. An index is a directory containing these tables::

    centres     list_no and unit-length centre; written last when an index is built
    lists       the indexed rows, partitioned by list_no
    sizes       row count per list and the number of lists to probe; written after every load
    searches    for every search, the number of lists probed and the fraction of all pairs compared

Rows and queries have a unique ``id`` and an ``embedding``. Null and all-zero embeddings have no direction
and are excluded. Only centres and bounded samples are collected to the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_max,
    array_min,
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from tallyglass.plans.neighbours import (
    ROWS_PER_MATMUL,
    as_matrix,
    find_nearest_neighbours,
    seed_centres,
)
from tallyglass.sources.storage import (
    ensure_checkpoint_dir,
    glob_paths,
    get_latest_version_path,
    write_version,
)

# Number of candidate vectors sampled per list when choosing the initial centres.
CANDIDATES_PER_LIST = 32
# K-means has converged when updating the centres would improve mean cosine similarity by at most this much.
CONVERGENCE_TOLERANCE = 0.0009
# Probe calibration: the number of indexed vectors used as trial queries, neighbours per trial, and target recall.
# The target leaves a margin to keep recall above 90% on real queries.
TRIALS = 500
TRIAL_NEIGHBOURS = 5
TRIAL_RECALL = 0.96

CENTRES_SCHEMA = "list_no int, centre array<double>"
MEMBERS_SCHEMA = "id bigint, embedding array<float>, list_no int"
SIZES_SCHEMA = "list_no int, rows bigint, probes int, measured_on bigint"


def has_nonzero_embedding() -> Column:
    return (array_max("embedding") != 0) | (array_min("embedding") != 0)


def filter_nonzero_embeddings(df: DataFrame) -> DataFrame:
    return df.filter(has_nonzero_embedding())


def _normalize_rows(matrix: np.ndarray, otherwise: np.ndarray) -> np.ndarray:
    """L2-normalize each row, falling back to ``otherwise`` for rows with zero norm."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.where(norms > 0, matrix / np.where(norms > 0, norms, 1), otherwise)


def _iter_cosine_batches(
    batches: Iterator[pa.RecordBatch], unit_vectors: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield bounded chunks of rows with their cosine similarities to each of ``unit_vectors``."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_MATMUL):
            chunk = batch.slice(start, ROWS_PER_MATMUL)
            yield chunk, as_matrix(
                chunk["embedding"], unit_length=True
            ) @ unit_vectors.T


def _read_centres(spark: SparkSession, index_path: str) -> np.ndarray:
    centres_table = (
        spark.read.schema(CENTRES_SCHEMA)
        .parquet(f"{index_path}/centres")
        .toArrow()
        .sort_by("list_no")
    )
    return np.array(centres_table["centre"].to_pylist())


def _fit_centres(vectors: DataFrame, num_lists: int) -> np.ndarray:
    """Fit spherical k-means on all vectors. Each iteration computes per-list partial sums within each task."""
    embedding_hash = xxhash64("embedding")
    distinct_count = vectors.agg(approx_count_distinct(embedding_hash)).first()[0]
    if not distinct_count:
        return np.empty((0, 0))
    # Downsample by hash first to avoid sending a full set of candidates from every task.
    num_candidates = num_lists * CANDIDATES_PER_LIST
    sampled_df = vectors.filter(
        pmod(embedding_hash, lit(distinct_count)) < 2 * num_candidates
    )
    candidates = (
        sampled_df.distinct()
        .orderBy(embedding_hash)
        .limit(num_candidates)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    seeds = seed_centres(as_matrix(candidates, unit_length=True), num_lists)
    centres = _normalize_rows(seeds, otherwise=np.eye(1, seeds.shape[1]))

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # One row per list: the sum of its unit vectors, with their count in the last column.
        sums = np.zeros((len(centres), centres.shape[1] + 1))
        for chunk, cosines in _iter_cosine_batches(batches, centres):
            points = as_matrix(chunk["embedding"], unit_length=True)
            np.add.at(
                sums,
                cosines.argmax(axis=1),
                np.column_stack([points, np.ones(len(points))]),
            )
        flat_indices = np.flatnonzero(sums)
        yield pa.record_batch({"slot": flat_indices, "total": sums.flat[flat_indices]})

    while True:
        partial_sums = vectors.mapInArrow(
            compute_partial_sums, "slot bigint, total double"
        )
        merged_sums = (
            partial_sums.groupBy("slot").agg(F.sum("total").alias("total")).toArrow()
        )
        totals = np.zeros((len(centres), centres.shape[1] + 1))
        totals.flat[merged_sums["slot"].to_numpy()] = merged_sums["total"].to_numpy()
        new_centres = _normalize_rows(totals[:, :-1], otherwise=centres)
        if (
            totals[:, :-1] * (new_centres - centres)
        ).sum() <= CONVERGENCE_TOLERANCE * totals[:, -1].sum():
            return centres
        centres = new_centres


def _assign_to_lists(df: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add each row's ``cosine`` similarity to its nearest centre, and that centre's ``list_no``."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, cosines in _iter_cosine_batches(batches, centres):
            nearest = pa.array(cosines.argmax(axis=1), pa.int32())
            yield chunk.append_column(
                "cosine", pa.array(cosines.max(axis=1))
            ).append_column("list_no", nearest)

    new_fields = [
        StructField("cosine", DoubleType()),
        StructField("list_no", IntegerType()),
    ]
    return df.mapInArrow(assign, StructType([*df.schema, *new_fields]))


def sample_ground_truth_neighbours(
    df: DataFrame, row_count: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return up to ``TRIALS`` sampled rows, and the ``embedding`` of the exact nearest neighbours of each ``trial``.

    Duplicates of a trial's own vector are excluded, since any search finds them. The second result is None
    if there are no neighbours.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Downsample by hash first to avoid sending a full set of candidates from every task.
    sampled_df = df.filter(pmod(xxhash64("id"), lit(max(row_count, 1))) < 2 * TRIALS)
    trials = (
        sampled_df.select("id", "embedding")
        .orderBy(xxhash64("id"))
        .limit(TRIALS)
        .toArrow()
    )
    if not len(trials):
        return df, None
    trial_vectors = as_matrix(trials["embedding"].combine_chunks(), unit_length=True)
    trial_ids = trials["id"].to_numpy()

    def find_partition_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_cosines = np.full((TRIAL_NEIGHBOURS, len(trial_vectors)), -np.inf)
        ids = np.zeros(top_cosines.shape, np.int64)
        for chunk, cosines in _iter_cosine_batches(batches, trial_vectors):
            top_cosines = np.vstack(
                [top_cosines, np.where(cosines < 1 - 1e-9, cosines, -np.inf)]
            )
            ids = np.vstack(
                [ids, np.broadcast_to(chunk["id"].to_numpy()[:, None], cosines.shape)]
            )
            top_indices = np.argpartition(top_cosines, -TRIAL_NEIGHBOURS, axis=0)[
                -TRIAL_NEIGHBOURS:
            ]
            top_cosines = np.take_along_axis(top_cosines, top_indices, 0)
            ids = np.take_along_axis(ids, top_indices, 0)
        tiled_trial_ids = np.tile(trial_ids.astype(np.int64), TRIAL_NEIGHBOURS)
        yield pa.record_batch(
            {"trial": tiled_trial_ids, "id": ids.ravel(), "cosine": top_cosines.ravel()}
        )

    top_k_df = (
        df.select("id", "embedding")
        .mapInArrow(find_partition_top_k, "trial bigint, id bigint, cosine double")
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy("trial").orderBy(desc("cosine"), "id")
            ),
        )
        .filter((col("place") <= TRIAL_NEIGHBOURS) & (col("cosine") > -2))
    )
    neighbours = (
        df.join(broadcast(top_k_df.select("trial", "id")), "id")
        .select("trial", "embedding")
        .toArrow()
    )
    spark = df.sparkSession
    return spark.createDataFrame(trials), (
        spark.createDataFrame(neighbours) if len(neighbours) else None
    )


def _calibrate_probes(members: DataFrame, row_count: int, centres: np.ndarray) -> int:
    """Return the number of lists to probe to reach ``TRIAL_RECALL`` on the trial queries."""
    trials, neighbours = sample_ground_truth_neighbours(members, row_count)
    if neighbours is None:
        return 1
    pairs = neighbours.join(trials.toDF("trial", "asked"), "trial").toArrow()
    query_scores, neighbour_scores = (
        as_matrix(pairs[name].combine_chunks()) @ centres.T
        for name in ("asked", "embedding")
    )
    probes_needed = (
        query_scores
        >= np.take_along_axis(query_scores, neighbour_scores.argmax(axis=1)[:, None], 1)
    ).sum(axis=1)
    return int(np.quantile(probes_needed, TRIAL_RECALL, method="higher")) + 1


def _read_list_sizes(spark: SparkSession, index_path: str) -> list[Row]:
    return (
        spark.read.schema(SIZES_SCHEMA)
        .parquet(get_latest_version_path(spark, f"{index_path}/sizes"))
        .collect()
    )


def _write_list_sizes(
    spark: SparkSession,
    index_path: str,
    centres: np.ndarray,
    probes: int = 1,
    rows_at_calibration: int = 0,
) -> None:
    """Write the list sizes and probe count, recalibrating the probe count whenever the index has doubled in size."""
    members = spark.read.schema(MEMBERS_SCHEMA).parquet(f"{index_path}/lists")
    if (row_count := members.count()) >= 2 * rows_at_calibration:
        probes = _calibrate_probes(members, row_count, centres)
        rows_at_calibration = row_count
    sizes = members.groupBy("list_no").agg(F.count("*").alias("rows"))
    write_version(
        sizes.selectExpr(
            "*", f"{probes} AS probes", f"{rows_at_calibration}L AS measured_on"
        ),
        f"{index_path}/sizes",
    )


def build_index(df: DataFrame, index_path: str, num_lists: int) -> None:
    """Build an index over ``df`` with at most ``num_lists`` lists, overwriting any existing one. All columns are stored."""
    nonzero_df = filter_nonzero_embeddings(df)
    centres = _fit_centres(nonzero_df.select("embedding"), num_lists)
    assigned_df = _assign_to_lists(nonzero_df, centres).hint("rebalance", "list_no")
    assigned_df.write.mode("overwrite").partitionBy("list_no").parquet(
        f"{index_path}/lists"
    )
    _write_list_sizes(df.sparkSession, index_path, centres)
    centres_table = pa.table(
        {
            "list_no": np.arange(len(centres), dtype=np.int32),
            "centre": pa.array(centres.tolist(), pa.list_(pa.float64())),
        }
    )
    df.sparkSession.createDataFrame(centres_table).coalesce(1).write.mode(
        "overwrite"
    ).parquet(f"{index_path}/centres")


def extend_index(df: DataFrame, index_path: str, num_lists: int) -> None:
    """Append rows that are not yet indexed, without refitting the centres. Build the index if it is missing or empty."""
    spark = df.sparkSession
    if not glob_paths(spark, f"{index_path}/centres/_SUCCESS") or not len(
        centres := _read_centres(spark, index_path)
    ):
        build_index(df, index_path, num_lists)
        return
    # New rows usually have higher ids, so filtering on the minimum id lets the scan skip older files.
    min_id = df.agg(F.min("id")).first()[0]
    indexed_df = (
        spark.read.schema(MEMBERS_SCHEMA)
        .parquet(f"{index_path}/lists")
        .filter(col("id") >= min_id)
    )
    new_df = _assign_to_lists(
        filter_nonzero_embeddings(df).join(indexed_df, "id", "left_anti"), centres
    )
    new_df.hint("rebalance", "list_no").write.mode("append").partitionBy(
        "list_no"
    ).parquet(f"{index_path}/lists")
    previous_stats = _read_list_sizes(spark, index_path)[0]
    _write_list_sizes(
        spark, index_path, centres, previous_stats.probes, previous_stats.measured_on
    )


def search_index(
    queries: DataFrame,
    index_path: str,
    k: int,
    *,
    probes: int | None = None,
    min_cosine: float = -2.0,
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, ``place``, ``item_id``, ``list_no``, ``cosine``, ``probed``.

    Each query runs an exact search over the lists of its ``probes`` nearest centres; no other list is read.
    ``probes`` defaults to the value that gave well over 90% recall at the last calibration.
    """
    spark = queries.sparkSession
    ensure_checkpoint_dir(spark)
    centres = _read_centres(spark, index_path)
    sizes = _read_list_sizes(spark, index_path)
    queries = (
        filter_nonzero_embeddings(queries)
        .select("id", "embedding")
        .filter(lit(len(centres) > 0))
    )
    probes = min(
        probes or max((size.probes for size in sizes), default=0), len(centres)
    )

    def select_probe_lists(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, cosines in _iter_cosine_batches(batches, centres):
            nearest = np.sort(
                np.argsort(-cosines, axis=1, kind="stable")[:, :probes]
            ).astype(np.int32)
            offsets = np.arange(0, nearest.size + 1, probes, dtype=np.int32)
            yield chunk.append_column(
                "probed", pa.ListArray.from_arrays(offsets, nearest.ravel())
            )

    routed_queries = queries.mapInArrow(
        select_probe_lists, "id bigint, embedding array<float>, probed array<int>"
    ).checkpoint()
    query_probes = routed_queries.select(
        "id", "embedding", explode("probed").alias("list_no")
    )
    query_counts = dict(query_probes.groupBy("list_no").count().collect())
    row_counts = {size.list_no: size.rows for size in sizes}
    total_pairs = (
        sum(query_counts.values()) // max(probes, 1) * sum(row_counts.values())
    )
    compared_pairs = sum(
        count * row_counts.get(list_no, 0) for list_no, count in query_counts.items()
    )
    compared_fraction = compared_pairs / max(total_pairs, 1)
    metrics = {
        "lists": len(centres),
        "probes": probes,
        "pairs": compared_pairs,
        "share_of_pairs": compared_fraction,
    }
    spark.createDataFrame(pa.Table.from_pylist([metrics])).write.mode("append").json(
        f"{index_path}/searches"
    )

    probed_members = (
        spark.read.schema(MEMBERS_SCHEMA)
        .parquet(f"{index_path}/lists")
        .filter(col("list_no").isin(list(query_counts)))
    )
    search_columns = [
        "id",
        col("list_no").cast("string").alias("scope"),
        col("embedding").alias("vector"),
    ]
    rank_window = Window.partitionBy("query_id").orderBy(desc("cosine"), "item_id")
    return (
        find_nearest_neighbours(
            query_probes.select(*search_columns),
            probed_members.select(*search_columns),
            k,
            by_direction=True,
        )
        .filter(col("cosine") >= min_cosine)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= k)
        .join(routed_queries.select(col("id").alias("query_id"), "probed"), "query_id")
        .join(probed_members.select(col("id").alias("item_id"), "list_no"), "item_id")
        .select("query_id", "place", "item_id", "list_no", "cosine", "probed")
    )
