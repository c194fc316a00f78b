"""Delete and update memories while keeping the table and its vector index in sync.

An *indexed store* is a directory containing the delta table ``memories`` and its ``index``. An update appends
a newer ``revision`` of a row, and a delete appends a tombstone: a revision with a null message.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, col, desc, lit, row_number, when

from tallyglass.functions.text import WHITESPACE
from tallyglass.operators.memory import DEDUP_KEYS, MIN_SCORE, TOP_K
from tallyglass.plans.quantised_index import (
    build_index,
    purge_index,
    search_index,
    update_index,
)
from tallyglass.plans.vector_index import has_nonzero_embedding
from tallyglass.sources.schemas import MEMORIES_SCHEMA
from tallyglass.sources.storage import (
    append_delta,
    list_active_deltas,
    ensure_checkpoint_dir,
    new_scratch_path,
    version_number,
)

REVISIONS_SCHEMA = f"{MEMORIES_SCHEMA}, revision bigint"


def _get_latest_revisions(revisions: DataFrame) -> DataFrame:
    row_num = row_number().over(Window.partitionBy("id").orderBy(desc("revision")))
    return revisions.withColumn("age", row_num).filter(col("age") == 1).drop("age")


def _append_revision(rows: DataFrame, store: str) -> None:
    table_path = f"{store}/memories"
    revision = max(
        map(version_number, list_active_deltas(rows.sparkSession, table_path)),
        default=0,
    )
    append_delta(
        rows.withColumn("revision", lit(revision).cast("bigint")),
        table_path,
        _get_latest_revisions,
    )


def read_indexed_memories(spark: SparkSession, store: str) -> DataFrame:
    """Read the current memories of an indexed store. Only the ids from later deltas are joined to the base data."""
    delta_paths = list_active_deltas(spark, f"{store}/memories")
    reader = spark.read.schema(REVISIONS_SCHEMA)
    base = reader.parquet(*delta_paths[:1])
    deltas = reader.parquet(*delta_paths[1:])
    current = base.join(deltas, "id", "left_anti").unionByName(
        _get_latest_revisions(deltas)
    )
    return current.filter(col("message").isNotNull()).drop("revision")


def initialize_indexed_store(
    spark: SparkSession, memories: DataFrame, store: str
) -> None:
    """Write and index the memories as is. Does nothing if the store already exists."""
    if not list_active_deltas(spark, f"{store}/memories"):
        build_index(memories, f"{store}/index")
        _append_revision(memories.select("id", *DEDUP_KEYS, "embedding", "ts"), store)


def apply_memory_changes(
    spark: SparkSession, store: str, deleted: DataFrame, changed: DataFrame
) -> None:
    """Delete the memories whose ``id`` is in ``deleted``, and update the ``embedding`` of those in ``changed``.

    Unknown ids are ignored. The index is updated first so that a search never returns rows
    deleted from the table. If a run fails between the two writes, rerun it to complete the change.
    """
    ensure_checkpoint_dir(spark)
    stored = read_indexed_memories(spark, store)
    tombstones = stored.join(deleted, "id", "left_semi").select("id")
    updates = (
        stored.join(
            changed.select("id", col("embedding").cast("array<float>").alias("new")),
            "id",
        )
        .join(deleted, "id", "left_anti")
        .filter(~col("embedding").eqNullSafe(col("new")))
        .withColumn("embedding", col("new"))
    )
    revisions = (
        updates.select(*stored.columns)
        .unionByName(tombstones, allowMissingColumns=True)
        .checkpoint()
    )
    if not revisions.isEmpty():
        is_deleted = col("message").isNull()
        update_index(
            f"{store}/index",
            revisions.filter(is_deleted).select("id"),
            revisions.filter(~is_deleted),
        )
        _append_revision(revisions, store)


def compact_memories(spark: SparkSession, store: str, *, purge: bool = False) -> None:
    """Delete blank memories and deduplicate by session, user and message, keeping the lowest id.

    Messages are trimmed before comparison. The retained row gets the latest valid embedding in its
    group. With ``purge``, the index's inverted lists are then rewritten without the deleted entries.
    """
    ensure_checkpoint_dir(spark)
    stored = read_indexed_memories(spark, store)
    dedup_groups = (
        stored.withColumn("message", btrim("message", lit(WHITESPACE)))
        .filter(col("message") != "")
        .groupBy(*DEDUP_KEYS)
        .agg(
            F.min("id").alias("survivor"),
            F.max(when(has_nonzero_embedding(), col("id"))).alias("id"),
        )
        .select("survivor", "id")
        .checkpoint()
    )
    deleted = stored.join(
        dedup_groups.select(col("survivor").alias("id")), "id", "left_anti"
    ).select("id")
    changed = stored.join(
        dedup_groups.filter(col("survivor") != col("id")), "id"
    ).select("survivor", "embedding")
    apply_memory_changes(
        spark, store, deleted.checkpoint(), changed.toDF("id", "embedding")
    )
    if purge:
        purge_index(spark, f"{store}/index")


def search_indexed_store(
    spark: SparkSession,
    store: str,
    requests: DataFrame,
    *,
    k: int = TOP_K,
    min_cosine: float = MIN_SCORE,
    probes: int = 0,
) -> DataFrame:
    """Find each request's approximate nearest neighbours among current memories, across sessions and users."""
    queries = requests.select(
        col("request_id").alias("id"), "embedding"
    ).dropDuplicates(["id"])
    matches = search_index(
        queries, f"{store}/index", k, probes=probes, min_cosine=min_cosine
    )
    return matches.withColumnsRenamed(
        {"query_id": "request_id", "item_id": "memory_id"}
    )


def memory_store_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build an indexed store, remove blank and duplicate memories, and search it for each chat request."""
    store = output or new_scratch_path(spark, "indexed-memories")
    initialize_indexed_store(
        spark,
        spark.read.schema(MEMORIES_SCHEMA).parquet(f"{data_dir}/memories.parquet"),
        store,
    )
    compact_memories(spark, store)
    return search_indexed_store(
        spark, store, spark.read.parquet(f"{data_dir}/chat_requests.parquet")
    )
