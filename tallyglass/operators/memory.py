"""The data assistant's vector memory: saving users' questions, retrieving similar ones, and indexing the store.

Rows of ``chat_requests`` that share a ``request_id`` are duplicates and count once. Unless a job says
otherwise, a question only retrieves memories from its own session.

A *store* is partitioned by ``bucket``, a hash of the session id, and is read with ``read_memories``. Its bucket count
and last id are kept under ``_head``, so saving a batch reads only the buckets of that batch's sessions.
A store that outgrows its buckets is rewritten with more, so the data read per batch does not grow with the store.
"""

import os
import uuid
from collections.abc import Collection
from contextlib import closing

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    asc_nulls_last,
    broadcast,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    explode_outer,
    flatten,
    floor,
    greatest,
    least,
    lit,
    pmod,
    raise_error,
    replace,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyglass.functions.embedding import with_hashed_embedding
from tallyglass.functions.text import WHITESPACE
from tallyglass.operators.conversations import NOTHING, RECENT_EVENTS
from tallyglass.plans import quantised_index
from tallyglass.plans.neighbours import find_nearest_neighbours
from tallyglass.plans.skew import (
    BROADCAST_ROWS,
    BROADCAST_SETTING,
    assign_block_number,
    hot_key_salts,
    with_running_totals,
)
from tallyglass.plans.vector_index import (
    CENTRES_SCHEMA,
    build_index,
    extend_index,
    search_index,
)
from tallyglass.sources.schemas import MEMORIES_SCHEMA
from tallyglass.sources.storage import (
    get_latest_partition_paths,
    ensure_checkpoint_dir,
    glob_paths,
    get_latest_version_path,
    new_scratch_path,
    get_next_version_path,
)

# Maximum memories retrieved per question, and their minimum score (1 minus the Euclidean distance).
TOP_K, MIN_SCORE = 5, 0.75
ANONYMOUS_USER = "anonymous"
# Memories are deduplicated on these columns when saved.
DEDUP_KEYS = ["session_id", "user_id", "message"]
# The store also records which request a memory was saved from.
STORE_SCHEMA = f"request_id bigint, {MEMORIES_SCHEMA}"
# Spark config key and default for the maximum average number of memories per bucket.
BUCKET_SETTING = "spark.tallyglass.bucketMemories"
BUCKET_MEMORIES = "500000"
# Minimum bucket count, and the growth factor allowed for when sizing a new layout.
FEWEST_BUCKETS, ROOM_TO_GROW = 8, 4
# Dimensionality of the embeddings computed from messages.
TEXT_DIMENSIONS = 256

# The memory section of the supervisor's prompt, and its two placeholders.
MEMORY_SLOT = "{{retrieved_memory}}"
TRACE_SLOT = "{{episodic_trace}}"
CONTEXT_TEMPLATE = (
    f"--- SEMANTIC MEMORY ---\n{MEMORY_SLOT}\n\n--- EPISODIC MEMORY ---\n{TRACE_SLOT}"
)

INDEX_LISTS = 100

# Environment variables for the PostgreSQL connection, and the maximum number of concurrent JDBC tasks.
JDBC_URL_ENV_VAR = "TALLYGLASS_JDBC_URL"
JDBC_USER_ENV_VAR = "TALLYGLASS_JDBC_USER"
JDBC_PASSWORD_ENV_VAR = "TALLYGLASS_JDBC_PASSWORD"
JDBC_CONNECTIONS = 16
# The file-based table is bucketed by id range, so a batch of recent memories rewrites only a few buckets.
IDS_PER_BUCKET, BUCKETS = 10_000_000, 1024


def select_memory_candidates(requests: DataFrame) -> DataFrame:
    """Select the requests eligible to become memories and normalize their user and message. Duplicates are kept."""
    optional_columns = [
        name for name in ("embedding", "ts", "logged_ts") if name in requests.columns
    ]
    return (
        requests.filter((col("session_id") != "") & col("message").isNotNull())
        .withColumn("user_id", coalesce("user_id", lit(ANONYMOUS_USER)))
        .withColumn("message", btrim("message", lit(WHITESPACE)))
        .select("request_id", *DEDUP_KEYS, *optional_columns)
    )


def _resolve_layout_folder(spark: SparkSession, store: str) -> str:
    """Return the folder with the store's current buckets: its latest rebucketed version, or else the store root."""
    return get_latest_version_path(spark, f"{store}/_grown") or store


def read_memories(
    spark: SparkSession, store: str, *, buckets: Collection[int] | None = None
) -> DataFrame:
    """Read a store's memories, optionally from only the given buckets. Unpartitioned files are always included."""
    bucket_glob = (
        "*" if buckets is None else f"{{{','.join(map(str, buckets or [None]))}}}"
    )
    folder = _resolve_layout_folder(spark, store)
    paths = glob_paths(spark, f"{folder}/bucket={bucket_glob}") + glob_paths(
        spark, f"{folder}/*.parquet"
    )
    return (
        spark.read.schema(STORE_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(*paths)
    )


def _resolve_bucket_count(folder: str, initial_batch: DataFrame) -> int:
    """Return a layout's bucket count. For a new layout, derive it from the size of the initial batch and save it."""
    spark = initial_batch.sparkSession
    layout_path = f"{folder}/_head/layout"
    if not glob_paths(spark, f"{layout_path}/_SUCCESS"):
        target_buckets = ceil(
            ROOM_TO_GROW
            * count("*")
            / int(spark.conf.get(BUCKET_SETTING, BUCKET_MEMORIES))
        )
        initial_batch.agg(
            greatest(target_buckets, lit(FEWEST_BUCKETS)).alias("buckets")
        ).write.mode("append").json(layout_path)
    return spark.read.json(layout_path, "buckets bigint").first().buckets


def _session_bucket(buckets: int) -> Column:
    return pmod(xxhash64("session_id"), lit(buckets))


def _append_to_buckets(memories: DataFrame, folder: str, buckets: int) -> None:
    bucketed = memories.withColumn("bucket", _session_bucket(buckets))
    bucketed.hint("rebalance", "bucket").write.mode("append").partitionBy(
        "bucket"
    ).parquet(folder)


def initialize_store(spark: SparkSession, memories: DataFrame, store: str) -> None:
    """Seed a new store with existing memories, unmodified. Do nothing if the store is already populated."""
    if not glob_paths(spark, f"{store}/{{_SUCCESS,*.parquet}}"):
        _append_to_buckets(memories, store, _resolve_bucket_count(store, memories))


def save_memories(
    spark: SparkSession,
    requests: DataFrame,
    store: str,
    *,
    first_by: str = "ts",
    from_text: bool = False,
) -> DataFrame:
    """Append the questions that are not yet in the store, with the next available ids, and return them.

    Among duplicates, the first by ``first_by`` is saved. Questions are also deduplicated against the store,
    so reruns are idempotent and a retry after a partial write saves only the missing rows. With ``from_text``
    the requests need no ``embedding``: it is computed for the new rows only.
    """
    ensure_checkpoint_dir(spark)
    candidates = select_memory_candidates(
        requests.drop("embedding") if from_text else requests
    )
    counter_path = f"{store}/_head/last_id"
    num_buckets = _resolve_bucket_count(
        _resolve_layout_folder(spark, store), candidates
    )
    if glob_paths(spark, f"{counter_path}/_SUCCESS"):
        last_id, row_count = (
            spark.read.json(counter_path, "id bigint, size bigint").fillna(0).first()
        )
    else:
        last_id, row_count = (
            read_memories(spark, store).agg(zeroifnull(F.max("id")), count("*")).first()
        )
    if row_count > num_buckets * int(spark.conf.get(BUCKET_SETTING, BUCKET_MEMORIES)):
        all_memories = read_memories(spark, store)
        version_path = get_next_version_path(spark, f"{store}/_grown")
        _append_to_buckets(
            all_memories,
            version_path,
            num_buckets := _resolve_bucket_count(version_path, all_memories),
        )

    bucket = _session_bucket(num_buckets)
    affected_buckets, session_count = (
        candidates.select("session_id")
        .distinct()
        .agg(collect_set(bucket), count("*"))
        .first()
    )
    existing = read_memories(spark, store, buckets=affected_buckets)

    # For a small batch, filter to its sessions with a broadcast semi join to avoid shuffling the rest of their buckets.
    existing_keys = existing.select(*DEDUP_KEYS)
    if session_count <= int(spark.conf.get(BROADCAST_SETTING, BROADCAST_ROWS)):
        existing_keys = existing_keys.join(
            broadcast(candidates.select("session_id").distinct()),
            "session_id",
            "left_semi",
        )
    unsaved = (
        candidates.withColumn(
            "turn",
            row_number().over(
                Window.partitionBy(DEDUP_KEYS).orderBy(first_by, "request_id")
            ),
        )
        .filter(col("turn") == 1)
        .join(existing_keys.distinct(), DEDUP_KEYS, "left_anti")
        .checkpoint()
    )

    # Reserve ids before using them, so a failed write leaves a gap rather than duplicate ids.
    updated_counter = unsaved.agg(
        (count("*") + last_id).alias("id"), (count("*") + row_count).alias("size")
    )
    updated_counter.write.mode("overwrite").json(counter_path)

    new_memories = with_running_totals(
        unsaved, [], ["request_id"], place=lit(1)
    ).withColumn("id", col("place") + last_id)
    if from_text:
        new_memories = with_hashed_embedding(new_memories, "message", TEXT_DIMENSIONS)
    _append_to_buckets(
        new_memories.select(*existing.columns),
        _resolve_layout_folder(spark, store),
        num_buckets,
    )
    return read_memories(spark, store, buckets=affected_buckets).filter(
        col("id") > last_id
    )


def memory_save(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add the users' questions to the ``memories`` store. A new store is first seeded with the input memories."""
    store = f"{output or new_scratch_path(spark, 'memories')}/memories"
    initialize_store(spark, spark.read.parquet(f"{data_dir}/memories.parquet"), store)
    requests = spark.read.parquet(f"{data_dir}/chat_requests.parquet")
    return save_memories(spark, requests, store)


def recall(
    requests: DataFrame,
    memories: DataFrame,
    k: int,
    min_score: float = -np.inf,
    only_earlier: bool = False,
) -> DataFrame:
    """Return the ``k`` nearest memories in each request's session.

    Each match has a rank (``place``), ``memory_id``, ``distance`` and ``cosine``.
    ``only_earlier`` excludes memories that had not yet been saved at the time of the request.
    """
    search_columns = [
        col("session_id").alias("scope"),
        col("embedding").alias("vector"),
    ]
    if only_earlier:
        search_columns.append(col("ts").alias("time"))
        memories = memories.filter(col("ts").isNotNull())
    queries = (
        requests.filter((col("session_id") != "") & col("embedding").isNotNull())
        .select(col("request_id").alias("id"), *search_columns)
        .dropDuplicates(["id"])
    )
    memory_vectors = memories.filter(col("embedding").isNotNull()).select(
        "id", *search_columns
    )
    neighbours = find_nearest_neighbours(
        queries, memory_vectors, k, radius=1 - min_score
    )
    return neighbours.withColumnsRenamed(
        {"query_id": "request_id", "item_id": "memory_id"}
    )


def recall_by_text(
    spark: SparkSession,
    requests: DataFrame,
    memories: DataFrame,
    *,
    k: int = TOP_K,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Embed each request's ``message`` and retrieve its nearest memories, which must use the same text embedding."""
    return recall(
        with_hashed_embedding(requests, "message", TEXT_DIMENSIONS),
        memories,
        k,
        min_score,
    )


def memory_from_text(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Embed the input memories from raw text, search them for each question, and save the new questions.

    Returns the embedding of every memory and request, plus each request's retrieved ids and whether it was saved.
    """
    ensure_checkpoint_dir(spark)
    store = f"{output or new_scratch_path(spark, 'memories')}/text_memories"
    memories = spark.read.parquet(f"{data_dir}/memories.parquet")
    requests = (
        spark.read.parquet(f"{data_dir}/chat_requests.parquet")
        .filter((col("session_id") != "") & col("message").isNotNull())
        .select("request_id", *DEDUP_KEYS, "ts")
        .distinct()
        .checkpoint()
    )

    initialize_store(
        spark, with_hashed_embedding(memories, "message", TEXT_DIMENSIONS), store
    )
    save_memories(spark, requests, store, from_text=True)
    stored = read_memories(spark, store)
    seed_memories = stored.filter(col("request_id").isNull())
    retrieved = (
        recall_by_text(spark, requests, seed_memories)
        .groupBy("request_id")
        .agg(
            sort_array(collect_list(struct("place", "memory_id")))["memory_id"].alias(
                "recalled"
            )
        )
    )

    request_rows = (
        with_hashed_embedding(requests, "message", TEXT_DIMENSIONS)
        .join(retrieved, "request_id", "left")
        .join(stored.select("request_id", "id"), "request_id", "left")
        .select(
            lit("request").alias("source"),
            col("request_id").alias("source_id"),
            "embedding",
            coalesce("recalled", array()).alias("recalled"),
            col("id").isNotNull().alias("saved"),
        )
    )
    memory_rows = seed_memories.select(
        lit("memory").alias("source"), col("id").alias("source_id"), "embedding"
    )
    return memory_rows.unionByName(request_rows, allowMissingColumns=True)


def memory_retrieve(
    spark: SparkSession, data_dir: str, *, k: int = TOP_K, min_score: float = MIN_SCORE
) -> DataFrame:
    """Retrieve the ``k`` nearest memories in each question's session that meet the minimum score."""
    requests = spark.read.parquet(f"{data_dir}/chat_requests.parquet")
    memories = spark.read.parquet(f"{data_dir}/memories.parquet")

    ensure_checkpoint_dir(spark)
    retrieved = recall(requests, memories, k, min_score).checkpoint()
    # Salt the join: frequently repeated questions retrieve the same memories, which skews memory_id.
    salt, all_salts = hot_key_salts(retrieved, ["memory_id"])
    messages = memories.select(col("id").alias("memory_id"), "message")
    return (
        retrieved.withColumn("salt", salt)
        .join(messages.withColumn("salt", all_salts), ["memory_id", "salt"])
        .select("request_id", "place", "memory_id", "message", "distance")
    )


def memory_similarity_report(
    spark: SparkSession, data_dir: str, *, k: int = TOP_K, min_score: float = MIN_SCORE
) -> DataFrame:
    """Report each question's nearest memories regardless of distance, to show what the minimum score filters out.

    Memories without an embedding rank last, with a similarity of 0.
    """
    requests = spark.read.parquet(f"{data_dir}/chat_requests.parquet")
    memories = spark.read.parquet(f"{data_dir}/memories.parquet")

    queries = requests.filter((col("session_id") != "") & col("embedding").isNotNull())
    unembedded_memories = (
        memories.filter(col("embedding").isNull())
        .withColumn(
            "place", row_number().over(Window.partitionBy("session_id").orderBy("id"))
        )
        .filter(col("place") <= k)
        .select("session_id", col("id").alias("memory_id"))
    )
    salt, all_salts = hot_key_salts(requests, ["session_id"])
    unscored_pairs = (
        queries.select("session_id", "request_id")
        .distinct()
        .withColumn("salt", salt)
        .join(unembedded_memories.withColumn("salt", all_salts), ["session_id", "salt"])
        .select("request_id", "memory_id")
    )

    request_window = Window.partitionBy("request_id")
    similarity = coalesce(1 - col("distance"), lit(0.0))
    return (
        recall(requests, memories, k)
        .unionByName(unscored_pairs, allowMissingColumns=True)
        .withColumn(
            "place",
            row_number().over(
                request_window.orderBy(asc_nulls_last("distance"), "memory_id")
            ),
        )
        .filter(col("place") <= k)
        .select(
            "request_id", "place", "memory_id", similarity.alias("similarity"), "cosine"
        )
        .withColumn("retrieved", col("similarity") >= min_score)
        .withColumn(
            "total_retrieved", count_if("retrieved").over(request_window).cast("int")
        )
    )


def chat_context(
    spark: SparkSession, data_dir: str, *, template: str = CONTEXT_TEMPLATE
) -> DataFrame:
    """Render the prompt template with the semantic and episodic memory as of each question's timestamp.

    Event timestamps may not follow log order, so requests and events are scanned together in time
    order while tracking the five highest ids so far. This avoids joining a request to all of its
    session's events, and very long sessions are scanned in blocks. The scan and the vector search
    produce only ids; the text for both memory types is then fetched in a single join.
    """
    ensure_checkpoint_dir(spark)
    requests = spark.read.parquet(f"{data_dir}/chat_requests.parquet").filter(
        col("session_id") != ""
    )
    memories = spark.read.parquet(f"{data_dir}/memories.parquet")
    episodes = spark.read.parquet(f"{data_dir}/episodes.parquet").filter(
        col("ts").isNotNull()
    )

    events = episodes.select(
        "session_id", "ts", "episode_id", col("episode_id").alias("event")
    )
    queries = requests.select("session_id", "ts", "request_id")
    # Requests have a null episode_id, so they sort before events with the same timestamp.
    sort_keys = ["ts", "episode_id", "request_id"]
    block = assign_block_number(
        events.unionByName(queries, allowMissingColumns=True), ["session_id"], sort_keys
    )
    timeline = events.unionByName(
        queries.distinct(), allowMissingColumns=True
    ).withColumn("block", block)

    block_window = Window.partitionBy("session_id", "block")
    preceding_blocks = (
        Window.partitionBy("session_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_ids = sort_array(
        flatten(collect_list("newest").over(preceding_blocks)), asc=False
    )
    # One row per block of a hot session: a few per shuffle partition at most, so it can be broadcast.
    block_carryover = (
        timeline.filter(col("block") > 0)
        .withColumn("age", row_number().over(block_window.orderBy(desc("episode_id"))))
        .filter(col("age") <= RECENT_EVENTS)
        .groupBy("session_id", "block")
        .agg(collect_list("event").alias("newest"))
        .select(
            "session_id",
            "block",
            F.slice(preceding_ids, 1, RECENT_EVENTS).alias("before_block"),
        )
    )

    # Compute a running top N by chaining running maxima, each passing the smaller id to the next. All share one sort.
    preceding_rows = block_window.orderBy(*sort_keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    max_columns = [f"newest_{rank}" for rank in range(RECENT_EVENTS)]
    for max_column in max_columns:
        smaller_id = when(
            col("event").isNotNull() & col(max_column).isNotNull(),
            least("event", max_column),
        )
        timeline = timeline.withColumn(
            max_column, F.max("event").over(preceding_rows)
        ).withColumn("event", smaller_id)
    candidate_ids = concat(array(*max_columns), coalesce("before_block", array()))
    recent_ids = F.slice(
        sort_array(array_compact(candidate_ids), asc=False), 1, RECENT_EVENTS
    )

    semantic = lit("semantic").alias("kind")
    episodic = lit("episodic").alias("kind")
    retrieved = recall(requests, memories, TOP_K, MIN_SCORE, only_earlier=True)
    context_keys = (
        timeline.filter(col("request_id").isNotNull())
        .join(broadcast(block_carryover), ["session_id", "block"], "left")
        .select("request_id", episodic, explode_outer(recent_ids).alias("id"))
        .withColumn("place", col("id"))
        .unionByName(
            retrieved.select(
                "request_id", semantic, col("memory_id").alias("id"), "place"
            )
        )
        .checkpoint()
    )
    event_line = concat("role", lit(": "), coalesce("message", lit(NOTHING)))
    lines = memories.select(semantic, "id", col("message").alias("line")).unionByName(
        episodes.select(
            episodic, col("episode_id").alias("id"), event_line.alias("line")
        )
    )
    salt, all_salts = hot_key_salts(context_keys, ["kind", "id"])

    def render_section(kind: str) -> Column:
        text = array_join(
            F.filter("lines", lambda line: line["kind"] == kind)["line"], "\n"
        )
        return when(text != "", text).otherwise(NOTHING)

    partial_context = replace(lit(template), lit(MEMORY_SLOT), "semantic_block")
    return (
        context_keys.withColumn("salt", salt)
        .join(lines.withColumn("salt", all_salts), ["kind", "id", "salt"], "left")
        .groupBy("request_id")
        .agg(sort_array(collect_list(struct("kind", "place", "line"))).alias("lines"))
        .select(
            "request_id",
            render_section("semantic").alias("semantic_block"),
            render_section("episodic").alias("episodic_trace"),
        )
        .withColumn(
            "context", replace(partial_context, lit(TRACE_SLOT), "episodic_trace")
        )
    )


def chat_memory_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the ``memories`` store as if each question, in order, had retrieved memories and then been saved.

    Returns each question's retrieved ids and whether it was saved. Saving does not depend on
    retrieval results, so no sequential replay is needed.
    """
    store = f"{output or new_scratch_path(spark, 'memories')}/memories"
    candidates = select_memory_candidates(
        spark.read.parquet(f"{data_dir}/chat_requests.parquet")
    )
    candidates = candidates.withColumnRenamed("request_id", "id").drop("logged_ts")

    dedup_rank = row_number().over(Window.partitionBy(DEDUP_KEYS).orderBy("ts", "id"))
    candidates.withColumn("turn", dedup_rank).filter(col("turn") == 1).drop(
        "turn"
    ).write.mode("overwrite").parquet(store)
    saved = spark.read.schema(MEMORIES_SCHEMA).parquet(store)

    search_columns = [
        "id",
        col("session_id").alias("scope"),
        col("embedding").alias("vector"),
        col("ts").alias("time"),
        col("id").alias("tie"),
    ]
    queries = (
        candidates.filter(col("embedding").isNotNull())
        .select(*search_columns)
        .dropDuplicates(["id"])
    )
    memory_vectors = saved.filter(col("embedding").isNotNull()).select(*search_columns)
    retrieved = (
        find_nearest_neighbours(queries, memory_vectors, TOP_K, radius=1 - MIN_SCORE)
        .groupBy(col("query_id").alias("id"))
        .agg(
            sort_array(collect_list(struct("place", "item_id")))["item_id"].alias(
                "recalled"
            )
        )
    )
    return (
        candidates.select("id", "session_id")
        .dropDuplicates(["id"])
        .join(retrieved, "id", "left")
        .join(saved.select("id", lit(True).alias("saved")), "id", "left")
        .select(
            col("id").alias("request_id"),
            "session_id",
            coalesce("recalled", array()).alias("recalled"),
            col("saved").isNotNull().alias("saved"),
        )
    )


def memory_index_lists(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    lists: int = INDEX_LISTS,
) -> DataFrame:
    """Rebuild the vector index and return each memory's inverted list, its centroid and their cosine similarity."""
    index = output or new_scratch_path(spark, "memory-index")
    build_index(
        spark.read.schema(MEMORIES_SCHEMA).parquet(f"{data_dir}/memories.parquet"),
        index,
        lists,
    )
    return (
        spark.read.schema("id bigint, cosine double, list_no int")
        .parquet(f"{index}/lists")
        .join(
            broadcast(spark.read.schema(CENTRES_SCHEMA).parquet(f"{index}/centres")),
            "list_no",
        )
        .select("id", "list_no", "centre", "cosine")
    )


def search_memories(
    spark: SparkSession,
    index: str,
    requests: DataFrame,
    *,
    probes: int = 0,
    k: int = TOP_K,
    min_cosine: float = MIN_SCORE,
) -> DataFrame:
    """Search the ``probes`` nearest inverted lists of a stored index for each request, across sessions and users.

    With ``probes=0``, enough lists are probed to exceed 90% recall relative to probing all of them.
    """
    queries = requests.select(
        col("request_id").alias("id"), "embedding"
    ).dropDuplicates(["id"])
    neighbours = search_index(queries, index, k, probes=probes, min_cosine=min_cosine)
    return neighbours.withColumnsRenamed(
        {"query_id": "request_id", "item_id": "memory_id"}
    )


def memory_index_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    built_before: str = "2025-06-01",
    probes: int = 0,
) -> DataFrame:
    """Index the memories before ``built_before``, add the rest incrementally, and search for every question."""
    index = output or new_scratch_path(spark, "memory-index")
    memories = spark.read.schema(MEMORIES_SCHEMA).parquet(
        f"{data_dir}/memories.parquet"
    )
    is_before_cutoff = (col("ts") < lit(built_before).cast("timestamp_ntz")).eqNullSafe(
        True
    )
    extend_index(memories.filter(is_before_cutoff), index, INDEX_LISTS)
    extend_index(memories.filter(~is_before_cutoff), index, INDEX_LISTS)
    return search_memories(
        spark,
        index,
        spark.read.parquet(f"{data_dir}/chat_requests.parquet"),
        probes=probes,
    )


def memory_approx_neighbours(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    k: int = TOP_K,
    probes: int = 0,
) -> DataFrame:
    """Find each question's approximate nearest neighbours in the whole store, with their exact cosine similarity.

    No similarity threshold is applied. An existing index at ``output`` is reused and synced with inserted,
    updated and deleted memories.
    """
    index = output or new_scratch_path(spark, "memory-index")
    quantised_index.sync_index(
        spark.read.schema(MEMORIES_SCHEMA).parquet(f"{data_dir}/memories.parquet"),
        index,
    )
    requests = spark.read.parquet(f"{data_dir}/chat_requests.parquet")
    queries = requests.select(
        col("request_id").alias("id"), "embedding"
    ).dropDuplicates(["id"])
    neighbours = quantised_index.search_index(queries, index, k, probes=probes)
    return neighbours.withColumnsRenamed(
        {"query_id": "request_id", "item_id": "memory_id"}
    )


def build_upsert_statements(table: str, staging_table: str) -> tuple[str, str, str]:
    """Build the PostgreSQL statements that create both tables, upsert into ``table`` and drop ``staging_table``."""
    if not table.isidentifier():
        raise ValueError(f"{table!r} cannot be used as a table name")
    column_defs = (
        "id BIGINT NOT NULL, session_id TEXT NOT NULL, user_id TEXT NOT NULL, message TEXT NOT NULL, "
        "embedding REAL[], ts TIMESTAMP"
    )
    updates = ", ".join(
        f"{name} = excluded.{name}" for name in (*DEDUP_KEYS, "embedding", "ts")
    )
    return (
        f"CREATE TABLE IF NOT EXISTS {table} ({column_defs}, PRIMARY KEY (id)); CREATE TABLE {staging_table} ({column_defs})",
        f"INSERT INTO {table} SELECT DISTINCT ON (id) * FROM {staging_table} ON CONFLICT (id) DO UPDATE SET {updates}",
        f"DROP TABLE {staging_table}",
    )


def sync_memories(
    spark: SparkSession, memories: DataFrame, output: str, *, table: str = "memories"
) -> DataFrame:
    """Upsert memories by id into the PostgreSQL database configured in the environment, and read the table back.

    Executors write to a staging table that is then merged in a single statement, so the load is
    atomic for readers and rows written twice by task retries are deduplicated. If no database is
    configured, a versioned Parquet table under ``output`` is used instead.
    """
    required_columns = [
        coalesce(name, raise_error(f"a memory has no {name}")).alias(name)
        for name in ("id", *DEDUP_KEYS)
    ]
    updates = memories.select(*required_columns, "embedding", "ts")

    url = os.environ.get(JDBC_URL_ENV_VAR)
    if not url:
        path = f"{output}/{table}"
        bucket = pmod(floor(col("id") / IDS_PER_BUCKET), lit(BUCKETS))
        affected_buckets = updates.agg(collect_set(bucket)).first()[0]
        existing = spark.read.schema(MEMORIES_SCHEMA).parquet(
            *get_latest_partition_paths(spark, path, affected_buckets)
        )
        merged = (
            existing.join(updates, "id", "left_anti")
            .unionByName(updates)
            .withColumn("bucket", bucket)
        )
        merged.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(
            get_next_version_path(spark, path)
        )
        return spark.read.schema(MEMORIES_SCHEMA).parquet(
            *get_latest_partition_paths(spark, path)
        )

    credentials = {
        "user": os.environ.get(JDBC_USER_ENV_VAR, ""),
        "password": os.environ.get(JDBC_PASSWORD_ENV_VAR, ""),
    }
    staging_table = f"load_{uuid.uuid4().hex}"
    create_sql, upsert_sql, drop_sql = build_upsert_statements(table, staging_table)
    with closing(
        spark._jvm.java.sql.DriverManager.getConnection(
            url, credentials["user"], credentials["password"]
        )
    ) as connection:
        connection.createStatement().execute(create_sql)
        try:
            updates.write.option("numPartitions", JDBC_CONNECTIONS).jdbc(
                url, staging_table, mode="append", properties=credentials
            )
            connection.createStatement().execute(upsert_sql)
        finally:
            connection.createStatement().execute(drop_sql)

    bounds_query = f"(SELECT coalesce(min(id), 0) AS low, coalesce(max(id), 0) AS high FROM {table}) AS id_range"
    lower_bound, upper_bound = spark.read.jdbc(
        url, bounds_query, properties=credentials
    ).first()
    reader = spark.read.option("preferTimestampNTZ", True)
    return reader.jdbc(
        url,
        table,
        "id",
        lower_bound,
        upper_bound,
        JDBC_CONNECTIONS,
        properties=credentials,
    )


def memory_database_sync(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    first_load_before: str = "2025-06-01",
) -> DataFrame:
    """Load the memories before ``first_load_before`` into the database, then upsert the full set."""
    output = output or new_scratch_path(spark, "database")
    memories = spark.read.parquet(f"{data_dir}/memories.parquet")
    sync_memories(
        spark,
        memories.filter(col("ts") < lit(first_load_before).cast("timestamp_ntz")),
        output,
    )
    return sync_memories(spark, memories, output)
