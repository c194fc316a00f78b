"""Tests comparing the quantised index and indexed memory store with exact search. All messages are synthetic."""

from pathlib import Path

import numpy as np

from tallyglass.operators.memory_upkeep import (
    compact_memories,
    memory_store_compaction,
    read_indexed_memories,
)
from tallyglass.plans.neighbours import TILE_SETTING
from tallyglass.plans.quantised_index import (
    build_index,
    purge_index,
    search_index,
    sync_index,
    update_index,
)
from tests.support import assert_rows_equal, read_rows, settings, table, collect_tuples
from tests.test_memory import normalise_embeddings, validate_and_compute_recall

VECTORS_SCHEMA = "id bigint, embedding array<float>"


def generate_clustered_vectors(seed, count, first_id=0):
    """Generate 30-dimensional vectors around 150 centroids grouped into ten parent clusters."""
    centroid_rng = np.random.default_rng(0)
    rng = np.random.default_rng(seed)
    centroids = np.repeat(
        centroid_rng.normal(size=(10, 30)), 15, axis=0
    ) + 0.6 * centroid_rng.normal(size=(150, 30))
    vectors = centroids[rng.integers(150, size=count)] + 0.3 * rng.normal(
        size=(count, 30)
    )
    return [
        {"id": i, "embedding": vector}
        for i, vector in enumerate(vectors.astype(np.float32).tolist(), first_id)
    ]


def list_index_paths(index_dir):
    return {path for path in Path(index_dir).rglob("*") if "searches" not in path.parts}


def test_multilevel_index_reaches_90_percent_recall_and_reads_only_probed_lists(
    spark, tmp_path
):
    corpus, queries = generate_clustered_vectors(1, 4000), generate_clustered_vectors(
        2, 300
    )
    queries += [{**queries[0], "id": 300 + i} for i in range(20)]
    build_index(table(spark, VECTORS_SCHEMA, corpus), str(tmp_path), fan_out=8)
    assert spark.read.parquet(f"{tmp_path}/*/model").first().levels == 2

    with settings(spark, {TILE_SETTING: 50}):
        result_df = search_index(
            table(spark, VECTORS_SCHEMA, queries), str(tmp_path), 5
        )
        assert (
            validate_and_compute_recall(
                result_df,
                normalise_embeddings(queries, "id"),
                normalise_embeddings(corpus, "id"),
            )
            >= 0.9
        )
    assert spark.read.json(f"{tmp_path}/searches").first().share_of_pairs < 0.15

    baseline_df = search_index(
        table(spark, VECTORS_SCHEMA, queries[:1]), str(tmp_path), 5
    )
    expected = collect_tuples(baseline_df)
    probed_partitions = {Path(file).parent.name for file in baseline_df.inputFiles()}
    unprobed_files = [
        file
        for file in tmp_path.glob("*/lists/*/*/*.parquet")
        if file.parent.name not in probed_partitions
    ]
    assert len(unprobed_files) > 5 * len(probed_partitions)
    for file in unprobed_files:
        # Corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"unreadable")
    assert_rows_equal(
        search_index(table(spark, VECTORS_SCHEMA, queries[:1]), str(tmp_path), 5),
        expected,
    )


def test_ties_among_many_duplicate_vectors_are_broken_by_lowest_id(spark, tmp_path):
    corpus = generate_clustered_vectors(4, 300)
    corpus += [{**corpus[0], "id": i} for i in range(900, 300, -1)]
    build_index(table(spark, VECTORS_SCHEMA, corpus), str(tmp_path))
    with settings(spark, {TILE_SETTING: 50}):
        result_df = search_index(
            table(spark, VECTORS_SCHEMA, corpus[:1]), str(tmp_path), 3
        )
        assert_rows_equal(
            result_df.select("place", "item_id"), [(1, 0), (2, 301), (3, 302)]
        )


def test_search_excludes_deleted_and_stale_vectors(spark, tmp_path):
    index_dir = str(tmp_path)
    rows = generate_clustered_vectors(3, 300)
    vectors = [row["embedding"] for row in rows]
    queries_df = table(spark, VECTORS_SCHEMA, rows[:6])

    def find_exact_matches():
        return search_index(queries_df, index_dir, 5, min_cosine=0.9999).select(
            "query_id", "item_id"
        )

    build_index(table(spark, VECTORS_SCHEMA, rows), index_dir)
    deletes_df = table(spark, "id bigint", [(0,), (4,), (999,)])
    upserts = {
        1: vectors[2],
        3: [0.0] * 30,
        4: vectors[5],
        5: vectors[5],
        500: vectors[0],
    }
    upserts_df = table(spark, VECTORS_SCHEMA, upserts.items())
    update_index(index_dir, deletes_df, upserts_df)
    paths_before = list_index_paths(index_dir)
    update_index(index_dir, deletes_df, upserts_df)
    assert (
        list_index_paths(index_dir) == paths_before
        and len(list(tmp_path.glob("*/centres"))) == 1
    )
    assert_rows_equal(find_exact_matches(), [(0, 500), (2, 1), (2, 2), (5, 5)])

    sync_index(table(spark, VECTORS_SCHEMA, rows[:2] + rows[3:]), index_dir)
    purge_index(spark, index_dir)
    assert_rows_equal(find_exact_matches(), [(i, i) for i in (0, 1, 3, 4, 5)])
    build_index(table(spark, VECTORS_SCHEMA, []), index_dir)
    assert_rows_equal(find_exact_matches(), [])


def test_compaction_deduplicates_messages_keeping_first_row_and_latest_embedding(
    spark, data_dir, tmp_path
):
    memories = sorted(read_rows(data_dir, "memories"), key=lambda row: row["id"])
    deduplicated = {}
    for row in memories:
        if message := row["message"].strip():
            first_row = deduplicated.setdefault(
                (row["session_id"], row["user_id"], message), dict(row)
            )
            first_row["embedding"] = (
                row["embedding"]
                if any(row["embedding"] or ())
                else first_row["embedding"]
            )
    embeddings = normalise_embeddings(deduplicated.values(), "id")
    queries = normalise_embeddings(read_rows(data_dir, "chat_requests"), "request_id")

    result_df = memory_store_compaction(spark, data_dir, str(tmp_path))
    embedding_matrix = np.array(list(embeddings.values()))
    exact_hit_count = sum(
        min(5, (embedding_matrix @ query >= 0.75).sum()) for query in queries.values()
    )
    assert (
        validate_and_compute_recall(result_df, queries, embeddings) * 5 * len(queries)
        >= 0.9 * exact_hit_count
        > 0
    )
    assert len(deduplicated) < len(memories)
    assert_rows_equal(
        read_indexed_memories(spark, str(tmp_path)),
        [tuple(row.values()) for row in deduplicated.values()],
    )

    paths_before = list_index_paths(tmp_path)
    compact_memories(spark, str(tmp_path))
    assert list_index_paths(tmp_path) == paths_before
