"""Tests for saving, searching and indexing in the vector memory store. All messages are synthetic."""

import re
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.errors import PySparkException

from tallyglass.operators.memory import (
    BUCKET_SETTING,
    memory_approx_neighbours,
    memory_from_text,
    memory_index_lists,
    memory_index_search,
    read_memories,
    save_memories,
    search_memories,
    initialize_store,
    sync_memories,
    build_upsert_statements,
)
from tallyglass.plans.neighbours import find_nearest_neighbours
from tallyglass.sources.schemas import CHAT_REQUESTS_SCHEMA, MEMORIES_SCHEMA
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    timestamp_at,
    write_data_dir,
    get_physical_plan,
    read_rows,
    settings,
    table,
    collect_tuples,
    run_and_measure_shuffle,
    write_rows,
)


def normalise_embeddings(rows, key):
    vectors = {
        row[key]: np.array(row["embedding"])
        for row in rows
        if any(row["embedding"] or ())
    }
    return {
        row_id: vector / np.linalg.norm(vector) for row_id, vector in vectors.items()
    }


def validate_and_compute_recall(result_df, queries, memories):
    """Validate each row's cosine similarity and rank, and return recall@5 against an exact search."""
    memory_vectors = np.array(list(memories.values()))
    hits = 0
    ranked = {}
    for request_id, rank, memory_id, cosine in sorted(collect_tuples(result_df)):
        assert cosine == pytest.approx(
            queries[request_id] @ memories[memory_id], abs=1e-12
        )
        ranked.setdefault(request_id, []).append((-cosine, memory_id))
        assert rank == len(ranked[request_id]) <= 5
    for request_id, rows in ranked.items():
        assert rows == sorted(set(rows))
        top5_threshold = np.partition(memory_vectors @ queries[request_id], -5)[-5]
        hits += sum(-neg_cosine >= top5_threshold - 1e-6 for neg_cosine, _ in rows)
    return hits / (5 * len(queries))


def test_approximate_search_recall_is_at_least_90_percent(spark, large_data_dir):
    queries = normalise_embeddings(
        read_rows(large_data_dir, "chat_requests"), "request_id"
    )
    memories = normalise_embeddings(read_rows(large_data_dir, "memories"), "id")
    assert (
        validate_and_compute_recall(
            memory_approx_neighbours(spark, large_data_dir), queries, memories
        )
        >= 0.9
    )


def test_approximate_search_maintains_recall_on_unclustered_vectors(spark, tmp_path):
    vectors = [
        None,
        [0.0] * 64,
        *np.random.default_rng(0).normal(size=(2300, 64)).astype(np.float32).tolist(),
    ]
    requests = [
        {"request_id": i, "embedding": vector} for i, vector in enumerate(vectors[:300])
    ]
    memories = [
        {"id": i, "embedding": vector}
        for i, vector in enumerate(vectors[:2] + vectors[300:])
    ]
    input_dir = write_data_dir(
        tmp_path,
        chat_requests=(CHAT_REQUESTS_SCHEMA, requests),
        memories=(MEMORIES_SCHEMA, memories),
    )
    result_df = memory_approx_neighbours(spark, input_dir)
    assert (
        validate_and_compute_recall(
            result_df,
            normalise_embeddings(requests, "request_id"),
            normalise_embeddings(memories, "id"),
        )
        >= 0.9
    )


def test_index_search_is_exact_within_probed_lists_and_reaches_90_percent_recall(
    spark, data_dir, tmp_path
):
    queries = normalise_embeddings(read_rows(data_dir, "chat_requests"), "request_id")
    memories = normalise_embeddings(read_rows(data_dir, "memories"), "id")
    results = memory_index_search(spark, data_dir, str(tmp_path)).collect()
    centroids = np.array(
        [
            centroid
            for _, centroid in sorted(
                collect_tuples(spark.read.parquet(str(tmp_path / "centres")))
            )
        ]
    )
    ids = np.array(list(memories))
    vectors = np.array(list(memories.values()))
    list_ids = (vectors @ centroids.T).argmax(axis=1)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "lists")).select("id", "list_no"),
        zip(ids.tolist(), list_ids.tolist()),
    )

    expected, hits = [], 0
    for request_id, probed in {row.request_id: row.probed for row in results}.items():
        cosines = (vectors * queries[request_id]).sum(axis=1)
        top_indices = [
            i
            for i in np.lexsort((ids, -cosines))
            if list_ids[i] in probed and cosines[i] >= 0.75
        ][:5]
        for rank, i in enumerate(top_indices, 1):
            expected.append(
                (request_id, rank, int(ids[i]), int(list_ids[i]), float(cosines[i]))
            )
        hits += (cosines[top_indices] >= np.sort(cosines)[-5] - 1e-6).sum()
    assert_rows_equal([row[:5] for row in results], expected)
    assert (
        hits
        >= 0.9
        * sum(min(5, (vectors @ query >= 0.75).sum()) for query in queries.values())
        > 0
    )
    assert spark.read.json(str(tmp_path / "searches")).first().share_of_pairs < 0.2

    single_query_df = table(
        spark,
        CHAT_REQUESTS_SCHEMA,
        [{"request_id": 1, "embedding": centroids[7].tolist()}],
    )
    plan = get_physical_plan(
        search_memories(spark, str(tmp_path), single_query_df, probes=1)
    )
    assert re.search(r"PartitionFilters: \[.*list_no#\d+ = 7", plan)

    baseline = search_memories(spark, str(tmp_path), single_query_df).collect()
    for file in tmp_path.glob("lists/*/*.parquet"):
        if int(file.parent.name.split("=")[1]) not in baseline[0].probed:
            # Corrupt the unprobed partitions so that any attempt to read them fails.
            file.write_bytes(b"unreadable")
    assert search_memories(spark, str(tmp_path), single_query_df).collect() == baseline


def test_store_embeds_and_searches_raw_text(spark, tmp_path):
    memories = [
        (1, "s", "u", "refund rates by country"),
        (2, "s", "u", "weather"),
        (3, "t", "u", "new"),
        (4, "s", "u", "?"),
    ]
    messages = [
        " refund rates by country ",
        "Refund rates by country?",
        "new",
        "new",
        "!",
        "refund rates by merchant",
    ]
    requests = [
        (i, "s", "u", timestamp_at(minutes=i), None, message)
        for i, message in enumerate(messages)
    ]
    input_dir = write_data_dir(
        tmp_path,
        memories=(MEMORIES_SCHEMA, memories),
        chat_requests=(CHAT_REQUESTS_SCHEMA, requests + requests[:1]),
    )
    for _ in range(2):
        results = memory_from_text(spark, input_dir, input_dir).toArrow()
    assert_rows_equal(
        [tuple(row.values()) for row in results.drop("embedding").to_pylist()],
        [
            *[("memory", memory_id, None, None) for memory_id in (1, 2, 3, 4)],
            ("request", 0, [1], False),
            ("request", 1, [1], True),
            ("request", 2, [], True),
            ("request", 3, [], False),
            ("request", 4, [], True),
            ("request", 5, [], True),
        ],
    )
    vectors = {
        (row["source"], row["source_id"]): row["embedding"]
        for row in results.to_pylist()
    }
    assert (
        vectors["request", 0] == vectors["memory", 1] and vectors["request", 4] is None
    )
    related_score, unrelated_score = (
        np.dot(vectors["request", 5], vectors["memory", memory_id])
        for memory_id in (1, 2)
    )
    assert related_score > unrelated_score + 0.2
    assert read_memories(spark, f"{input_dir}/text_memories").count() == 8


def test_incremental_save_reads_only_affected_bucket(spark, tmp_path):
    store_dir = str(tmp_path)
    initialize_store(
        spark,
        table(spark, MEMORIES_SCHEMA, [(i, f"s{i}", "u", "old") for i in range(1, 60)]),
        store_dir,
    )

    def save(request_id, message):
        return save_memories(
            spark,
            table(
                spark,
                CHAT_REQUESTS_SCHEMA,
                [(request_id, "s1", "u", timestamp_at(), None, message)],
            ),
            store_dir,
        )

    (affected_bucket,) = {
        Path(file).parent.name for file in save(1, "first").inputFiles()
    }
    for file in tmp_path.glob("bucket=*/*.parquet"):
        if file.parent.name != affected_bucket:
            # Corrupt the other buckets so that any attempt to read them fails.
            file.write_bytes(b"unreadable")
    assert_rows_equal(save(2, "second").select("id", "message"), [(61, "second")])


def test_bucket_count_increases_as_store_grows_from_empty(spark, tmp_path):
    def save(request_ids):
        requests_df = table(
            spark,
            CHAT_REQUESTS_SCHEMA,
            [(i, f"s{i}", "u", timestamp_at(), None, "hello") for i in request_ids],
        )
        return save_memories(spark, requests_df, str(tmp_path))

    with settings(spark, {BUCKET_SETTING: 20}):
        save(range(5))
        save(range(300))
        saved_df = save([7, 300])
    assert_rows_equal(saved_df.select("request_id", "id"), [(300, 301)])
    assert spark.read.parquet(*saved_df.inputFiles()).count() < 2 * 20
    assert sorted(
        row.request_id for row in read_memories(spark, str(tmp_path)).collect()
    ) == list(range(301))


def test_exact_search_matches_brute_force(spark, either_plan):
    rng = np.random.default_rng(1)
    items, queries = (
        (100 + rng.normal(size=(n, 3))).astype(np.float32).astype(float)
        for n in (500, 120)
    )
    items[::3], queries[::3] = items[0], items[0]
    queries_df, items_df = (
        table(
            spark,
            "scope string, id bigint, vector array<float>",
            [("one", i, vector) for i, vector in enumerate(vectors.tolist())],
        )
        for vectors in (queries, items)
    )
    distances = np.linalg.norm(queries[:, None] - items, axis=2)
    assert_rows_equal(
        find_nearest_neighbours(queries_df, items_df, 4).select(
            "query_id", "place", "item_id", "distance"
        ),
        [
            (query_id, rank, int(item_id), float(row[item_id]))
            for query_id, row in enumerate(distances)
            for rank, item_id in enumerate(np.argsort(row, kind="stable")[:4], 1)
        ],
    )


def test_exact_search_breaks_ties_by_lowest_id_among_earlier_items(spark, either_plan):
    times = np.random.default_rng(2).permutation(300).tolist()
    schema = "scope string, id bigint, vector array<float>, time bigint"
    points_df = table(
        spark, schema, [("one", i, [1.0, 2.0], time) for i, time in enumerate(times)]
    )
    assert_rows_equal(
        find_nearest_neighbours(points_df, points_df, 3).select(
            "query_id", "place", "item_id"
        ),
        [
            (query_id, rank, item_id)
            for query_id, query_time in enumerate(times)
            for rank, item_id in enumerate(
                [i for i, time in enumerate(times) if time < query_time][:3], 1
            )
        ],
    )


def test_index_converges_and_assigns_memories_to_nearest_centroid(spark, data_dir):
    memories = normalise_embeddings(read_rows(data_dir, "memories"), "id")
    ids, list_ids, assigned_centroids, cosines = map(
        np.array, zip(*collect_tuples(memory_index_lists(spark, data_dir)))
    )
    vectors = np.array([memories[memory_id] for memory_id in ids])
    centroids = np.unique(assigned_centroids, axis=0)
    assert sorted(ids) == sorted(memories)
    assert 90 <= len(set(list_ids)) == len(centroids) and set(list_ids) <= set(
        range(100)
    )
    np.testing.assert_allclose(np.linalg.norm(centroids, axis=1), 1)
    np.testing.assert_allclose((vectors * assigned_centroids).sum(axis=1), cosines)
    np.testing.assert_allclose((vectors @ centroids.T).max(axis=1), cosines)
    max_cosine_sum = sum(
        np.linalg.norm(vectors[list_ids == list_id].sum(axis=0))
        for list_id in set(list_ids)
    )
    assert max_cosine_sum / len(ids) - cosines.mean() < 0.001


def test_index_list_partition_can_be_read_independently(spark, tmp_path):
    vectors = [[1.0, 0.0], [2.0, 0.0], [-1.0, 0.0], [0.0, 0.0], None]
    memories = [{"id": i, "embedding": vector} for i, vector in enumerate(vectors)]
    input_dir = write_data_dir(tmp_path, memories=(MEMORIES_SCHEMA, memories))
    assignments = dict(
        memory_index_lists(spark, input_dir, input_dir)
        .select("id", "list_no")
        .collect()
    )
    assert sorted(assignments) == [0, 1, 2]
    assert_rows_equal(
        spark.read.parquet(
            str(tmp_path / "lists" / f"list_no={assignments[0]}")
        ).select("id"),
        [(0,), (1,)],
    )
    assert spark.read.parquet(str(tmp_path / "centres")).count() == 2


def test_save_deduplicates_against_verbatim_stored_messages(spark, tmp_path):
    write_rows(
        tmp_path / "old.parquet",
        MEMORIES_SCHEMA,
        [(7, "s", "anonymous", "known"), (9, "s", "anonymous", " padded")],
    )
    messages = ["\tknown\xa0", " padded", "padded", "Known", "  ", None]
    requests_df = table(
        spark,
        CHAT_REQUESTS_SCHEMA,
        [
            {
                "request_id": i,
                "session_id": "s",
                "ts": timestamp_at(minutes=-i),
                "message": text,
            }
            for i, text in enumerate(messages)
        ],
    )
    saved_df = save_memories(spark, requests_df, str(tmp_path))
    assert_rows_equal(
        saved_df.select("request_id", "id", "message"),
        [(2, 10, "padded"), (3, 11, "Known"), (4, 12, "")],
    )
    assert save_memories(spark, requests_df, str(tmp_path)).count() == 0
    assert read_memories(spark, str(tmp_path)).count() == 5


def test_sync_rejects_null_message(spark, tmp_path):
    with pytest.raises(PySparkException, match="a memory has no message"):
        sync_memories(
            spark, table(spark, MEMORIES_SCHEMA, [(1, "s", "u", None)]), str(tmp_path)
        )


OLD = (1, "s", "u", "old", None, None)
NEW = (1, "s", "u", " néw ", [0.5, -0.25], timestamp_at(microseconds=1))
OUT_OF_RANGE_ROW = (2 * 10**9, "s", "u", "", None, None)


def test_incremental_sync_rewrites_only_affected_bucket(spark, tmp_path):
    for rows in ([OLD, OUT_OF_RANGE_ROW], [NEW], [NEW]):
        stored_df = sync_memories(
            spark, table(spark, MEMORIES_SCHEMA, rows), str(tmp_path)
        )
    assert_rows_equal(stored_df, [NEW, OUT_OF_RANGE_ROW])
    assert [
        len(list(version.glob("bucket=*")))
        for version in sorted(tmp_path.glob("memories/*"))
    ] == [2, 1, 1]


def test_database_statements_upsert_by_key(spark):
    # DuckDB shares PostgreSQL's dialect for these statements.
    connection = duckdb.connect()

    def upsert(rows):
        setup_sql, upsert_sql, cleanup_sql = build_upsert_statements(
            "memories", "staging"
        )
        connection.execute(setup_sql)
        try:
            # Stage each row twice to simulate a task retry.
            connection.from_arrow(
                make_arrow_table(MEMORIES_SCHEMA, 2 * rows)
            ).insert_into("staging")
            connection.execute(upsert_sql)
        finally:
            connection.execute(cleanup_sql)

    for rows in ([OLD, OUT_OF_RANGE_ROW], [NEW], [NEW]):
        upsert(rows)
    assert_rows_equal(
        connection.execute("FROM memories").fetchall(), [NEW, OUT_OF_RANGE_ROW]
    )
    with pytest.raises(duckdb.ConstraintException):
        upsert([(3, "s", "u", None)])
    assert connection.execute("SELECT table_name FROM duckdb_tables()").fetchall() == [
        ("memories",)
    ]


def test_sync_uses_jdbc_url_from_environment(spark, tmp_path, monkeypatch):
    # The URL and password are dummy values, and no JDBC driver supports this subprotocol.
    monkeypatch.setenv("TALLYGLASS_JDBC_URL", "jdbc:nothing://db.invalid/store")
    monkeypatch.setenv("TALLYGLASS_JDBC_PASSWORD", "made-up")
    with pytest.raises(Exception, match="db.invalid") as exc_info:
        sync_memories(spark, table(spark, MEMORIES_SCHEMA, [OLD]), str(tmp_path))
    assert "made-up" not in str(exc_info.value) and not list(tmp_path.iterdir())


@pytest.mark.parametrize("size", [3, 32])
def test_queries_are_not_shuffled_once_per_probed_cell(spark, size):
    rng, num_rows = np.random.default_rng(0), 5000
    items, queries = (
        rng.normal(size=(2, num_rows, size)).astype(np.float32).astype(float)
    )
    items[:600] = queries[:50] = items[0]
    item_times, query_times = rng.integers(1000, size=(2, num_rows))
    expected = []
    for query_id, vector in enumerate(queries):
        earlier_ids = np.flatnonzero(item_times < query_times[query_id])
        nearest_ids = earlier_ids[
            np.argsort(
                np.linalg.norm(items[earlier_ids] - vector, axis=1), kind="stable"
            )[:3]
        ]
        expected += [
            (query_id, rank, item_id)
            for rank, item_id in enumerate(nearest_ids.tolist(), 1)
        ]

    schema = "scope string, id bigint, vector array<float>, time bigint"
    queries_df, items_df = (
        table(
            spark,
            schema,
            zip("s" * num_rows, range(num_rows), vectors.tolist(), times.tolist()),
        )
        for vectors, times in ((queries, query_times), (items, item_times))
    )
    results, shuffle_bytes = run_and_measure_shuffle(
        spark, lambda: find_nearest_neighbours(queries_df, items_df, 3)
    )
    assert_rows_equal([row[:3] for row in results], expected)
    assert shuffle_bytes < 2 * num_rows * (4 * size + 100)
