"""Tests for document search, question routing and text embeddings."""

import math
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tallyglass.operators.documents import (
    POSTINGS_SETTING,
    _score_shard,
    answer_questions,
    retrieve_top_documents,
    document_embedding,
    document_search,
    document_vector_search,
    embed_texts,
    index_documents,
    profile_document_search,
    tokenize_questions,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    write_data_dir,
    read_rows,
    settings,
    load_job_sql,
    table,
)

DOCUMENTS_SCHEMA = "doc_id bigint, source string, text string"
QUESTIONS_SCHEMA = "item_id bigint, text string"


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("index"))
    documents = [
        (1, "fruit", "the Äpfel, the pear"),
        (2, "fruit", "the Äpfel, the pear"),
        (3, "tools", "the saw"),
        (4, None, "the x_1"),
    ]
    index_documents(spark, table(spark, DOCUMENTS_SCHEMA, documents), path)
    return path


def test_duplicate_documents_tie_and_zero_idf_terms_are_ignored(spark, index):
    terms_df = tokenize_questions(
        table(spark, QUESTIONS_SCHEMA, [(1, "ÄPFEL äpfel saw!"), (2, "the"), (3, None)])
    )
    postings_df = spark.read.parquet(f"{index}/postings")
    vocabulary_df = spark.read.parquet(f"{index}/vocabulary")
    assert_rows_equal(
        retrieve_top_documents(postings_df, vocabulary_df, terms_df).select(
            "item_id", "place", "doc_id", "score"
        ),
        [
            (1, 1, 3, math.log(4) / 2),
            (1, 2, 1, math.log(2) / 4),
            (1, 3, 2, math.log(2) / 4),
        ],
    )


def test_outcomes_are_routed_and_upserted(spark, index, tmp_path):
    answer_questions(
        spark,
        table(spark, QUESTIONS_SCHEMA, [(1, "the pear"), (2, "saw"), (3, "x")]),
        index,
        str(tmp_path),
    )
    next_batch_df = table(
        spark, QUESTIONS_SCHEMA, [(2, "saw unknown"), (4, "x unknown"), (5, None)]
    )
    assert_rows_equal(
        answer_questions(spark, next_batch_df, index, str(tmp_path)),
        [
            (1, "document", 1, "fruit"),
            (2, "analysis", None, "tools"),
            (3, "document", 4, None),
            (4, "none", None, None),
            (5, "none", None, None),
        ],
    )


def test_ranking_is_unchanged_by_sharding_and_question_blocks(
    spark, small_data_dir, tiny_tasks
):
    assert assert_matches_sql(
        document_search(spark, small_data_dir),
        load_job_sql(document_search),
        small_data_dir,
    )


def test_scored_pair_count_grows_subquadratically(spark, data_dir, tmp_path):
    def count_scored_pairs(stride):
        index_dir = str(tmp_path / str(stride))
        pair_counter = spark.sparkContext.accumulator(0)
        documents_df = spark.read.parquet(f"{data_dir}/documents.parquet").filter(
            col("doc_id") % stride == 0
        )
        questions_df = spark.read.parquet(f"{data_dir}/benchmark.parquet").filter(
            col("item_id") % stride == 0
        )
        terms_df = tokenize_questions(questions_df)
        index_documents(spark, documents_df, index_dir, for_words=terms_df)
        postings_df = spark.read.parquet(f"{index_dir}/postings")
        vocabulary_df = spark.read.parquet(f"{index_dir}/vocabulary")
        retrieve_top_documents(
            postings_df, vocabulary_df, terms_df, scored=pair_counter
        ).collect()
        return pair_counter.value

    assert 0 < count_scored_pairs(1) < 8 * count_scored_pairs(4)


def test_profile_search_matches_brute_force_tf_idf(spark, small_data_dir, tmp_path):
    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    result_df = profile_document_search(spark, small_data_dir, str(tmp_path))
    term_counts = defaultdict(Counter)
    for row in spark.read.parquet(str(tmp_path / "documents")).collect():
        term_counts[row.dataset, row.column_name].update(tokenize(row.text))
    doc_freq = Counter(word for counts in term_counts.values() for word in counts)

    expected = []
    messages = {
        row["request_id"]: row["message"]
        for row in read_rows(small_data_dir, "chat_requests")
    }
    for request_id, message in messages.items():
        idf = {
            word: math.log(len(term_counts) / doc_freq[word])
            for word in tokenize(message)
            if word in doc_freq
        }
        scores = {
            key: sum(counts[word] * idf[word] for word in idf) / counts.total()
            for key, counts in term_counts.items()
        }
        ranked_keys = sorted(
            (key for key in scores if scores[key] > 0),
            key=lambda key: (-round(scores[key], 9), key),
        )
        expected += [
            (request_id, rank, *key, scores[key])
            for rank, key in enumerate(ranked_keys[:5], 1)
        ]
    assert len(expected) > 100
    assert_rows_equal(result_df, expected)


def test_each_text_is_embedded_only_once(spark, tmp_path):
    def embed(texts, run):
        def load_model():
            return lambda batch: np.array(
                [[len(text), run] for text in batch], np.float32
            )

        texts_df = table(spark, "text string", [(text,) for text in texts])
        return embed_texts(
            spark, texts_df, str(tmp_path), model_name="lengths", load_model=load_model
        )

    embed(["a", "a", " ", None], run=1)
    assert_rows_equal(
        embed(["a", "bb"], run=2).select("embedding"), [([1.0, 1.0],), ([2.0, 2.0],)]
    )


def test_hashed_embedding_similarity_correlates_with_word_overlap(spark, data_dir):
    vectors = {
        row[:2]: np.array(row.embedding)
        for row in document_embedding(spark, data_dir).collect()
    }
    word_sets = {
        row["id"]: set(row["message"].lower().split())
        for row in read_rows(data_dir, "memories")
    }
    assert {key[1] for key in vectors if key[0] == "memories"} == {
        memory_id for memory_id, words in word_sets.items() if words
    }
    first_id, *other_ids = [
        memory_id
        for memory_id, words in word_sets.items()
        if any(map(str.isalnum, "".join(words)))
    ]
    cosines = [
        vectors["memories", first_id] @ vectors["memories", memory_id]
        for memory_id in other_ids
    ]
    jaccard_scores = [
        len(word_sets[first_id] & word_sets[memory_id])
        / len(word_sets[first_id] | word_sets[memory_id])
        for memory_id in other_ids
    ]
    assert np.linalg.norm(vectors["memories", first_id]) == pytest.approx(1, abs=1e-6)
    assert np.corrcoef(cosines, jaccard_scores)[0, 1] > 0.7


def test_vector_search_excludes_stale_and_deleted_documents(spark, tmp_path):
    def search(texts):
        input_dir = write_data_dir(
            tmp_path,
            documents=("doc_id bigint, text string", texts.items()),
            benchmark=(
                "item_id bigint, text string",
                [(1, "red fox"), (2, "blue whale")],
            ),
        )
        return document_vector_search(spark, input_dir, f"{input_dir}/store")

    assert_rows_equal(
        search({1: "Red fox", 2: "blue whale", 3: None}),
        [(1, 1, 1, 1.0), (2, 1, 2, 1.0)],
    )
    assert_rows_equal(search({1: "green frog", 4: "Red fox"}), [(1, 1, 4, 1.0)])


def test_vector_search_matches_brute_force_and_retrieves_verbatim_matches(
    spark, data_dir, tmp_path
):
    pair_counter = spark.sparkContext.accumulator(0)
    hits = document_vector_search(
        spark, data_dir, str(tmp_path), scored=pair_counter
    ).collect()
    questions, documents = (
        {row[key]: row["text"] for row in read_rows(data_dir, name)}
        for name, key in (("benchmark", "item_id"), ("documents", "doc_id"))
    )

    def vectorize(text):
        weights = {
            word: min(len(word), 10) for word in re.findall(r"[^\W_]+", text.lower())
        }
        norm = np.linalg.norm(list(weights.values()))
        return {word: weight / norm for word, weight in weights.items()}

    doc_vectors = {doc_id: vectorize(text) for doc_id, text in documents.items()}
    expected = []
    for item_id, query in zip(questions, map(vectorize, questions.values())):
        cosines = {
            doc_id: float(sum(vector.get(word, 0) * query[word] for word in query))
            for doc_id, vector in doc_vectors.items()
        }
        top_doc_ids = sorted(
            filter(cosines.get, cosines),
            key=lambda doc_id: (-round(cosines[doc_id], 11), doc_id),
        )[:5]
        expected += [
            (item_id, rank, doc_id, cosines[doc_id])
            for rank, doc_id in enumerate(top_doc_ids, 1)
        ]
    assert_rows_equal(map(tuple, hits), expected)
    # Each shard scores a few documents to set its pruning threshold, a significant overhead on this small corpus.
    assert pair_counter.value < 0.5 * len(questions) * len(documents)
    verbatim_ids = {
        item_id
        for item_id, question in questions.items()
        if any(question in text for text in documents.values())
    }
    answered_ids = {
        row.item_id for row in hits if questions[row.item_id] in documents[row.doc_id]
    }
    assert len(answered_ids) >= 0.75 * len(verbatim_ids) > 0


def test_long_questions_are_scored_in_bounded_memory():
    terms = [
        {"item_id": item_id, "word": f"w{n}", "idf": 1.0, "sure_score": 0.0}
        for item_id in range(50)
        for n in range(300)
    ]
    questions = pa.Table.from_pylist(terms)
    postings = pa.Table.from_pylist(
        [{"doc_id": doc_id, "word": "w0", "share": 0.5} for doc_id in range(300)]
    )
    tracemalloc.start()
    try:
        hits = _score_shard(questions, postings, 2, None)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    expected = [
        (item_id, doc_id, 0.5, False) for item_id in range(50) for doc_id in (0, 1)
    ]
    assert_rows_equal([tuple(row.values()) for row in hits.to_pylist()], expected)
    assert peak_bytes < 40e6


def test_question_block_size_is_bounded_for_small_index(spark, index, monkeypatch):
    def score_shard_with_size_check(questions, *args):
        # Import on the worker, where _score_shard is not monkeypatched.
        from tallyglass.operators import documents

        if len(questions) > 200:
            raise ValueError("the block is too large")
        return documents._score_shard(questions, *args)

    monkeypatch.setattr(
        "tallyglass.operators.documents._score_shard", score_shard_with_size_check
    )
    terms_df = tokenize_questions(
        table(spark, QUESTIONS_SCHEMA, [(item_id, "saw") for item_id in range(4000)])
    )
    postings_df = spark.read.parquet(f"{index}/postings")
    vocabulary_df = spark.read.parquet(f"{index}/vocabulary")
    with settings(spark, {POSTINGS_SETTING: 2000}):
        result_df = retrieve_top_documents(postings_df, vocabulary_df, terms_df)
    assert_rows_equal(
        result_df.select("item_id", "doc_id"), [(item_id, 3) for item_id in range(4000)]
    )
