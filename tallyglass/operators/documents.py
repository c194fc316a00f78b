"""Document retrieval for question answering, using keyword (tf-idf) and vector search.

Unless a job specifies otherwise, questions come from the ``benchmark`` table. A word's weight in a
document is its normalized term frequency (``share``) times ln(document count / document frequency).
A document's score for a question is the sum of the weights of the question's distinct words.

Common words match nearly every question to nearly every document, so the two are never joined row by
row. Documents are partitioned into shards and questions into blocks; each task scores one block against
one shard and keeps the top k. Pruning is exact: it only skips documents that cannot reach the top k.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    explode_outer,
    floor,
    lit,
    log,
    lower,
    min_by,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    sort_array,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, FloatType

from tallyglass.functions.embedding import (
    WORD_PATTERN,
    distinct_words,
    with_hashed_embedding,
    word_weight,
)
from tallyglass.functions.text import WHITESPACE
from tallyglass.operators.profiles import DATASET_ID_COLUMNS, profile_documents
from tallyglass.plans.skew import (
    BROADCAST_ROWS,
    BROADCAST_SETTING,
    hot_key_salts,
    salted_join,
)
from tallyglass.sources.storage import (
    get_latest_partition_paths,
    list_active_deltas,
    ensure_checkpoint_dir,
    glob_paths,
    escape_partition_value,
    new_scratch_path,
    get_next_version_path,
    write_version,
)

TOP_DOCUMENTS = 5
# Scores are rounded to this many decimals for comparison, so floating-point summation order cannot break ties.
SCORE_DECIMALS = 9
# Session config key and default for the number of postings, and of question terms, per task.
POSTINGS_SETTING = "spark.tallyglass.taskPostings"
TASK_POSTINGS = "2000000"
# Question block size for a small index, as a fraction of the per-task limit.
MIN_BLOCK_FRACTION = 1 / 20
# Postings skipped for a question may contribute at most this fraction of its score threshold.
SKIPPED_FRACTION = 0.6
# Number of top term frequencies stored per word in the vocabulary.
NUM_TOP_SHARES = 10
# Approximate number of (question, posting) or (question term, document) pairs a task processes per batch.
PAIRS_PER_STEP = 200_000

OUTCOMES_SCHEMA = "item_id bigint, route string, doc_id bigint, dataset string"
# The outcome table is bucketed by id range, so loading recent questions rewrites only a few buckets.
IDS_PER_BUCKET, BUCKETS = 10_000_000, 1024

HASHING_MODEL = "weighted-word-hash"
HASHED_DIMENSIONS = 1024
TEXTS_PER_MODEL_CALL = 256


def tokenize_questions(questions: DataFrame) -> DataFrame:
    """Tokenize questions into one row per question and distinct word."""
    words = regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0)
    return questions.select("item_id", explode(words).alias("word")).distinct()


def _filter_by_words(rows: DataFrame, words: DataFrame) -> DataFrame:
    """Return the rows whose ``word`` appears in ``words``."""
    unique_words = words.select("word").distinct()
    if unique_words.count() <= int(
        rows.sparkSession.conf.get(BROADCAST_SETTING, BROADCAST_ROWS)
    ):
        return rows.join(broadcast(unique_words), "word", "left_semi")
    return salted_join(rows, unique_words, ["word"], "left_semi")


def _build_vocabulary(postings: DataFrame) -> DataFrame:
    # Take the maximum term frequency per hash bucket: at least n documents reach the n-th largest of these maxima.
    bucket = pmod(F.hash("doc_id"), lit(NUM_TOP_SHARES))
    bucket_maxima = array(
        *[F.max(when(bucket == i, col("share"))) for i in range(NUM_TOP_SHARES)]
    )
    return postings.groupBy("word").agg(
        count("*").alias("documents"),
        sort_array(array_compact(bucket_maxima), asc=False).alias("top_shares"),
    )


def index_documents(
    spark: SparkSession,
    documents: DataFrame,
    index: str,
    *,
    for_words: DataFrame | None = None,
) -> None:
    """Build or overwrite an inverted index, with term frequencies in ``postings`` and idf in ``vocabulary``.

    If ``for_words`` is given, only those words are indexed, so the index cannot be reused for other searches.
    """
    # Shuffling the texts once is cheaper than shuffling their exploded words, and balances the tasks.
    tokens = (
        documents.select("doc_id", "source", "text")
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "doc_id")
        .withColumn("words", regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0))
        .withColumn("length", F.size("words"))
        # explode_outer stops Spark from tokenizing the text a second time to check for an empty array.
        .select("doc_id", "source", "length", explode_outer("words").alias("word"))
        .filter(col("word").isNotNull())
    )
    if for_words is not None:
        tokens = _filter_by_words(tokens, for_words)
    postings = (
        tokens.groupBy("doc_id", "source", "length", "word")
        .agg((count("*") / col("length")).alias("share"))
        .drop("length")
    )
    postings.write.mode("overwrite").parquet(f"{index}/postings")

    vocabulary = _build_vocabulary(
        spark.read.schema(postings.schema).parquet(f"{index}/postings")
    )
    vocabulary = vocabulary.withColumn(
        "idf", log(documents.select(count("*")).scalar() / col("documents"))
    )
    vocabulary.write.mode("overwrite").parquet(f"{index}/vocabulary")


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the ranges ``[start, start + length)`` and return each element's range index and value."""
    range_idx = np.repeat(np.arange(len(lengths)), lengths)
    return range_idx, (starts - np.cumsum(lengths) + lengths)[range_idx] + np.arange(
        len(range_idx)
    )


def _score_shard(
    questions: pa.Table, postings: pa.Table, k: int, scored: Accumulator | None
) -> pa.Table:
    """Return a shard's top ``k`` documents for each question, pruning those that cannot qualify.

    The highest-weight postings of each word give a threshold: a lower bound on the k-th best score. Each common
    word then gets a weight cutoff, with the cutoffs summing to well below the threshold, and postings below it
    are skipped. A document is fully scored only if its weight above the cutoffs can make up the difference.
    """
    # Summing a question's terms in a fixed order gives duplicate texts exactly the same score.
    questions = questions.sort_by([("item_id", "ascending"), ("word", "ascending")])
    vocabulary = pc.unique(questions["word"])
    posting_word, term_word = (
        pc.index_in(table["word"], vocabulary).to_numpy().astype(np.int64)
        for table in (postings, questions)
    )
    item_ids, first_term, term_question, num_terms = np.unique_all(
        questions["item_id"].to_numpy()
    )
    doc_ids, posting_doc = np.unique(postings["doc_id"].to_numpy(), return_inverse=True)
    idf = np.zeros(len(vocabulary))
    idf[term_word] = questions["idf"].to_numpy()
    weight = postings["share"].to_numpy() * idf[posting_word]

    # Sort postings by (document, word) for lookups and by (word, descending weight) for scans. All weights are below 64.
    lookup_keys, scan_keys = (
        posting_doc * len(vocabulary) + posting_word,
        64.0 * posting_word - weight,
    )
    lookup_order = np.argsort(lookup_keys)
    scan_order = np.argsort(scan_keys)
    lookup_keys, scan_keys = lookup_keys[lookup_order], scan_keys[scan_order]
    list_length = np.bincount(posting_word, minlength=len(vocabulary))
    list_start = (np.cumsum(list_length) - list_length)[term_word]

    def select_top_pairs(
        question: np.ndarray, document: np.ndarray, score: np.ndarray, limit: int
    ) -> tuple[np.ndarray, ...]:
        """Return the indices and zero-based ranks of each question's top ``limit`` pairs."""
        order = np.lexsort((document, -score.round(SCORE_DECIMALS), question))
        rank = np.arange(len(order)) - np.searchsorted(question[order], question[order])
        return order[rank < limit], rank[rank < limit]

    def score_batch(
        question: np.ndarray, document: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        pair, term = _expand_ranges(first_term[question], num_terms[question])
        probe_keys = document[pair] * len(vocabulary) + term_word[term]
        positions = np.minimum(
            np.searchsorted(lookup_keys, probe_keys), len(lookup_keys) - 1
        )
        is_match = lookup_keys[positions] == probe_keys
        return (
            np.bincount(pair, weight[lookup_order[positions]] * is_match),
            np.bincount(pair, is_match) == num_terms[question],
        )

    def score_pairs(
        question: np.ndarray, document: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each pair's full score and whether all terms match. Batched, as memory grows with the term count."""
        if scored is not None:
            scored.add(len(question))
        splits = (
            np.flatnonzero(np.diff(np.cumsum(num_terms[question]) // PAIRS_PER_STEP))
            + 1
        )
        return tuple(
            map(
                np.concatenate,
                zip(
                    *map(
                        score_batch,
                        np.split(question, splits),
                        np.split(document, splits),
                    )
                ),
            )
        )

    def scan_postings(
        depth: np.ndarray, cutoff: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (question, document, weight above the cutoffs) from each term's top ``depth`` postings."""
        batch_ids = (
            np.cumsum(np.bincount(term_question, depth))[term_question]
            // PAIRS_PER_STEP
        )
        for terms in np.split(
            np.arange(len(term_question)), np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            term, posting = _expand_ranges(list_start[terms], depth[terms])
            term, posting = terms[term], scan_order[posting]
            if len(posting):
                pair_keys, pair = np.unique(
                    term_question[term] * len(doc_ids) + posting_doc[posting],
                    return_inverse=True,
                )
                yield *np.divmod(pair_keys, len(doc_ids)), np.bincount(
                    pair, np.maximum(weight[posting] - cutoff[term], 0)
                )

    threshold = np.zeros(len(item_ids))
    np.maximum.at(threshold, term_question, questions["sure_score"].to_numpy())
    for question, document, partial_score in scan_postings(
        np.minimum(list_length, k)[term_word], np.zeros(len(term_question))
    ):
        seeds, _ = select_top_pairs(question, document, partial_score, 2 * k)
        score, _ = score_pairs(question[seeds], document[seeds])
        top, rank = select_top_pairs(question[seeds], document[seeds], score, k)
        np.maximum.at(
            threshold, question[seeds][top[rank == k - 1]], score[top[rank == k - 1]]
        )
    threshold = np.maximum(threshold - 4 * 10.0**-SCORE_DECIMALS, 0)

    mean_weight = np.bincount(posting_word, weight, len(vocabulary)) / np.maximum(
        list_length, 1
    )
    common_weight = np.where(list_length > 4 * k, mean_weight, 0)[term_word]
    cutoff = (
        SKIPPED_FRACTION
        * threshold[term_question]
        * common_weight
        / np.maximum(np.bincount(term_question, common_weight)[term_question], 1e-300)
    )
    cutoff_sum = np.bincount(term_question, cutoff)
    schema = pa.schema(
        {
            "item_id": "int64",
            "doc_id": "int64",
            "score": "float64",
            "has_all_words": "bool",
        }
    )
    hits = [schema.empty_table()]
    for question, document, excess in scan_postings(
        np.searchsorted(scan_keys, 64.0 * term_word - cutoff, "right") - list_start,
        cutoff,
    ):
        is_candidate = excess + cutoff_sum[question] >= threshold[question]
        if is_candidate.any():
            question, document = question[is_candidate], document[is_candidate]
            score, has_all_words = score_pairs(question, document)
            top, _ = select_top_pairs(
                question, document, np.where(score > 0, score, -1), k
            )
            top = top[score[top] > 0]
            columns = [
                item_ids[question[top]],
                doc_ids[document[top]],
                score[top],
                has_all_words[top],
            ]
            hits.append(pa.table(columns, schema=hits[0].schema))
    return pa.concat_tables(hits)


def retrieve_top_documents(
    postings: DataFrame,
    vocabulary: DataFrame,
    words: DataFrame,
    k: int = TOP_DOCUMENTS,
    scored: Accumulator | None = None,
) -> DataFrame:
    """Return each question's top ``k`` documents with a positive score, ranked by ``place``.

    ``words`` is the output of ``tokenize_questions``. ``has_all_words`` indicates whether the document contains
    every word of the question. The number of (question, document) pairs scored is added to ``scored``.
    """
    spark = words.sparkSession
    ensure_checkpoint_dir(spark)
    salt, all_salts = hot_key_salts(words, ["word"])
    terms = (
        words.select("item_id", "word", salt.alias("salt"))
        .join(vocabulary.withColumn("salt", all_salts), ["word", "salt"], "left")
        .drop("salt")
        .fillna(0)
        # At least k documents reach this score on this word alone, so every shard can prune lower-scoring ones.
        .withColumn(
            "sure_score", col("idf") * zeroifnull(try_element_at("top_shares", lit(k)))
        )
        .drop("top_shares")
        .checkpoint()
    )

    task_limit = int(spark.conf.get(POSTINGS_SETTING, TASK_POSTINGS))
    sizes = (
        terms.groupBy("word", "documents")
        .count()
        .agg(F.sum("count"), F.sum("documents"))
        .first()
    )
    term_count, posting_count = (size or 1 for size in sizes)
    # The index is replicated to every block, so a block larger than the index saves little and costs memory.
    terms_per_block = min(
        max(posting_count, MIN_BLOCK_FRACTION * task_limit), task_limit
    )
    num_blocks = math.ceil(term_count / terms_per_block)
    num_shards = math.ceil(posting_count / task_limit)
    # If there are fewer tasks than cores, split the larger side further.
    num_cores = spark.sparkContext.defaultParallelism
    split_factor = math.ceil(num_cores / (num_blocks * num_shards))
    num_blocks, num_shards = (
        (num_blocks * split_factor, num_shards)
        if term_count > posting_count
        else (num_blocks, num_shards * split_factor)
    )
    num_partitions = min(
        num_blocks * num_shards,
        max(num_cores, int(spark.conf.get("spark.sql.shuffle.partitions"))),
    )

    terms = terms.withColumn(
        "first_task", pmod(F.hash("item_id"), lit(num_blocks)) * num_shards
    )
    first_task = col("first_task")
    shard = pmod(F.hash("doc_id"), lit(num_shards))
    shard_tasks = explode(sequence(first_task, first_task + num_shards - 1))
    task_terms = terms.select(
        "item_id", "word", "idf", "sure_score", shard_tasks.alias("task")
    )
    block_words = terms.select("first_task", "word").distinct()
    if term_count <= int(spark.conf.get(BROADCAST_SETTING, BROADCAST_ROWS)):
        task_postings = postings.join(broadcast(block_words), "word")
    else:
        salt, all_salts = hot_key_salts(postings, ["word"])
        task_postings = postings.withColumn("salt", salt).join(
            block_words.withColumn("salt", all_salts), ["word", "salt"]
        )
    task_postings = task_postings.select(
        "doc_id", "word", "share", (first_task + shard).alias("task")
    )

    rank_window = Window.partitionBy("item_id").orderBy(
        F.round("score", SCORE_DECIMALS).desc(), "doc_id"
    )
    return (
        task_terms.repartitionById(num_partitions, "task")
        .groupBy("task")
        .cogroup(task_postings.repartitionById(num_partitions, "task").groupBy("task"))
        .applyInArrow(
            lambda questions, shard_postings: _score_shard(
                questions, shard_postings, k, scored
            ),
            "item_id bigint, doc_id bigint, score double, has_all_words boolean",
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= k)
    )


def document_search(
    spark: SparkSession, data_dir: str, *, k: int = TOP_DOCUMENTS
) -> DataFrame:
    """Retrieve the most relevant documents for each question."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    words = tokenize_questions(spark.read.parquet(f"{data_dir}/benchmark.parquet"))

    index = new_scratch_path(spark, "index")
    index_documents(spark, documents, index, for_words=words)
    postings = spark.read.parquet(f"{index}/postings")
    vocabulary = spark.read.parquet(f"{index}/vocabulary")
    return retrieve_top_documents(postings, vocabulary, words, k).select(
        "item_id", "place", "doc_id", "score"
    )


def document_search_feedback(
    spark: SparkSession, data_dir: str, *, refinements: int = 2, new_words: int = 3
) -> DataFrame:
    """Retrieve documents using pseudo-relevance feedback.

    Each refinement expands a question with the highest-weight new words from its top documents.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    questions = spark.read.parquet(f"{data_dir}/benchmark.parquet")

    index = new_scratch_path(spark, "index")
    index_documents(spark, documents, index)
    postings = spark.read.parquet(f"{index}/postings")
    vocabulary = spark.read.parquet(f"{index}/vocabulary")

    words = tokenize_questions(questions).withColumn("added_as", lit(None).cast("int"))
    weight = F.round(col("share") * col("idf"), SCORE_DECIMALS)
    for refinement in range(refinements):
        top_docs = retrieve_top_documents(postings, vocabulary, words).select(
            "item_id", "doc_id"
        )
        top_docs.write.parquet(f"{index}/best_{refinement}")
        top_docs = spark.read.schema(top_docs.schema).parquet(
            f"{index}/best_{refinement}"
        )
        salt, all_salts = hot_key_salts(top_docs, ["doc_id"])
        candidate_words = (
            top_docs.withColumn("salt", salt)
            .join(postings.withColumn("salt", all_salts), ["doc_id", "salt"])
            .groupBy("item_id", "word")
            .agg(F.sum("share").alias("share"))
            .join(words, ["item_id", "word"], "left_anti")
            .checkpoint()
        )
        expansion_words = (
            salted_join(candidate_words, vocabulary.filter(col("idf") > 0), ["word"])
            .withColumn(
                "place",
                row_number().over(
                    Window.partitionBy("item_id").orderBy(weight.desc(), "word")
                ),
            )
            .filter(col("place") <= new_words)
            .select(
                "item_id",
                "word",
                (col("place") + refinement * new_words).alias("added_as"),
            )
            .checkpoint()
        )
        words = words.unionByName(expansion_words)

    expansions = (
        words.filter(col("added_as").isNotNull())
        .groupBy("item_id")
        .agg(
            sort_array(collect_list(struct("added_as", "word")))["word"].alias(
                "added_words"
            )
        )
    )
    return (
        retrieve_top_documents(postings, vocabulary, words)
        .join(expansions, "item_id", "left")
        .select(
            "item_id",
            "place",
            "doc_id",
            "score",
            coalesce("added_words", array()).alias("added_words"),
        )
    )


def profile_document_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    k: int = TOP_DOCUMENTS,
) -> DataFrame:
    """Find the dataset columns whose stored profiles best match each chat request.

    The assistant uses this to identify which dataset a question is about. A column's document is the
    concatenation of its profile sentences. Ties are broken by dataset name, then column name.
    """
    library = output or new_scratch_path(spark, "library")
    requests = spark.read.parquet(f"{data_dir}/chat_requests.parquet")
    sentences = profile_documents(
        spark, data_dir, library, datasets=list(DATASET_ID_COLUMNS)
    )

    # One row per dataset column, which is small enough for an unpartitioned window and a broadcast join.
    column_docs = (
        sentences.groupBy(col("dataset").alias("source"), "column_name")
        .agg(array_join(sort_array(collect_list("text")), " ").alias("text"))
        .withColumn(
            "doc_id",
            row_number().over(Window.orderBy("source", "column_name")).cast("long"),
        )
    )
    index = f"{library}/index"
    index_documents(spark, column_docs, index)
    postings = spark.read.parquet(f"{index}/postings")
    vocabulary = spark.read.parquet(f"{index}/vocabulary")

    words = tokenize_questions(
        requests.select(
            col("request_id").alias("item_id"), col("message").alias("text")
        )
    )
    return (
        retrieve_top_documents(postings, vocabulary, words, k)
        .join(broadcast(column_docs), "doc_id")
        .select(
            col("item_id").alias("request_id"),
            "place",
            col("source").alias("dataset"),
            "column_name",
            "score",
        )
    )


def answer_questions(
    spark: SparkSession, questions: DataFrame, index: str, results: str
) -> DataFrame:
    """Route questions using a stored index, upsert the outcomes into a versioned table, and return the full table.

    A question is routed to a top-ranked document that contains all its words. Failing that, it is routed
    to an analysis of the dataset with the highest total document score, or to ``none`` if no dataset matches.
    """
    postings = spark.read.parquet(f"{index}/postings")
    vocabulary = spark.read.parquet(f"{index}/vocabulary")
    words = tokenize_questions(questions)

    answered = (
        retrieve_top_documents(postings, vocabulary, words)
        .filter(col("has_all_words"))
        .groupBy("item_id")
        .agg(min_by("doc_id", "place").alias("doc_id"))
        .checkpoint()
    )
    salt, all_salts = hot_key_salts(answered, ["doc_id"])
    sources = postings.select("doc_id", "source").distinct()
    answers = answered.withColumn("salt", salt).join(
        sources.withColumn("salt", all_salts), ["doc_id", "salt"]
    )

    # Pre-aggregate by source: its total document score only needs the summed term frequency of each word.
    source_frequencies = (
        postings.filter(col("source").isNotNull())
        .groupBy("word", "source")
        .agg(F.sum("share").alias("share"))
        .join(vocabulary.filter(col("idf") > 0), "word")
    )
    salt, all_salts = hot_key_salts(words, ["word"])
    best_sources = (
        words.withColumn("salt", salt)
        .join(source_frequencies.withColumn("salt", all_salts), ["word", "salt"])
        .groupBy("item_id", "source")
        .agg(F.round(F.sum(col("share") * col("idf")), SCORE_DECIMALS).alias("score"))
        .groupBy("item_id")
        .agg(F.min(struct(-col("score"), "source"))["source"].alias("best_source"))
    )
    is_answered = col("doc_id").isNotNull()
    has_dataset = col("best_source").isNotNull()
    outcomes = (
        questions.select("item_id")
        .distinct()
        .join(answers, "item_id", "left")
        .join(best_sources, "item_id", "left")
        .select(
            "item_id",
            when(is_answered, "document")
            .when(has_dataset, "analysis")
            .otherwise("none")
            .alias("route"),
            "doc_id",
            when(is_answered, col("source"))
            .otherwise(col("best_source"))
            .alias("dataset"),
        )
    )

    bucket = pmod(floor(col("item_id") / IDS_PER_BUCKET), lit(BUCKETS))
    affected_buckets = questions.agg(collect_set(bucket)).first()[0]
    existing = spark.read.schema(OUTCOMES_SCHEMA).parquet(
        *get_latest_partition_paths(spark, results, affected_buckets)
    )
    merged = (
        existing.join(questions, "item_id", "left_anti")
        .unionByName(outcomes)
        .withColumn("bucket", bucket)
    )
    merged.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(
        get_next_version_path(spark, results)
    )
    return spark.read.schema(OUTCOMES_SCHEMA).parquet(
        *get_latest_partition_paths(spark, results)
    )


def question_routing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the document ``index``, then store each question's answering document or the dataset to analyse."""
    output = output or new_scratch_path(spark, "questions")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    questions = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    index_documents(spark, documents, f"{output}/index")
    return answer_questions(spark, questions, f"{output}/index", f"{output}/outcomes")


def embed_texts(
    spark: SparkSession,
    texts: DataFrame,
    store: str,
    *,
    model_name: str = HASHING_MODEL,
    load_model: Callable[[], Callable[[np.ndarray], np.ndarray]] | None = None,
) -> DataFrame:
    """Embed and store each distinct non-blank ``text`` not yet in the store, and return all of the model's vectors.

    Vectors are keyed by ``text_id``, the SHA-256 of the text. ``load_model`` runs once per worker
    and returns a function mapping texts to an embedding matrix. Without it, vectors are built by
    feature hashing, and a text with no words gets a null vector.
    """
    if (load_model is None) != (model_name == HASHING_MODEL):
        raise ValueError(
            "give model_name and load_model together, so that different models' vectors never mix"
        )
    path = f"{store}/{escape_partition_value(model_name)}"
    schema = "text_id string, embedding array<float>"
    existing = spark.read.schema(schema).parquet(*glob_paths(spark, path))
    new_texts = (
        texts.filter(btrim("text", lit(WHITESPACE)) != "")
        .select(sha2("text", 256).alias("text_id"), "text")
        .dropDuplicates(["text_id"])
        .join(existing, "text_id", "left_anti")
    )

    if load_model:
        embed = predict_batch_udf(
            load_model,
            return_type=ArrayType(FloatType()),
            batch_size=TEXTS_PER_MODEL_CALL,
        )
        vectors = new_texts.select("text_id", embed("text").alias("embedding"))
    else:
        vectors = with_hashed_embedding(new_texts, "text", HASHED_DIMENSIONS).drop(
            "text"
        )
    vectors.write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def document_embedding(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store and return embeddings for all documents and memories with text. Duplicate texts are embedded once."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        lit("documents").alias("source_table"), col("doc_id").alias("source_id"), "text"
    )
    messages = spark.read.parquet(f"{data_dir}/memories.parquet").select(
        lit("memories").alias("source_table"),
        col("id").alias("source_id"),
        col("message").alias("text"),
    )
    texts = documents.unionByName(messages)
    vectors = embed_texts(spark, texts, output or new_scratch_path(spark, "embeddings"))
    text_keys = texts.select(
        "source_table", "source_id", sha2("text", 256).alias("text_id")
    )
    salt, all_salts = hot_key_salts(text_keys, ["text_id"])
    return (
        text_keys.withColumn("salt", salt)
        .join(vectors.withColumn("salt", all_salts), ["text_id", "salt"])
        .select("source_table", "source_id", "embedding")
    )


def store_sparse_vectors(
    spark: SparkSession, texts: DataFrame, store: str
) -> DataFrame:
    """Store an L2-normalized sparse vector for each distinct ``text`` not yet in the store, and return all vectors.

    These are the hashed embedding's word weights before feature hashing. Each word is a row of ``text_id``,
    ``word`` and ``share``, so the table also serves as an inverted index.
    """
    path = f"{store}/sparse-vectors"
    schema = "text_id string, word string, share double"
    existing = spark.read.schema(schema).parquet(*list_active_deltas(spark, path))
    new_texts = (
        texts.select(sha2("text", 256).alias("text_id"), "text")
        .dropDuplicates(["text_id"])
        .join(existing.select("text_id").distinct(), "text_id", "left_anti")
    )
    norm = sqrt(
        aggregate("words", lit(0.0), lambda acc, word: acc + word_weight(word) ** 2)
    )
    vectors = (
        new_texts.select("text_id", distinct_words("text").alias("words"))
        .withColumn("length", norm)
        .select("text_id", "length", explode_outer("words").alias("word"))
        .select(
            "text_id",
            "word",
            try_divide(word_weight(col("word")), "length").alias("share"),
        )
    )
    vectors.write.parquet(get_next_version_path(spark, path))
    return (
        spark.read.schema(schema)
        .parquet(*list_active_deltas(spark, path))
        .filter(col("word").isNotNull())
    )


def document_vector_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    k: int = TOP_DOCUMENTS,
    scored: Accumulator | None = None,
) -> DataFrame:
    """Retrieve the exact top ``k`` documents for each question by cosine similarity of their sparse vectors.

    Vectors are keyed by text hash and joined to the current documents, so a rerun with the same ``output``
    embeds only new texts and never returns stale results for updated or deleted documents.
    """
    output = output or new_scratch_path(spark, "embeddings")
    scratch_path = new_scratch_path(spark, "index")
    questions = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    words = tokenize_questions(questions)

    vectors = _filter_by_words(store_sparse_vectors(spark, documents, output), words)
    # Among documents with identical text, only the first k by doc_id can appear in a question's top k.
    duplicate_rank = row_number().over(Window.partitionBy("text_id").orderBy("doc_id"))
    text_keys = documents.select(
        "doc_id", sha2("text", 256).alias("text_id")
    ).withColumn("copy_no", duplicate_rank)
    postings = write_version(
        vectors.join(text_keys.filter(col("copy_no") <= k), "text_id"), scratch_path
    )
    vocabulary = _build_vocabulary(postings).withColumn(
        "idf", word_weight(col("word")).cast("double")
    )

    question_norms = words.groupBy("item_id").agg(
        sqrt(F.sum(word_weight(col("word")) ** 2)).alias("length")
    )
    return (
        retrieve_top_documents(postings, vocabulary, words, k, scored)
        .join(question_norms, "item_id")
        .select(
            "item_id", "place", "doc_id", (col("score") / col("length")).alias("cosine")
        )
    )
