"""Extract collocations from exact counts of all frequent phrases (word n-grams).

Every word starts a *suffix*: that word and the next few in the same text segment. Suffixes are hash-partitioned
into buckets by prefix, so that all occurrences of a phrase are in the same bucket. Within a bucket, a multikey
three-way quicksort (Bentley and Sedgewick, 1997) partitions suffix pointers word by word. The size of an
equal-to-pivot partition is a phrase's count, and partitions below the minimum count are pruned.

To limit skew, each suffix is bucketed by its shortest prefix that is not *hot* (too frequent for one bucket):
its first word, then its first two, and so on. Hot phrases are pre-aggregated per task and summed by Spark.
They are detected from a sample, which only affects partitioning: words are shuffled as text and counts are exact.
"""

import math
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    rand,
    row_number,
    rtrim,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from tallyglass.llm.arrays import (
    build_binary_array,
    lengths_to_offsets,
    expand_ranges,
    to_bytes_and_offsets,
    set_default_arrow_batch_size,
    run_start_mask,
    split_batches_by_bytes,
    rolling_hashes,
)
from tallyglass.plans.skew import hot_key_salts, repartition_if_small
from tallyglass.sources.storage import ensure_checkpoint_dir

LEAST_COUNT, MOST_WORDS = 30, 4
# A phrase is subsumed by a longer one that accounts for at least this percentage of its occurrences.
SUBSUMPTION_PERCENT = 80
# The score of a phrase whose parts occur nowhere else.
MAX_SCORE = 1_000_000
UNKNOWN_LANGUAGE = "und"
PIECE_ENDS, SPACES = b".,;:!?\n\x0b\x0c\r", b" \t"

_SPACE = ord(" ")
# Lower-cases ASCII letters and maps every word delimiter to a space.
_NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + PIECE_ENDS + SPACES,
    string.ascii_lowercase.encode() + b" " * len(PIECE_ENDS + SPACES),
)
_SLICE_BYTES, _SLICE_WORDS = 2 << 20, 400_000
# Hot-phrase sampling always includes texts of at least this many bytes, and samples the shortest texts at 1%.
_CERTAIN_BYTES, _LEAST_CHANCE = 1 << 20, 0.01
# Caps the broadcast of hot-phrase hashes at 64 MB.
_MAX_HOT_PHRASES = 8_000_000
_BUCKET_SCHEMA = "bucket int, lang string, lead int, words binary, weights binary"


class _Suffixes(NamedTuple):
    """A batch of dictionary-encoded suffixes. ``keys[d]`` holds the ``vocabulary`` index of each one's word at depth d.

    Words have a trailing space. Word 0 is a lone space, used as padding past the end of a segment.
    ``hashes[d]`` covers the language and the first d words.
    """

    languages: pa.Array
    language: np.ndarray
    vocabulary: pa.Array
    keys: np.ndarray
    hashes: list[np.ndarray]


def _hash_values(values: pa.Array) -> np.ndarray:
    byte_strings = values.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, byte_strings), np.uint64, len(values))


def _iter_suffixes(
    batch: pa.RecordBatch, depth: int
) -> Iterator[tuple[np.ndarray, _Suffixes]]:
    """Yield suffixes in bounded chunks, with the source row index of each. Texts must end with a line break."""
    data, offsets = to_bytes_and_offsets(batch["text"])
    normalised = np.frombuffer(data.tobytes().translate(_NORMALISATION_TABLE), np.uint8)
    in_word = normalised != _SPACE
    word_boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    in_word[ends] = True
    words = build_binary_array(
        normalised[in_word], lengths_to_offsets(ends + 1 - starts)
    )
    segment_ends = np.flatnonzero(np.isin(np.arange(256), list(PIECE_ENDS))[data])
    languages = batch["lang"].dictionary_encode()

    for chunk_start in range(0, len(words), _SLICE_WORDS):
        count, word_slice = min(_SLICE_WORDS, len(words) - chunk_start), slice(
            chunk_start, chunk_start + _SLICE_WORDS + depth - 1
        )
        encoded = pa.concat_arrays(
            [pa.array([b" "]), words[word_slice]]
        ).dictionary_encode()
        word_ids = np.pad(encoded.indices.to_numpy()[1:], (0, depth))
        segment_ids = np.pad(
            np.searchsorted(segment_ends, starts[word_slice]), (0, depth)
        )
        keys = np.stack(
            [
                word_ids[d : d + count]
                * (segment_ids[d : d + count] == segment_ids[:count])
                for d in range(depth)
            ]
        )

        row_indices = (
            np.searchsorted(
                offsets, starts[chunk_start : chunk_start + count], side="right"
            )
            - 1
        )
        language_ids = languages.indices.to_numpy()[row_indices]
        word_hashes = _hash_values(encoded.dictionary)
        hashes = [_hash_values(languages.dictionary)[language_ids]]
        for key in keys:
            hashes.append(rolling_hashes(hashes[-1] + word_hashes[key], 1))
        yield row_indices, _Suffixes(
            languages.dictionary, language_ids, encoded.dictionary, keys, hashes
        )


def _plan_buckets(
    texts: DataFrame, depth: int, suffixes_per_bucket: int
) -> tuple[int, np.ndarray]:
    """Return the estimated bucket count and the sorted hashes of hot phrases, which exceed a quarter of a bucket."""

    def estimate_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _SLICE_BYTES):
            for row_indices, suffixes in _iter_suffixes(batch, depth):
                weights = 1 / batch["chance"].to_numpy()[row_indices]
                for size, key in enumerate(suffixes.keys, 1):
                    unique_hashes, inverse = np.unique(
                        suffixes.hashes[size][key > 0], return_inverse=True
                    )
                    estimates = np.bincount(inverse, weights[key > 0]).astype(
                        np.float64
                    )
                    yield pa.record_batch(
                        [
                            unique_hashes.view(np.int64),
                            np.full(len(unique_hashes), size),
                            estimates,
                        ],
                        columns,
                    )

    columns = ["hash", "size", "estimate"]
    min_sample_rate = max(_LEAST_CHANCE, 1000 / suffixes_per_bucket)
    sample_rate = F.least(
        lit(1.0), greatest(lit(min_sample_rate), octet_length("text") / _CERTAIN_BYTES)
    )
    estimates = (
        texts.withColumn("chance", sample_rate)
        .filter(rand(0) < col("chance"))
        .mapInArrow(estimate_counts, "hash bigint, size bigint, estimate double")
        .groupBy("hash", "size")
        .agg(F.sum("estimate").alias("estimate"))
        .checkpoint()
    )
    is_hot = col("estimate") > suffixes_per_bucket / 4
    n_words, n_hot = estimates.agg(
        F.sum(when(col("size") == 1, col("estimate"))), count_if(is_hot)
    ).first()
    hot_phrases = (
        estimates.filter(is_hot)
        .orderBy(desc("estimate"), "size")
        .limit(min(n_hot, _MAX_HOT_PHRASES))
    )
    hashes = hot_phrases.select("hash").toArrow()["hash"].to_numpy().view(np.uint64)
    return math.ceil((n_words or 0) / suffixes_per_bucket), np.sort(hashes)


def _pack_suffixes(
    suffixes: _Suffixes, indices: np.ndarray, buckets: np.ndarray, lead: int, size: int
) -> pa.RecordBatch:
    """Pack the first ``size`` words of the selected suffixes into one row per bucket and language.

    Duplicates are merged into a single entry weighted by their count.
    """
    group_ids = buckets * len(suffixes.languages) + suffixes.language[indices]
    order = np.argsort(
        group_ids << 26
        | (suffixes.hashes[size][indices] >> np.uint64(38)).view(np.int64)
    )
    indices = indices[order]
    buckets = buckets[order]
    group_ids = group_ids[order]
    keys = suffixes.keys[:, indices]
    keys[size:] = 0

    run_starts = np.flatnonzero(run_start_mask(group_ids, *keys))
    weights = np.diff(run_starts, append=len(indices)).astype(np.int32)
    row_offsets = np.append(
        np.flatnonzero(run_start_mask(group_ids[run_starts])), len(run_starts)
    )
    text, word_offsets = to_bytes_and_offsets(
        suffixes.vocabulary.take(keys[:, run_starts].T.ravel())
    )
    group_starts = run_starts[row_offsets[:-1]]
    return pa.record_batch(
        {
            "bucket": buckets[group_starts].astype(np.int32),
            "lang": suffixes.languages.take(suffixes.language[indices[group_starts]]),
            "lead": np.full(len(group_starts), lead, np.int32),
            "words": build_binary_array(text, word_offsets[row_offsets * len(keys)]),
            "weights": build_binary_array(weights, row_offsets),
        }
    )


def _partition_suffixes(
    suffixes: _Suffixes, hot: np.ndarray, buckets: int, task_bucket: int
) -> Iterator[pa.RecordBatch]:
    """Assign each suffix to a bucket by its first ``lead`` words. That bucket counts its phrases of at least that length.

    Its shorter prefixes are hot and go to the per-task bucket, as does the empty phrase,
    whose count is the total word count.
    """
    pending = np.arange(len(suffixes.language))
    yield _pack_suffixes(suffixes, pending, np.full(len(pending), task_bucket), 0, 0)
    for lead, key in enumerate(suffixes.keys, 1):
        pending = pending[key[pending] > 0]
        hashes = suffixes.hashes[lead][pending]
        is_hot = np.searchsorted(hot, hashes, side="right") > np.searchsorted(
            hot, hashes
        )
        bucket_ids = (hashes[~is_hot] % np.uint64(buckets)).view(np.int64)
        yield _pack_suffixes(
            suffixes, pending[~is_hot], bucket_ids, lead, len(suffixes.keys)
        )
        pending = pending[is_hot]
        yield _pack_suffixes(
            suffixes, pending, np.full(len(pending), task_bucket), lead, lead
        )


def find_frequent_prefixes(
    keys: np.ndarray, weights: np.ndarray, least: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the row prefixes of a matrix whose total weight is ``least`` or more.

    Returns an example row index, the length and the total weight of each prefix.

    Uses a vectorised multikey quicksort that processes all active partitions at once. Each iteration splits a
    partition into pointers whose keys are below, equal to and above a pivot. The equal partition represents
    a prefix, and its pointers advance to the next key. Partitions below the minimum weight are pruned.
    A negative key terminates its row.
    """
    width = keys.shape[1]
    flat_keys = keys.ravel()
    rng = np.random.default_rng(0)
    pointers = width * np.arange(len(keys))
    weights = weights.astype(np.int64)
    sizes = np.array([len(keys)])
    prefixes = [(pointers[:0], weights[:0])]
    while len(pointers):
        starts = lengths_to_offsets(sizes)[:-1]
        current_keys = flat_keys[pointers]
        medians = np.sort(
            current_keys[starts + rng.integers(sizes, size=(3, len(sizes)))], axis=0
        )[1]
        pivots, partitions = np.repeat(medians, sizes), []
        for mask, step in (
            (current_keys < pivots, 0),
            (current_keys == pivots, 1),
            (current_keys > pivots, 0),
        ):
            indices = np.flatnonzero(mask)
            child_offsets = np.searchsorted(indices, np.append(starts, len(pointers)))
            child_sizes = np.diff(child_offsets)
            totals = np.diff(lengths_to_offsets(weights[indices])[child_offsets])
            is_active = totals >= max(least, 1)
            if step:
                is_active &= medians >= 0
                prefix_pointers = pointers[indices[child_offsets[:-1]]]
                prefixes.append((prefix_pointers[is_active], totals[is_active]))
                is_active &= (prefix_pointers + 1) % width > 0
            indices = indices[np.repeat(is_active, child_sizes)]
            partitions.append(
                (pointers[indices] + step, weights[indices], child_sizes[is_active])
            )
        pointers, weights, sizes = map(np.concatenate, zip(*partitions))
    end_pointers, totals = map(np.concatenate, zip(*prefixes))
    return end_pointers // width, end_pointers % width + 1, totals


def _count_bucket_phrases(bucket: pa.Table, depth: int, least_count: int) -> pa.Table:
    """Count the frequent phrases in a bucket. Per-task buckets (negative ids) return all of their phrases."""
    text, _ = to_bytes_and_offsets(bucket["words"].combine_chunks())
    offsets = np.append(0, np.flatnonzero(text == _SPACE) + 1)
    words = build_binary_array(text, offsets)
    weights, weight_offsets = to_bytes_and_offsets(bucket["weights"].combine_chunks())
    row_indices = np.repeat(np.arange(len(bucket)), np.diff(weight_offsets) // 4)
    languages = bucket["lang"].combine_chunks()
    prefix_lengths = bucket["lead"].to_numpy()

    # The first key groups suffixes by language and by the prefix length used to bucket them.
    group_ids = (
        languages.dictionary_encode().indices.to_numpy() * (depth + 1) + prefix_lengths
    )
    word_ids = np.where(
        np.diff(offsets) > 1, words.dictionary_encode().indices.to_numpy(), -1
    )
    keys = np.column_stack([group_ids[row_indices], word_ids.reshape(-1, depth)])
    min_count = 1 if bucket["bucket"][0].as_py() < 0 else least_count
    suffix_indices, lengths, counts = find_frequent_prefixes(
        keys, weights.view(np.int32), min_count
    )

    belongs_to_bucket = lengths > prefix_lengths[row_indices[suffix_indices]]
    suffix_indices = suffix_indices[belongs_to_bucket]
    sizes = lengths[belongs_to_bucket] - 1
    phrase_text, word_offsets = to_bytes_and_offsets(
        words.take(expand_ranges(depth * suffix_indices, sizes))
    )
    return pa.table(
        {
            "lang": languages.take(row_indices[suffix_indices]),
            "phrase": build_binary_array(
                phrase_text, word_offsets[lengths_to_offsets(sizes)]
            ),
            "count": counts[belongs_to_bucket],
        }
    )


def find_frequent_phrases(
    docs: DataFrame,
    least_count: int = LEAST_COUNT,
    max_words: int = MOST_WORDS,
    suffixes_per_bucket: int = 1_000_000,
) -> DataFrame:
    """Count the phrases of up to ``max_words`` words that occur at least ``least_count`` times.

    Returns ``lang``, ``phrase`` and ``count``. ASCII letters are lower-cased, words are split on spaces and tabs,
    and phrases never span a line break or any of ``.,;:!?``. Occurrences may overlap. The empty phrase holds the
    language's total word count. ``suffixes_per_bucket`` bounds task memory and does not affect the result.

    Null texts are treated as empty and null languages as ``und``. Very long texts are processed in full, in bounded
    chunks of words. Duplicate rows are all counted, other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = repartition_if_small(docs.select("lang", "text")).select(
        coalesce("lang", lit(UNKNOWN_LANGUAGE)).alias("lang"),
        concat("text", lit("\n")).cast("binary").alias("text"),
    )
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_buckets, hot_hashes = _plan_buckets(texts, max_words, suffixes_per_bucket)
    n_buckets = max(
        min_buckets, min(n_partitions, spark.sparkContext.defaultParallelism)
    )
    hot_broadcast = spark.sparkContext.broadcast(hot_hashes)

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_bucket = -1 - TaskContext.get().partitionId()
        for batch in split_batches_by_bytes(batches, "text", _SLICE_BYTES):
            for _, suffixes in _iter_suffixes(batch, max_words):
                yield from filter(
                    len,
                    _partition_suffixes(
                        suffixes, hot_broadcast.value, n_buckets, task_bucket
                    ),
                )

    return (
        texts.mapInArrow(assign_buckets, _BUCKET_SCHEMA)
        .repartitionById(min(n_partitions, n_buckets), "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _count_bucket_phrases(bucket, max_words, least_count),
            "lang string, phrase binary, count bigint",
        )
        .groupBy("lang", rtrim(col("phrase").cast("string")).alias("phrase"))
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= least_count)
    )


def _join_phrase_counts(
    rows: DataFrame, counts: DataFrame, phrase: str, name: str
) -> DataFrame:
    """Join the count of each phrase in the given column as ``name``, salting hot keys across all tasks to avoid skew."""
    salt, all_salts = hot_key_salts(rows, ["lang", phrase])
    salted_counts = counts.toDF("lang", phrase, name).withColumn("salt", all_salts)
    return (
        rows.withColumn("salt", salt)
        .join(salted_counts.hint("merge"), ["lang", phrase, "salt"])
        .drop(phrase, "salt")
    )


def score_collocations(counts: DataFrame, max_words: int = MOST_WORDS) -> DataFrame:
    """Score the phrases of two or more words in a materialised result of ``find_frequent_phrases``.

    A phrase with count ``a`` is split into two parts with counts ``l`` and ``r``. Its ``score`` is the Dice
    coefficient 2a / (l + r) in millionths, rounded down, at the first split that minimises it. A phrase
    is dropped if a longer frequent phrase that contains it accounts for at least 80% of its count.
    """
    ensure_checkpoint_dir(counts.sparkSession)
    words = col("words")
    phrases = counts.withColumn("words", split("phrase", " ")).filter(F.size(words) > 1)

    def slice_phrase(start: int | Column, size: int | Column) -> Column:
        return array_join(F.slice(words, start, size), " ")

    def to_decimal(name: str) -> Column:
        return col(name).cast("decimal(28,0)")

    subphrases = [
        when(
            (F.size(words) > size) & (F.size(words) >= start + size - 1),
            slice_phrase(start, size),
        )
        for size in range(2, max_words)
        for start in range(1, max_words - size + 2)
    ]
    longer_phrase_counts = (
        phrases.select(
            "lang",
            "count",
            explode(array(*subphrases).cast("array<string>")).alias("phrase"),
        )
        .filter(col("phrase").isNotNull())
        .groupBy("lang", "phrase")
        .agg(F.max("count").alias("longer"))
    )
    splits = (
        phrases.join(longer_phrase_counts.hint("merge"), ["lang", "phrase"], "left")
        .filter(
            col("longer").isNull()
            | (100 * to_decimal("longer") < SUBSUMPTION_PERCENT * to_decimal("count"))
        )
        .withColumn("cut", explode(sequence(lit(1), F.size(words) - 1)))
        .withColumns(
            {
                "first_part": slice_phrase(1, col("cut")),
                "rest": slice_phrase(col("cut") + 1, max_words),
            }
        )
        .select("lang", "phrase", col("count").alias("a"), "cut", "first_part", "rest")
        .checkpoint()
    )
    score = call_function(
        "div", 2 * MAX_SCORE * to_decimal("a"), to_decimal("l") + to_decimal("r")
    )
    return (
        _join_phrase_counts(
            _join_phrase_counts(splits, counts, "first_part", "l").checkpoint(),
            counts,
            "rest",
            "r",
        )
        .groupBy("lang", "phrase", "a")
        .agg(F.min(struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")
    )


def top_collocations(
    docs: DataFrame,
    top: int = 2000,
    least_count: int = LEAST_COUNT,
    max_words: int = MOST_WORDS,
    suffixes_per_bucket: int = 1_000_000,
) -> DataFrame:
    """Return the highest-scoring collocations for each language.

    The columns are ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``, where ``n`` is the
    language's total word count. Ties are broken by descending count, then by byte order of the phrase.
    See ``find_frequent_phrases`` for how nulls, duplicates, long texts and empty input are handled.
    """
    counts = find_frequent_phrases(
        docs, least_count, max_words, suffixes_per_bucket
    ).checkpoint()
    word_totals = counts.filter(col("phrase") == "").select(
        "lang", col("count").alias("n")
    )
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    # Rank within salted partitions first, so that the per-language window only sees the top rows of each.
    ranked = score_collocations(counts, max_words).withColumn(
        "heat", pmod(xxhash64("phrase"), lit(n_partitions))
    )
    for partition_cols in (["lang", "heat"], ["lang"]):
        window = Window.partitionBy(*partition_cols).orderBy(
            desc("score"), desc("a"), "phrase"
        )
        ranked = ranked.withColumn("rank", row_number().over(window)).filter(
            col("rank") <= top
        )
    return ranked.join(word_totals.hint("merge"), "lang").select(
        "lang", col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score"
    )


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations of two to four words per language for the documents in a data directory."""
    set_default_arrow_batch_size(spark)
    return top_collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
