"""Detect benchmark contamination in training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Every word k-gram is hashed, and the minimum of each window of w consecutive hashes is kept as a fingerprint.
Two texts that share k + w - 1 consecutive words select the same fingerprint within them, so joining documents
and benchmark items on fingerprint finds every shared passage of that length. Each candidate match is then
expanded to the full windows around it, which are verified by exact match to eliminate hash collisions.

Fingerprints and windows are deduplicated before both joins, so an instruction shared by many items causes no
extra join fan-out. Only built-in functions are used. A small enough benchmark is broadcast, so no text is
shuffled. For a larger one, a fingerprint-only join first narrows the documents down to those with a match.
"""

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    log2,
    md5,
    octet_length,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tallyglass.plans.skew import BROADCAST_ROWS, BROADCAST_SETTING, hot_key_salts
from tallyglass.sources.storage import ensure_checkpoint_dir

WINDOW_WORDS = 13
# A document is contaminated when at least one in this many of its words matches the benchmark.
WORDS_PER_HIT = 20

# Words are delimited by any non-alphanumeric ASCII character.
_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Estimated row size of a narrow table, used to convert the broadcast row limit to bytes.
_ROW_BYTES = 500
_POSITION_BITS = 31


def _split_words(text: Column) -> Column:
    return array_remove(split(coalesce(text, lit("")), _SEPARATOR_PATTERN), "")


def _ascii_lower(text: str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _reduce_sliding_windows(
    rows: DataFrame,
    array_col: str,
    width: int,
    merge: Callable[[Column, Column], Column],
) -> DataFrame:
    """Reduce each sliding window of ``width`` elements in ``array_col`` to one value using ``merge``.

    Each step merges the array with a shifted copy of itself, doubling the covered width up to ``width``.
    """
    covered_width = 1
    while covered_width < width:
        shift = min(covered_width, width - covered_width)
        window_count = greatest(size(array_col) - shift, lit(0))
        rows = rows.withColumn(
            array_col,
            zip_with(
                F.slice(array_col, 1, window_count),
                F.slice(array_col, shift + 1, window_count),
                merge,
            ),
        )
        covered_width += shift
    return rows


def winnow(tokenised_df: DataFrame, spans: Sequence[int]) -> DataFrame:
    """For each span, select fingerprints of ``words`` guaranteed to detect every shared passage of that length.

    Each row has the columns of ``tokenised_df``, the ``span``, the ``fingerprint`` and the 1-based ``position`` of
    its first word. Ties go to the leftmost hash, so the selection depends on nothing outside the passage.
    """

    def to_fingerprint_struct(packed_hash: Column) -> Column:
        position = packed_hash.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        fingerprint = xxhash64(lit(span), element_at("grams", position))
        return struct(
            lit(span).alias("span"),
            fingerprint.alias("fingerprint"),
            position.alias("position"),
        )

    hashed_df = tokenised_df.withColumn(
        "hashes", transform("words", lambda word: xxhash64(word))
    )
    for span in spans:
        k = (span + 1) // 2
        hashed_df = _reduce_sliding_windows(
            hashed_df.withColumn("grams", col("hashes")),
            "grams",
            k,
            lambda a, b: xxhash64(a, b),
        )
        # Pack the position into the low bits so it can be recovered from the minimum hash.
        packed_hashes = transform(
            "grams",
            lambda gram, index: shiftleft(gram, _POSITION_BITS).bitwiseOR(index + 1),
        )
        hashed_df = _reduce_sliding_windows(
            hashed_df.withColumn("smallest", packed_hashes),
            "smallest",
            span - k + 1,
            lambda a, b: least(a, b),
        )
        selected_hashes = F.filter(
            "smallest",
            lambda min_hash, index: ~min_hash.eqNullSafe(get("smallest", index - 1)),
        )
        hashed_df = hashed_df.withColumn(
            f"chosen_{span}", transform(selected_hashes, to_fingerprint_struct)
        )
    # Use an outer explode so Catalyst does not duplicate these expressions in an inferred filter.
    return (
        hashed_df.select(
            *tokenised_df.columns,
            concat(*[f"chosen_{span}" for span in spans]).alias("chosen"),
        )
        .select(*tokenised_df.columns, inline_outer("chosen"))
        .filter(col("position").isNotNull())
    )


def _join_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: str, row_bytes: Column
) -> DataFrame:
    """Join to a materialised lookup table, broadcasting it if it is small and salting hot keys otherwise."""
    max_broadcast_bytes = _ROW_BYTES * int(
        rows.sparkSession.conf.get(BROADCAST_SETTING, BROADCAST_ROWS)
    )
    if lookup_df.agg(zeroifnull(F.sum(row_bytes))).first()[0] <= max_broadcast_bytes:
        return rows.join(broadcast(lookup_df), key)
    rows = rows.checkpoint()
    salt, all_salts = hot_key_salts(rows, [key])
    return (
        rows.withColumn("salt", salt)
        .join(lookup_df.withColumn("salt", all_salts), [key, "salt"])
        .drop("salt")
    )


def find_shared_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Find the passages that documents share with the benchmark, and the items they come from.

    The first DataFrame has ``doc_id`` and the 1-based ``first`` and ``last`` word positions of each match. A match
    is ``window`` consecutive words of an item, or all words of a shorter item, and may appear more than once.
    ``text_hash`` distinguishes rows with duplicate or null ids. ``owners`` is a hash of the set of items that
    contain the passage, and the second DataFrame maps each such hash to its ``item_ids``.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    # Short items need finer fingerprints. Round their spans down to powers of two to limit the number of spans.
    match_length = least(size("words"), lit(window))
    item_span = when(match_length == window, window).otherwise(
        F.pow(2, floor(log2(match_length + 0.5))).cast("int")
    )
    items_df = (
        benchmark.select(
            col("item_id").cast("string"),
            _split_words(_ascii_lower("text")).alias("words"),
        )
        .withColumns({"needed": match_length, "own_span": item_span})
        .filter(col("needed") > 0)
    )
    spans = sorted(
        row.own_span for row in items_df.select("own_span").distinct().collect()
    ) or [window]
    item_fingerprints_df = (
        winnow(items_df, spans)
        .filter(col("span") == col("own_span"))
        .select("fingerprint", "needed")
        .distinct()
    ).checkpoint()

    last_start = size("words") - col("needed") + 1
    passage = array_join(F.slice("words", col("first"), col("needed")), " ").alias(
        "passage"
    )
    passages_df = (
        items_df.withColumn("first", explode(sequence(lit(1), last_start)))
        .groupBy(passage)
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        .withColumn("owners", md5(to_json("item_ids")))
        .checkpoint()
    )

    def compute_fingerprints(df: DataFrame) -> DataFrame:
        return winnow(
            df.select(
                "doc_id", "text_hash", _split_words(_ascii_lower("text")).alias("words")
            ),
            spans,
        )

    texts_df = docs.select(
        "doc_id", "text", xxhash64("doc_id", "text").alias("text_hash")
    )
    fingerprint_bytes = 32
    if fingerprint_bytes * item_fingerprints_df.count() > _ROW_BYTES * int(
        spark.conf.get(BROADCAST_SETTING, BROADCAST_ROWS)
    ):
        fingerprint_keys_df = compute_fingerprints(texts_df).select(
            "text_hash", "fingerprint"
        )
        texts_df = texts_df.join(
            _join_lookup(
                fingerprint_keys_df,
                item_fingerprints_df,
                "fingerprint",
                lit(fingerprint_bytes),
            ),
            "text_hash",
            "left_semi",
        )

    # Keep only the words that can fall within a window around each fingerprint.
    context_offset = greatest(col("position") - window, lit(0))
    doc_fingerprints_df = compute_fingerprints(texts_df).withColumns(
        {
            "skipped": context_offset,
            "words": F.slice("words", context_offset + 1, 2 * window - 1),
        }
    )
    relative_position = col("position") - col("skipped")
    candidates_df = (
        _join_lookup(
            doc_fingerprints_df,
            item_fingerprints_df,
            "fingerprint",
            lit(fingerprint_bytes),
        )
        .withColumn(
            "first",
            explode(
                sequence(
                    relative_position + expr("(span + 1) div 2") - col("needed"),
                    relative_position,
                )
            ),
        )
        .filter(col("first").between(1, last_start))
        .select(
            "doc_id",
            "text_hash",
            "needed",
            passage,
            (col("skipped") + col("first")).alias("first"),
        )
    )
    matches_df = _join_lookup(
        candidates_df,
        passages_df.select("passage", "owners"),
        "passage",
        octet_length("passage") + 64,
    )
    return (
        matches_df.select(
            "doc_id",
            "text_hash",
            "owners",
            "first",
            (col("first") + col("needed") - 1).alias("last"),
        ),
        passages_df.select("owners", "item_ids").distinct(),
    )


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, the sorted matching ``item_ids`` and ``contaminated`` for each row.

    Matching ignores ASCII case. A null text has no words, long texts are not truncated, and an item without
    words matches nothing. Each row is scored on its own text, even if its id is null or duplicated. Duplicate
    item ids are listed once; an item with a null id counts towards ``n_hit`` but is not listed.
    Other columns are ignored. Empty input returns no rows, and an empty benchmark matches nothing.
    """
    matches_df, item_sets_df = find_shared_passages(docs, benchmark, window)
    # Track matched words in 64-bit masks, one per row, so a fully contaminated document builds no large array.
    word_position = explode(sequence("first", "last"))
    hit_counts_df = (
        matches_df.withColumn("word", word_position)
        .groupBy("doc_id", "text_hash", shiftright("word", 6))
        .agg(
            bit_or(expr("shiftleft(1L, int(word & 63))")).alias("bits"),
            collect_set("owners").alias("owners"),
        )
        .groupBy(col("doc_id").alias("found_id"), col("text_hash").alias("found_hash"))
        .agg(
            F.sum(bit_count("bits")).alias("n_hit"),
            sort_array(array_distinct(flatten(collect_set("owners")))).alias(
                "all_owners"
            ),
        )
        .checkpoint()
    )
    # Build the item id list only once for documents that match the same items.
    item_ids_df = (
        hit_counts_df.select("all_owners")
        .distinct()
        .withColumn("owners", explode("all_owners"))
        .join(item_sets_df, "owners")
        .groupBy("all_owners")
        .agg(
            sort_array(array_distinct(flatten(collect_list("item_ids")))).alias(
                "item_ids"
            )
        )
        .checkpoint()
    )
    matched_docs_df = _join_lookup(
        hit_counts_df,
        item_ids_df,
        "all_owners",
        64 * (size("all_owners") + size("item_ids")),
    )
    word_counts_df = docs.select(
        "doc_id",
        xxhash64("doc_id", "text").alias("text_hash"),
        size(_split_words(col("text"))).cast("bigint").alias("n_words"),
    )
    join_condition = [
        col("doc_id").eqNullSafe(col("found_id")),
        col("text_hash") == col("found_hash"),
    ]
    return (
        word_counts_df.join(matched_docs_df, join_condition, "left")
        .select(
            "doc_id",
            "n_words",
            zeroifnull("n_hit").cast("bigint").alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
        )
        .withColumn(
            "contaminated",
            (col("n_hit") > 0) & (WORDS_PER_HIT * col("n_hit") >= col("n_words")),
        )
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure benchmark contamination for each document in ``data_dir``, with a digest of the matching item ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return measure_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
