"""Find documents with identical text and select one to keep from each duplicate group.

Rows are grouped by a 128-bit content hash. When a hash occurs more than once, the bytes are compared
as well, so a hash collision never drops a document. Both steps use partial aggregation, so each task emits
one row per text however many duplicates it has. Only built-in functions are used.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    substring,
    translate,
    unhex,
    when,
)

from tallyglass.plans.skew import BROADCAST_ROWS, BROADCAST_SETTING, hot_key_salts
from tallyglass.sources.storage import ensure_checkpoint_dir

HASH_BYTES = 16
KEEP_STRATEGIES = {"smallest": F.min, "largest": F.max}


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def _join_group_stats(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Join each row to its group's statistics, salting hot keys to spread very large groups across all tasks."""
    salt, all_salts = hot_key_salts(rows, [key])
    return (
        rows.withColumn("salt", salt)
        .join(
            groups.select(key, "keep_id", "group_size")
            .withColumn("salt", all_salts)
            .hint("merge"),
            [key, "salt"],
        )
        .select("doc_id", "keep_id", "group_size", "sha256")
    )


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] | None = None,
    keep: str = "smallest",
    hash_bytes: int = HASH_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, its group's ``keep_id`` and ``group_size``, ``kept`` and ``text_sha256``.

    ``normalise`` is applied before texts are compared and hashed. Each duplicate group keeps the document with
    the ``"smallest"`` or ``"largest"`` id. ``hash_bytes`` affects performance but never the result.

    A null text is treated as empty, and long texts are not truncated. Duplicate rows are all counted; rows with
    the same id and text are indistinguishable and get the same result. A row with a null id is kept only if all
    ids in its group are null. Other columns are ignored, and empty input returns no rows.
    """
    if keep not in KEEP_STRATEGIES:
        raise ValueError(f"keep must be one of {sorted(KEEP_STRATEGIES)}")
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    text = coalesce("text", lit(""))
    content_df = (
        docs.select(
            "doc_id",
            (normalise(text) if normalise else text).cast("binary").alias("content"),
        )
        .withColumn("sha256", unhex(sha2("content", 256)))
        .withColumn("hash", substring("sha256", 1, hash_bytes))
    )
    agg_exprs = [
        KEEP_STRATEGIES[keep]("doc_id").alias("keep_id"),
        count("*").alias("group_size"),
    ]

    hashes_df = content_df.drop("content").checkpoint()
    group_stats_df = hashes_df.groupBy("hash").agg(*agg_exprs).checkpoint()
    duplicate_hashes_df = group_stats_df.filter(col("group_size") > 1).select("hash")
    # If the duplicate hashes are few enough to broadcast, only their texts are shuffled for the comparison.
    can_broadcast = duplicate_hashes_df.count() <= int(
        spark.conf.get(BROADCAST_SETTING, BROADCAST_ROWS)
    )
    candidates_df = (
        content_df.join(broadcast(duplicate_hashes_df), "hash", "left_semi")
        if can_broadcast
        else content_df
    )
    collisions_df = (
        candidates_df.select("hash", "content")
        .distinct()
        .groupBy("hash")
        .count()
        .filter(col("count") > 1)
        .checkpoint()
    )

    if collisions_df.isEmpty():
        result_df = _join_group_stats(hashes_df, group_stats_df, "hash")
    else:
        colliding_docs_df = content_df.join(
            collisions_df, "hash", "left_semi"
        ).checkpoint()
        result_df = _join_group_stats(
            hashes_df, group_stats_df.join(collisions_df, "hash", "left_anti"), "hash"
        ).unionByName(
            _join_group_stats(
                colliding_docs_df,
                colliding_docs_df.groupBy("content").agg(*agg_exprs),
                "content",
            )
        )
    return result_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        lower(F.hex("sha256")).alias("text_sha256"),
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate documents in ``data_dir``, ignoring ASCII case, and mark each group's largest id as kept."""
    return find_exact_duplicates(
        spark.read.parquet(f"{data_dir}/documents.parquet"), ascii_lower, keep="largest"
    )
