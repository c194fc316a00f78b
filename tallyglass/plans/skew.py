"""Detect hot keys and mitigate data skew in joins and window functions.

Sampling only affects how rows are partitioned: a misclassified key hurts performance but never
changes a result. Without hot keys, the salts and block numbers are constants that Catalyst folds
away, so an unskewed table gets a regular join or window.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    from_json,
    get,
    lit,
    pmod,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

# Config key and default for the row count below which a key is never split.
HOT_KEY_SETTING = "spark.tallyglass.hotKeyRows"
HOT_KEY_ROWS = "10000"
# Config key and default for the maximum row count at which a narrow table is broadcast.
BROADCAST_SETTING = "spark.tallyglass.broadcastRows"
BROADCAST_ROWS = "100000"
# Config key and default for the number of values one task holds in its sorts and aggregations.
VALUES_SETTING = "spark.tallyglass.taskValues"
TASK_VALUES = "2000000"

# Expected number of sampled rows for a key at the minimum hot key size.
_SAMPLES_PER_HOT_KEY = 100
_SAMPLES_PER_BLOCK = 40


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> tuple[Column, float]:
    """Return a predicate matching rows with hot keys, and the estimated number of such rows.

    A hot key holds more than one task's share of ``df``. There is at most one per shuffle partition,
    so the predicate's IN list is bounded.
    """
    spark = df.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_rows = int(spark.conf.get(HOT_KEY_SETTING, HOT_KEY_ROWS))
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    # Cast so the predicate also works on the other side of a join, whose key type may have a different width.
    key_hash = xxhash64(
        lit(0), *[col(key).try_cast(df.schema[key].dataType) for key in keys]
    )
    top_counts = (
        df.select(key_hash.alias("key"))
        .sample(fraction, seed=0)
        .rollup("key")
        .count()
        .orderBy(desc("count"))
        .take(num_partitions + 1)
    )
    counts = dict(top_counts)
    threshold = max(counts.pop(None, 0) / (num_partitions + 1), min_rows * fraction)
    hot_counts = {key: count for key, count in counts.items() if count > threshold}
    return key_hash.isin(list(hot_counts)), sum(hot_counts.values()) / fraction


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast join for a narrow table of at most ``row_count`` rows if it is small, else a sort-merge join."""
    is_small = row_count <= int(
        df.sparkSession.conf.get(BROADCAST_SETTING, BROADCAST_ROWS)
    )
    return df.hint("broadcast" if is_small else "merge")


def hot_key_salts(df: DataFrame, keys: Sequence[str]) -> tuple[Column, Column]:
    """Return two salt columns for a join on ``keys``: one for ``df``, and one for a side with few rows per key.

    The first distributes each hot key's rows across all tasks; the second replicates the matching rows
    for every salt value. Adaptive query execution (AQE) cannot split a skewed join whose other side
    comes directly from an aggregation on the join key.
    """
    is_hot, hot_row_count = find_hot_keys(df, keys)
    if not hot_row_count:
        return lit(0), lit(0)
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Unlike a random salt, this one is deterministic across task retries.
    salt = when(
        is_hot, pmod(F.hash(spark_partition_id(), "*"), lit(num_salts))
    ).otherwise(0)
    exploded_salt = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    return salt, exploded_salt


def salted_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a table with few rows per key, salting any hot keys. ``df`` should be materialized."""
    salt, exploded_salt = hot_key_salts(df, keys)
    return (
        df.withColumn("salt", salt)
        .join(other.withColumn("salt", exploded_salt), [*keys, "salt"], how)
        .drop("salt")
    )


def assign_block_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Return a column that splits each hot group of ``df`` into consecutive blocks of about one task's size.

    The block number is 0 in other groups. In a hot group it is positive and increases with ``order_by``,
    so a window partitioned by the keys and the block runs in parallel, and one summary row per positive
    block can carry values across block boundaries. In total there are at most a few such blocks per
    shuffle partition, so the summaries are safe to broadcast. Without keys the whole table is one group.
    """
    is_hot, hot_row_count = find_hot_keys(df, keys)
    if not hot_row_count:
        return lit(0)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, _SAMPLES_PER_BLOCK * num_partitions / hot_row_count)
    step = max(1, round(fraction * hot_row_count / num_partitions))

    sort_key = struct(xxhash64(lit(0), *keys).alias("key_hash"), *order_by)
    sample = (
        df.filter(is_hot).select(sort_key.alias("position")).sample(fraction, seed=0)
    )
    sampled_bounds = F.filter(
        sort_array(collect_set("position")), lambda _, index: (index + 1) % step == 0
    )
    # Embed the boundaries in the plan as a single JSON literal, regardless of their number and types.
    bounds_json = to_json(
        sampled_bounds, {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    )
    bounds = from_json(
        lit(sample.agg(bounds_json).first()[0]), ArrayType(sample.schema[0].dataType)
    )

    def advance(offset: Column, stride: Column) -> Column:
        return when(
            get(bounds, offset + stride - 1) < sort_key, offset + stride
        ).otherwise(offset)

    # Binary search for the number of boundaries that precede the row.
    strides = lit([1 << bit for bit in range(num_partitions.bit_length(), -1, -1)])
    return when(is_hot, aggregate(strides, lit(0), advance) + 1).otherwise(0)


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **values: Column
) -> DataFrame:
    """Add running totals within groups of any size.

    Each keyword adds two columns: ``<name>``, the sum of the non-null value up to and including
    the current row, and ``<name>_total``, its sum over the group. Pass ``F.lit(1)`` to number the rows.
    ``df`` is read more than once, so it should be a stored table or a checkpoint.
    """
    blocked_df = df.withColumn("block", assign_block_number(df, keys, order_by))
    block_keys = [*keys, "block"]
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)

    group_window = Window.partitionBy(*keys).orderBy("block")
    preceding_blocks = group_window.rowsBetween(Window.unboundedPreceding, -1)
    block_offsets = (
        blocked_df.filter(col("block") > 0)
        .groupBy(*block_keys)
        .agg(*[F.sum(value).alias(name) for name, value in values.items()])
        .select(
            *[col(key).alias(f"carried_{key}") for key in block_keys],
            *[
                F.sum(name).over(preceding_blocks).alias(f"{name}_before")
                for name in values
            ],
            *[
                F.sum(name)
                .over(group_window.rowsBetween(*full_frame))
                .alias(f"{name}_overall")
                for name in values
            ],
        )
    )

    block_window = Window.partitionBy(*block_keys).orderBy(*order_by)
    block_sums, group_sums = {}, {}
    for name, value in values.items():
        block_sums[name] = F.sum(value).over(
            block_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        block_sums[f"{name}_total"] = F.sum(value).over(
            block_window.rowsBetween(*full_frame)
        )
        group_sums[name] = col(name) + zeroifnull(f"{name}_before")
        group_sums[f"{name}_total"] = coalesce(f"{name}_overall", f"{name}_total")
    join_condition = [col(key).eqNullSafe(col(f"carried_{key}")) for key in block_keys]
    return (
        blocked_df.withColumns(block_sums)
        .join(broadcast(block_offsets), join_condition, "left")
        .withColumns(group_sums)
        .select(*df.columns, *group_sums)
    )


def estimate_partition_count(spark: SparkSession, num_values: int) -> int:
    """Estimate the partitions needed for a step that holds ``num_values`` values in memory, with at least one per core.

    AQE sizes tasks by their compressed input, which is a poor guide when rows are exploded or repeatedly sorted.
    """
    num_partitions = math.ceil(
        num_values / int(spark.conf.get(VALUES_SETTING, TASK_VALUES))
    )
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. A large scan is not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() <= num_cores else df
