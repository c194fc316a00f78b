"""Persisted hash trees for locating differences between two tables without a row-by-row comparison.

Each row is assigned to a *leaf* by the leading bits of its key's hash, and each node covers a range of leaves.
A node's digest consists of its row count and the sums of two 64-bit row hashes. Sums are order-independent,
detect duplicate rows, and are partially aggregated before the shuffle even under heavy key skew.
They also allow incremental updates: if files have only been appended, only the new files need to be hashed.
"""

import hashlib
import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from tallyglass.functions.text import to_lossless_string, quoted
from tallyglass.plans.skew import (
    BROADCAST_ROWS,
    BROADCAST_SETTING,
    broadcast_if_small,
    hot_key_salts,
)
from tallyglass.sources.storage import (
    fingerprint_dataset,
    list_dataset_files,
    ensure_checkpoint_dir,
    glob_paths,
    get_latest_version_path,
    read_files,
    write_version,
)

ROWS_PER_LEAF = 8
# Each node has up to 2 ** BITS_PER_LEVEL children.
BITS_PER_LEVEL = 8
_DIGEST_COLUMNS = ("rows", "first_sum", "second_sum")

# Persisted levels in top-down order, keyed by the bit width of their node IDs.
HashTree = dict[int, DataFrame]


def compute_leaf_bits(row_count: int) -> int:
    return max(1, math.ceil(math.log2(max(row_count, 1) / ROWS_PER_LEAF)))


def hash_key_to_node(key: str, bits: int) -> Column:
    return shiftrightunsigned(xxhash64(quoted(key)), 64 - bits)


def _compute_row_digests(df: DataFrame, key: str, bits: int) -> DataFrame:
    """Return each row's leaf ID and its contribution to that leaf's digest."""
    # Spark's hash skips nulls at any nesting depth, so null positions must be encoded explicitly.
    values = [
        (
            col(quoted(field.name))
            if isinstance(field.dataType, AtomicType)
            else to_lossless_string(field)
        )
        for field in df.schema
    ]
    hash_inputs = [*values, array(*[value.isNull() for value in values])]
    hashes = [
        xxhash64(lit(seed), *hash_inputs).cast("decimal(20,0)") for seed in (1, 2)
    ]
    return df.select(hash_key_to_node(key, bits), lit(1), *hashes).toDF(
        "node", *_DIGEST_COLUMNS
    )


def _aggregate_digests(nodes: DataFrame) -> DataFrame:
    sums = [
        F.sum(name).cast("decimal(38,0)").alias(name) for name in _DIGEST_COLUMNS[1:]
    ]
    return nodes.groupBy("node").agg(F.sum("rows").alias("rows"), *sums)


def _find_reusable_tree(
    current_files: DataFrame, path_prefix: str
) -> tuple[str, DataFrame] | None:
    """Return the path and file manifest of the table's cached tree that covers the most files.

    Return None if there is no cached tree, or if any of its files is modified or missing in ``current_files``.
    """
    spark = current_files.sparkSession
    tree_paths = {
        marker.rsplit("/", 3)[0]
        for marker in glob_paths(spark, f"{path_prefix}-*/files/*/_SUCCESS")
    }
    if not tree_paths:
        return None
    tree_path = max(sorted(tree_paths), key=lambda path: int(path.rsplit("-", 2)[1]))
    manifest = spark.read.schema(current_files.schema).parquet(
        get_latest_version_path(spark, f"{tree_path}/files")
    )
    return (
        (tree_path, manifest)
        if manifest.join(current_files, ["path", "stamp"], "left_anti").isEmpty()
        else None
    )


def load_or_build_tree(
    spark: SparkSession,
    table_path: str,
    columns: list[str],
    key: str,
    bits: int,
    cache_dir: str,
) -> HashTree:
    """Load the hash tree for ``columns`` of a Parquet table from ``cache_dir``, building it if missing or stale.

    If files were only appended, only the new files are hashed. A modified or deleted file triggers a full rebuild.
    """
    fingerprint = fingerprint_dataset(spark, table_path)
    current_files = list_dataset_files(spark, table_path)
    table = spark.read.parquet(table_path)
    quoted_cols = list(map(quoted, columns))
    cache_key = json.dumps(
        [glob_paths(spark, table_path), table.select(*quoted_cols).dtypes, key, bits]
    )
    path_prefix = f"{cache_dir}/{hashlib.sha256(cache_key.encode()).hexdigest()}"
    tree_path = f"{path_prefix}-{fingerprint}"

    if not get_latest_version_path(spark, f"{tree_path}/{bits}"):
        if base_tree := _find_reusable_tree(current_files, path_prefix):
            base_path, hashed_files = base_tree
            new_files = (
                current_files.join(hashed_files, "path", "left_anti")
                .toArrow()["path"]
                .to_pylist()
            )
            new_digests = _compute_row_digests(
                read_files(spark, table_path, table.schema, new_files).select(
                    *quoted_cols
                ),
                key,
                bits,
            )
            digests = new_digests.union(
                spark.read.parquet(
                    get_latest_version_path(spark, f"{base_path}/{bits}")
                )
            )
        else:
            digests = _compute_row_digests(table.select(*quoted_cols), key, bits)
        write_version(_aggregate_digests(digests), f"{tree_path}/{bits}")
        # Incremental builds need an exact file manifest, so write it only if the table did not change during the build.
        if fingerprint_dataset(spark, table_path) == fingerprint:
            write_version(current_files, f"{tree_path}/files")

    levels = {
        bits: spark.read.parquet(get_latest_version_path(spark, f"{tree_path}/{bits}"))
    }
    for level in range(bits - BITS_PER_LEVEL, 0, -BITS_PER_LEVEL):
        children = levels[level + BITS_PER_LEVEL].withColumn(
            "node", shiftright("node", BITS_PER_LEVEL)
        )
        level_path = get_latest_version_path(spark, f"{tree_path}/{level}")
        levels[level] = (
            spark.read.parquet(level_path)
            if level_path
            else write_version(_aggregate_digests(children), f"{tree_path}/{level}")
        )
    return dict(reversed(levels.items()))


def find_differing_nodes(
    left: HashTree, right: HashTree
) -> dict[int, tuple[DataFrame, int]]:
    """Return the nodes whose digests differ, and their count, for each level.

    Below the top level, only children of differing nodes are compared.
    """
    diffs_by_level, parent_diff = {}, None
    for bits in left:
        ensure_checkpoint_dir(left[bits].sparkSession)
        nodes = (
            left[bits]
            .union(right[bits])
            .withColumn("parent", shiftright("node", BITS_PER_LEVEL))
        )
        if parent_diff is not None:
            nodes = nodes.join(
                broadcast_if_small(*parent_diff).toDF("parent"), "parent", "left_semi"
            )
        is_equal = least(
            F.count("*") == 2, *[F.min(name) == F.max(name) for name in _DIGEST_COLUMNS]
        )
        differing_nodes = (
            nodes.groupBy("node")
            .agg(is_equal.alias("equal"))
            .filter("NOT equal")
            .drop("equal")
            .checkpoint()
        )
        diffs_by_level[bits] = parent_diff = differing_nodes, differing_nodes.count()
    return diffs_by_level


def filter_rows_by_nodes(
    df: DataFrame, key: str, diffs_by_level: dict[int, tuple[DataFrame, int]]
) -> DataFrame:
    """Return the rows that belong to differing leaves.

    The scan is prefiltered on the deepest level with few enough differing nodes to broadcast, so rows in matching
    ranges are never shuffled. If that is not the leaf level, the remaining rows are semi-joined with the
    differing leaves.
    """
    broadcast_limit = int(df.sparkSession.conf.get(BROADCAST_SETTING, BROADCAST_ROWS))
    broadcast_level = max(
        (
            bits
            for bits, (_, count) in diffs_by_level.items()
            if count <= broadcast_limit
        ),
        default=0,
    )
    leaf_level = max(diffs_by_level)
    if broadcast_level:
        ranges = broadcast(diffs_by_level[broadcast_level][0].toDF("differing_range"))
        df = df.join(
            ranges,
            hash_key_to_node(key, broadcast_level) == col("differing_range"),
            "left_semi",
        )
    if broadcast_level == leaf_level:
        return df
    keyed_df = df.select(
        hash_key_to_node(key, leaf_level).alias("node"), struct("*").alias("row")
    )
    salt, all_salts = hot_key_salts(keyed_df, ["node"])
    return (
        keyed_df.withColumn("salt", salt)
        .join(
            diffs_by_level[leaf_level][0].withColumn("salt", all_salts).hint("merge"),
            ["node", "salt"],
            "left_semi",
        )
        .select("row.*")
    )
