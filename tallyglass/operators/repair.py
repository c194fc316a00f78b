"""Find exactly which keys differ between a table and its copy, and repair the copy.

Persisted hash trees prune the buckets that match, and only the rest are compared row by row. The tree of
an unchanged table is reused, so verifying a repair hashes only the repaired copy.

A job writes ``trees`` and new versions of the tables ``differences``, ``effort`` and ``repaired`` to its output path.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    count_if,
    get,
    least,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyglass.functions.text import to_lossless_string, quoted
from tallyglass.operators.reconcile import get_comparable_columns
from tallyglass.plans.hash_tree import (
    find_differing_nodes,
    compute_leaf_bits,
    filter_rows_by_nodes,
    load_or_build_tree,
)
from tallyglass.plans.skew import (
    broadcast_if_small,
    hot_key_salts,
    estimate_partition_count,
)
from tallyglass.sources.storage import (
    validate_no_path_overlap,
    ensure_checkpoint_dir,
    get_latest_version_path,
    new_scratch_path,
    write_version,
)


def _get_shared_columns(source: DataFrame, copy: DataFrame, key: str) -> list[str]:
    columns = list(get_comparable_columns(source, copy))
    if key not in columns:
        raise ValueError(f"both tables need the key {key!r}, with one type")
    return columns


def find_differences(
    spark: SparkSession, source: str, copy: str, key: str, output: str
) -> DataFrame:
    """Write and return the keys whose rows, compared as multisets, differ between two Parquet tables.

    Columns with the same name and type are compared, and key matching is null-safe. ``differing_columns``
    lists the columns whose values differ for the key; it is null if the key is missing from one side.
    """
    ensure_checkpoint_dir(spark)
    validate_no_path_overlap(
        spark,
        [f"{output}/{name}" for name in ("trees", "differences", "effort")],
        [f"{source}/", f"{copy}/"],
    )
    tables = [spark.read.parquet(path) for path in (source, copy)]
    columns = _get_shared_columns(*tables, key)
    leaf_bits = compute_leaf_bits(tables[0].count())
    trees = [
        load_or_build_tree(spark, path, columns, key, leaf_bits, f"{output}/trees")
        for path in (source, copy)
    ]
    diff_nodes = find_differing_nodes(*trees)
    # Use the row counts of the differing leaves to bound the number of cells compared per partition.
    leaves = (
        trees[0][leaf_bits]
        .union(trees[1][leaf_bits])
        .join(broadcast_if_small(*diff_nodes[leaf_bits]), "node", "left_semi")
    )
    num_partitions = estimate_partition_count(
        spark, (leaves.agg(F.sum("rows")).first()[0] or 0) * len(columns)
    )

    aliases = [f"column_{i}" for i in range(len(columns))]
    src, trg = (
        filter_rows_by_nodes(df.select(*map(quoted, columns)), key, diff_nodes).toDF(
            *aliases
        )
        for df in tables
    )
    serialized_maps = {
        field.name: to_lossless_string(field)
        for field in src.schema
        if "map<" in field.dataType.simpleString()
    }
    combined = (
        src.withColumn("in_source", lit(True))
        .union(trg.withColumn("in_source", lit(False)))
        .withColumns(serialized_maps)
    )
    # Equal rows have equal hashes, even with NaN and -0.0. Hashing the full row spreads a hot key across partitions.
    combined = combined.withColumn("digest", xxhash64(*aliases))
    count_diff = col("src_rows") - col("trg_rows")
    row_counts = (
        combined.repartition(num_partitions, "digest")
        .groupBy("digest", *aliases)
        .agg(
            count_if("in_source").alias("src_rows"),
            count_if(~col("in_source")).alias("trg_rows"),
        )
        .select(
            col(aliases[columns.index(key)]).alias("key"),
            "src_rows",
            "trg_rows",
            when(
                count_diff != 0,
                array(
                    *[to_lossless_string(combined.schema[alias]) for alias in aliases]
                ),
            ).alias("values"),
        )
        .checkpoint()
    )
    run_stats = row_counts.agg(
        zeroifnull(F.sum(col("src_rows") + col("trg_rows"))).alias("rows_compared")
    )
    run_stats = run_stats.withColumns(
        {"copy": lit(copy), "leaves_differing": lit(diff_nodes[leaf_bits][1])}
    )
    write_version(run_stats, f"{output}/effort")

    # Rows with the same count on both sides cancel out, so they cannot cause a column difference.
    column_diffs = (
        row_counts.select(
            "key",
            count_diff.alias("surplus"),
            posexplode("values").alias("place", "value"),
        )
        .withColumn(
            "task",
            pmod(xxhash64("key", "place", "value"), lit(num_partitions)).cast("int"),
        )
        .repartitionById(num_partitions, "task")
        .groupBy("task", "key", "place", "value")
        .agg(F.sum("surplus").alias("surplus"))
        .filter(col("surplus") != 0)
        .select("key", get(lit(columns), "place").alias("column"))
    )
    differences = (
        row_counts.select(
            "key", "src_rows", "trg_rows", (count_diff != 0).alias("differs")
        )
        .unionByName(column_diffs, allowMissingColumns=True)
        .groupBy("key")
        .agg(
            *[F.sum(name).alias(name) for name in ("src_rows", "trg_rows")],
            sort_array(collect_set("column")).alias("columns"),
            bool_or("differs").alias("differs"),
        )
        .filter("differs")
        .select(
            "key",
            "src_rows",
            "trg_rows",
            when(least("src_rows", "trg_rows") > 0, col("columns")),
        )
    )
    return write_version(
        differences.toDF(key, "src_rows", "trg_rows", "differing_columns"),
        f"{output}/differences",
    )


def _filter_by_keys(
    rows: DataFrame, key: str, keys: DataFrame, count: int, how: str
) -> DataFrame:
    """Filter ``rows`` with a null-safe semi or anti join, salting hot keys. ``count`` is the row count of ``keys``."""
    packed = rows.select(col(quoted(key)).alias("key"), struct("*").alias("row"))
    salt, all_salts = hot_key_salts(packed, ["key"])
    salted_keys = broadcast_if_small(
        keys.toDF("key").select("key", all_salts).toDF("chosen_key", "chosen_salt"),
        count,
    )
    join_condition = [
        col("key").eqNullSafe(col("chosen_key")),
        col("salt") == col("chosen_salt"),
    ]
    return (
        packed.withColumn("salt", salt)
        .join(salted_keys, join_condition, how)
        .select("row.*")
    )


def repair_copy(
    spark: SparkSession,
    source: str,
    copy: str,
    key: str,
    cut_off: str,
    output: str,
    *,
    updated: str = "updated_ts",
) -> DataFrame:
    """Write a new copy that uses the source rows for every differing key, then verify the written data.

    Keys with a source row ``updated`` at or after ``cut_off`` are skipped, since those changes may still be in
    flight. The input tables are not modified. Returns the differences before (``run_no`` 1) and after (2) the repair.
    """
    diffs_before = find_differences(spark, source, copy, key, output)
    src = spark.read.parquet(source)
    trg = spark.read.parquet(copy)
    is_recent = col(quoted(updated)) >= lit(cut_off).cast(src.schema[updated].dataType)
    stale_keys = (
        diffs_before.select(quoted(key))
        .subtract(src.filter(is_recent).select(quoted(key)).distinct())
        .checkpoint()
    )

    columns = list(map(quoted, _get_shared_columns(src, trg, key)))
    key_count = stale_keys.count()
    unchanged = _filter_by_keys(
        trg.select(*columns), key, stale_keys, key_count, "left_anti"
    )
    write_version(
        unchanged.union(
            _filter_by_keys(
                src.select(*columns), key, stale_keys, key_count, "left_semi"
            )
        ),
        f"{output}/repaired",
    )

    diffs_after = find_differences(
        spark, source, get_latest_version_path(spark, f"{output}/repaired"), key, output
    )
    return diffs_before.select(lit(1).alias("run_no"), "*").union(
        diffs_after.select(lit(2), "*")
    )


def reconcile_repair(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    cut_off: str = "2025-06-29",
) -> DataFrame:
    """Find the customers that differ between the source and its migrated copy, repair the copy, and compare again."""
    source = f"{data_dir}/risk_customers.parquet"
    copy = f"{data_dir}/bureau_customers.parquet"
    return repair_copy(
        spark,
        source,
        copy,
        "cust_xref_id",
        cut_off,
        output or new_scratch_path(spark, "repair"),
    )
