"""Tests that skew-safe query plans split hot keys and return the same results as the standard plans."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number, spark_partition_id
from tallyglass.operators.insights import (
    amount_quantiles,
    count_value_pairs,
    without_copies,
)
from tallyglass.operators.memory import chat_context, memory_retrieve
from tallyglass.plans.skew import (
    assign_block_number,
    find_hot_keys,
    hot_key_salts,
    with_running_totals,
)
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    write_data_dir,
    settings,
    table,
)


@pytest.fixture(scope="module")
def rows():
    """Generate skewed rows with tied positions: about a third share one key and another third have a null key."""
    rng = random.Random(1)
    return [
        (
            rng.choice(["hot", None, f"key{rng.randrange(40)}"]),
            rng.randrange(-50, 50),
            i,
            rng.choice([None, i % 17]),
        )
        for i in range(900)
    ]


@pytest.fixture
def skewed(spark, rows):
    return table(spark, "key string, position int, id bigint, value bigint", rows)


def test_only_high_frequency_keys_are_hot(skewed, tiny_tasks):
    is_hot, _ = find_hot_keys(skewed, ["key"])
    assert {row.key for row in skewed.filter(is_hot).collect()} == {"hot", None}


def test_small_and_empty_tables_have_no_hot_keys(skewed):
    assert (
        find_hot_keys(skewed, ["key"])[1]
        == find_hot_keys(skewed.limit(0), ["key"])[1]
        == 0
    )


def test_hot_keys_are_split_into_few_balanced_ordered_blocks(skewed, tiny_tasks):
    block = assign_block_number(skewed, ["key"], ["position", "id"])
    sorted_rows = skewed.withColumn("block", block).orderBy("position", "id").collect()
    block_sizes = Counter((row.key, row.block) for row in sorted_rows if row.block)
    assert {key for key, _ in block_sizes} == {"hot", None}
    assert 6 <= len(block_sizes) <= 12 and max(block_sizes.values()) < 120
    for key in ("hot", None):
        blocks = [row.block for row in sorted_rows if row.key == key]
        assert blocks == sorted(blocks)


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_match_window_functions(skewed, either_plan, keys):
    totals_df = with_running_totals(
        skewed, keys, ["position", "id"], place=lit(1), so_far=col("id")
    )
    partition_window = Window.partitionBy(*keys)
    ordered_window = partition_window.orderBy("position", "id")
    assert_rows_equal(
        totals_df,
        skewed.select(
            "*",
            row_number().over(ordered_window),
            count("*").over(partition_window),
            F.sum("id").over(ordered_window),
            F.sum("id").over(partition_window),
        ),
    )


def test_group_with_identical_timestamps_is_split_across_partitions(spark, tiny_tasks):
    tied_df = table(
        spark,
        "ts timestamp_ntz, name string",
        [(timestamp_at(microseconds=1), f"{i:03}") for i in range(200)],
    )
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        numbered_df = with_running_totals(tied_df, [], ["ts", "name"], place=lit(1))
        results = numbered_df.withColumn("task", spark_partition_id()).collect()
    assert all(row.place == int(row.name) + 1 for row in results)
    assert len({row.task for row in results}) > 3


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_key(
    spark, skewed, tiny_tasks, how
):
    lookup_df = table(
        spark,
        "key string, name string",
        [("hot", "a"), ("hot", "b"), ("key3", "c"), (None, "d")],
    )
    salt, exploded_salt = hot_key_salts(skewed, ["key"])
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        },
    ):
        joined_df = skewed.withColumn("salt", salt).join(
            lookup_df.withColumn("salt", exploded_salt), ["key", "salt"], how
        )
        assert_rows_equal(joined_df.drop("salt"), skewed.join(lookup_df, "key", how))
        partition_ids = {
            row.task
            for row in joined_df.withColumn("task", spark_partition_id()).collect()
            if row.key == "hot"
        }
    assert len(partition_ids) > 3


def test_salted_join_matches_int_and_bigint_keys(spark, tiny_tasks):
    fact_df = table(spark, "key bigint, id int", [(7, i) for i in range(50)])
    lookup_df = table(spark, "key int", [(7,)])
    salt, exploded_salt = hot_key_salts(fact_df, ["key"])
    assert (
        fact_df.withColumn("salt", salt)
        .join(lookup_df.withColumn("salt", exploded_salt), ["key", "salt"])
        .count()
        == 50
    )


def test_exact_quantiles_match_numpy(spark, tmp_path, rows, either_plan):
    quantiles = {"least": 0.0, "third": 1 / 3, "median": 0.5, "greatest": 1.0}
    groups = {
        key: [row[3] for row in rows if row[0] == key and row[3] is not None]
        for key, *_ in rows
    }
    expected = [
        (key, len(values), *np.quantile(values, list(quantiles.values())).tolist())
        for key, values in groups.items()
        if values
    ]
    input_dir = write_data_dir(
        tmp_path,
        card_auths=("key string, position int, auth_id bigint, amount bigint", rows),
    )
    assert_rows_equal(
        amount_quantiles(spark, input_dir, by="key", quantiles=quantiles), expected
    )


def test_count_value_pairs_handles_low_and_high_cardinality(skewed, rows):
    expected = []
    for (name_a, index_a), (name_b, index_b) in (
        (("key", 0), ("value", 3)),
        (("position", 1), ("id", 2)),
    ):
        labelled_pairs = [
            (
                tuple(
                    None if row[i] is None else str(row[i]) for i in (index_a, index_b)
                ),
                row[3] == 1,
            )
            for row in rows
        ]
        approved_counts = Counter(
            pair for pair, is_approved in labelled_pairs if is_approved
        )
        expected += [
            (name_a, x, name_b, y, n, approved_counts[x, y])
            for (x, y), n in Counter(pair for pair, _ in labelled_pairs).items()
        ]
    string_df = skewed.select(
        *[col(name).cast("string") for name in skewed.columns],
        col("value").eqNullSafe(1).alias("approved"),
    )
    assert_rows_equal(
        count_value_pairs(
            string_df.coalesce(1), [("key", "value"), ("position", "id")]
        ),
        expected,
    )


def test_removes_duplicates_with_and_without_broadcast(skewed, rows, either_plan):
    auths_df = skewed.withColumnRenamed("id", "auth_id")
    duplicated_df = auths_df.union(auths_df.filter(col("auth_id") < 400)).union(
        auths_df.filter(col("auth_id") < 9)
    )
    assert_rows_equal(without_copies(duplicated_df).select(*auths_df.columns), rows)
