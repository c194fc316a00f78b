"""Tests for detecting and repairing differences between a source table and its replica."""

import os

import pytest

from tallyglass.operators.repair import find_differences, repair_copy
from tallyglass.plans.hash_tree import (
    find_differing_nodes,
    compute_leaf_bits,
    filter_rows_by_nodes,
    load_or_build_tree,
)
from tallyglass.plans.skew import VALUES_SETTING
from tallyglass.sources.storage import get_latest_version_path
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    get_physical_plan,
    settings,
    write_rows,
)

ROWS_SCHEMA = (
    "`the.key` bigint, a string, b string, value double, updated_ts timestamp_ntz"
)
NAN = float("nan")


def write_source_and_replica(base_dir, source_rows, replica_rows):
    write_rows(
        base_dir / "source.parquet", ROWS_SCHEMA + ", only_here int", source_rows
    )
    write_rows(base_dir / "copy.parquet", ROWS_SCHEMA, replica_rows)
    return f"{base_dir}/source.parquet", f"{base_dir}/copy.parquet"


def test_detects_and_repairs_all_difference_types(spark, tmp_path, either_plan):
    matching_rows = [
        (1, None, None, NAN),
        (1, "x"),
        *[(key, "x") for key in range(100, 400)],
        *[(99, "hot")] * 200,
    ]
    source = [
        (2, "", "", 0.0),
        (3, "x"),
        (4, "x"),
        (4, "x"),
        (5, "p", "q"),
        (5, "r", "s"),
        (None, "x"),
        (6,),
        (99,),
    ]
    replica = [
        (2, "", "", -0.0),
        (3, None, "x"),
        (4, "x"),
        (5, "p", "s"),
        (5, "r", "q"),
        (None, "X"),
        (7,),
        (8, "old"),
    ]
    source += [
        (8, "new", None, None, timestamp_at(days=5)),
        *[(key, "x ") for key in range(500, 530)],
    ]
    replica += [(key, "x") for key in range(500, 530)]
    paths = write_source_and_replica(
        tmp_path, source + matching_rows, matching_rows[::-1] + replica
    )

    all_columns = ["a", "b", "the.key", "updated_ts", "value"]
    in_flight_diff = (8, 1, 1, ["a", "updated_ts"])
    differences = [
        (3, 1, 1, ["a", "b"]),
        (4, 2, 1, all_columns),
        (5, 2, 2, []),
        (None, 1, 1, ["a"]),
        (6, 1, 0, None),
    ]
    differences += [(7, 0, 1, None), (99, 201, 200, all_columns), in_flight_diff]
    differences += [(key, 1, 1, ["a"]) for key in range(500, 530)]
    result_df = repair_copy(spark, *paths, "the.key", "2025-01-06", f"{tmp_path}/out")
    assert_rows_equal(
        result_df, [*[(1, *row) for row in differences], (2, *in_flight_diff)]
    )


def test_repair_is_idempotent(spark, tmp_path):
    source_path, replica_path = write_source_and_replica(
        tmp_path,
        [(1, "x"), (2, "new", None, None, timestamp_at())],
        [(1, "y"), (2, "old")],
    )
    for _ in range(2):
        repair_copy(
            spark, source_path, replica_path, "the.key", "2025-01-01", f"{tmp_path}/out"
        )
        replica_path = get_latest_version_path(spark, f"{tmp_path}/out/repaired")
        assert_rows_equal(
            spark.read.parquet(replica_path).select("`the.key`", "a"),
            [(1, "x"), (2, "old")],
        )
    assert len(list(tmp_path.glob("out/trees/*"))) == 4
    with pytest.raises(ValueError, match="key"):
        find_differences(
            spark, source_path, replica_path, "only_here", f"{tmp_path}/out"
        )


def test_many_differing_rows_are_compared_in_tasks_of_bounded_size(spark, tmp_path):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    num_tasks = sc.defaultParallelism + 13
    keys = range(10 * num_tasks)
    paths = write_source_and_replica(
        tmp_path,
        [(key, "x", "", 0.0) for key in keys],
        [(key, "y", "", -0.0) for key in keys],
    )
    sc.setLocalProperty("spark.jobGroup.id", tmp_path.name)
    try:
        # 100 values per task fits ten keys, each with two rows of five columns.
        with settings(spark, {VALUES_SETTING: 100}):
            result_df = find_differences(spark, *paths, "the.key", f"{tmp_path}/out")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert_rows_equal(result_df, [(key, 1, 1, ["a"]) for key in keys])
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(tmp_path.name)
        for stage in tracker.getJobInfo(job).stageIds
    }
    assert (
        sum(
            info.numCompletedTasks >= num_tasks
            for info in map(tracker.getStageInfo, stages)
            if info
        )
        >= 3
    )


def test_matching_ranges_are_not_shuffled_or_compared(spark, tmp_path):
    rows = [(key, str(key)) for key in range(20_000)]
    paths = write_source_and_replica(
        tmp_path, rows, [*rows[:77], (77, "changed"), *rows[78:]]
    )
    assert_rows_equal(
        find_differences(spark, *paths, "the.key", f"{tmp_path}/out"),
        [(77, 1, 1, ["a"])],
    )
    assert (
        spark.read.parquet(get_latest_version_path(spark, f"{tmp_path}/out/effort"))
        .first()
        .rows_compared
        < 40
    )

    replica_df = spark.read.parquet(paths[1])
    cache_dir = f"{tmp_path}/out/trees"
    trees = [
        load_or_build_tree(
            spark,
            path,
            replica_df.columns,
            "the.key",
            compute_leaf_bits(20_000),
            cache_dir,
        )
        for path in paths
    ]
    assert "Exchange hashpartitioning" not in get_physical_plan(
        filter_rows_by_nodes(replica_df, "the.key", find_differing_nodes(*trees))
    )


def test_incremental_tree_hashes_only_new_files_and_matches_full_rebuild(
    spark, tmp_path
):
    def get_tree(cache_name):
        columns = ["the.key", "a", "day"]
        return load_or_build_tree(
            spark,
            f"{tmp_path}/the table",
            columns,
            "the.key",
            10,
            f"{tmp_path}/{cache_name}",
        )

    def write_partition(day, first_key, value):
        file = tmp_path / "the table" / f"day={day}" / "[part].parquet"
        write_rows(
            file,
            ROWS_SCHEMA,
            [(key, value) for key in range(first_key, first_key + 300)]
            + [(None, None)],
        )
        return file

    def overwrite_preserving_mtime(file, content):
        mtime_ns = file.stat().st_mtime_ns
        file.write_bytes(content)
        os.utime(file, ns=(mtime_ns, mtime_ns))

    def trees_match(left, right):
        return [count for _, count in find_differing_nodes(left, right).values()] == [
            0,
            0,
        ]

    write_partition(1, 0, "x")
    second_file = write_partition(2, 200, "x")
    initial_tree = get_tree("kept")
    original_bytes = second_file.read_bytes()
    write_partition(3, 400, "y")
    # Corrupt this file during the incremental update so that rehashing it would fail.
    overwrite_preserving_mtime(second_file, bytes(len(original_bytes)))
    incremental_tree = get_tree("kept")
    overwrite_preserving_mtime(second_file, original_bytes)
    assert trees_match(incremental_tree, get_tree("fresh")) and not trees_match(
        incremental_tree, initial_tree
    )

    write_partition(2, 200, "changed")
    write_partition(4, 0, "z")
    assert trees_match(get_tree("kept"), get_tree("fresh again"))
