"""Test that repeated, interrupted and out-of-order writes neither lose nor duplicate rows."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tallyglass.operators.reconcile import reconcile_tables, reconcile_to_csv
from tallyglass.sources.storage import (
    append_delta,
    get_latest_partition_paths,
    list_active_deltas,
    ensure_checkpoint_dir,
    deduplicate_across_loads,
    get_latest_version_path,
    new_scratch_path,
    get_next_version_path,
)
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    write_data_dir,
    table,
    write_rows,
)

COUNTS_SCHEMA = "key string, n bigint"


def write_version(spark, version_path, rows):
    table(spark, COUNTS_SCHEMA, rows).withColumn(
        "bucket", col("key")
    ).write.partitionBy("bucket").parquet(version_path)


def read_current_rows(spark, path, partitions=None):
    return spark.read.schema(COUNTS_SCHEMA).parquet(
        *get_latest_partition_paths(spark, str(path), partitions)
    )


def test_reads_latest_version_per_partition_and_loads_are_idempotent(spark, tmp_path):
    assert read_current_rows(spark, tmp_path).count() == 0
    for load_id, rows in (
        ("a/1", [("x", 1)]),
        ("b-2", [("x", 3), ("y", 5)]),
        ("2", [("y", 6)]),
        ("none", []),
    ):
        write_version(spark, get_next_version_path(spark, str(tmp_path), load_id), rows)
    assert get_next_version_path(spark, str(tmp_path), "a/1") is None
    assert_rows_equal(read_current_rows(spark, tmp_path), [("x", 3), ("y", 6)])
    assert_rows_equal(read_current_rows(spark, tmp_path, ["x", "z"]), [("x", 3)])


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    write_version(
        spark, get_next_version_path(spark, str(tmp_path), "first"), [("x", 1)]
    )
    # Simulate a write that fails before Spark creates the _SUCCESS marker.
    write_rows(
        tmp_path / "0000000002-second" / "bucket=x" / "part.parquet",
        COUNTS_SCHEMA,
        [("x", 99)],
    )
    assert_rows_equal(read_current_rows(spark, tmp_path), [("x", 1)])
    write_version(
        spark, get_next_version_path(spark, str(tmp_path), "second"), [("x", 3)]
    )
    assert_rows_equal(read_current_rows(spark, tmp_path), [("x", 3)])


def test_compacts_small_loads_without_reading_or_rewriting_bulk_load(spark, tmp_path):
    def get_max_per_key(df):
        return df.groupBy("key").agg(F.max("n").alias("n")).coalesce(1)

    path = str(tmp_path)
    append_delta(
        table(spark, COUNTS_SCHEMA, [(str(i), 0) for i in range(20_000)]),
        path,
        get_max_per_key,
        "bulk",
    )
    (bulk_file,) = tmp_path.glob("*-bulk/*.parquet")
    original_bytes = bulk_file.read_bytes()
    # Corrupt the bulk file during the small loads so that any attempt to read it fails.
    bulk_file.write_bytes(bytes(len(original_bytes)))
    for load_no in [*range(1, 10), 1]:
        append_delta(
            table(spark, COUNTS_SCHEMA, [(str(load_no % 2), load_no)]),
            path,
            get_max_per_key,
            f"load{load_no}",
        )
    bulk_file.write_bytes(original_bytes)

    assert len(list_active_deltas(spark, path)) < 4
    current_df = get_max_per_key(spark.read.parquet(*list_active_deltas(spark, path)))
    assert current_df.count() == 20_000
    assert_rows_equal(current_df.filter(col("n") > 0), [("0", 8), ("1", 9)])


def test_jvm_calls_stay_bounded_with_long_version_history(spark, tmp_path):
    versions = [
        *(f"{i:010d}-batch{i}" for i in range(1, 2000)),
        "0000002000-+0000000002",
        "0000002001-last",
    ]
    for version in versions:
        (tmp_path / version / "bucket=x").mkdir(parents=True)
        (tmp_path / version / "_SUCCESS").touch()
    (tmp_path / "0000002002-+0000000001" / "bucket=x").mkdir(parents=True)

    path = str(tmp_path)
    client = spark.sparkContext._gateway._gateway_client
    with patch.object(
        client, "send_command", wraps=client.send_command
    ) as send_command_spy:
        assert [
            delta_path.rsplit("/", 1)[1]
            for delta_path in list_active_deltas(spark, path)
        ] == [versions[0], *versions[-2:]]
        assert get_latest_version_path(spark, path) == f"file:{path}/{versions[-1]}"
        assert get_latest_partition_paths(spark, path, ["x"]) == [
            f"file:{path}/{versions[-1]}/bucket=x"
        ]
        assert get_next_version_path(spark, path, "new") == f"{path}/0000002003-new"
        assert get_next_version_path(spark, path, "batch7") is None
    assert (
        sum(call.args[0].startswith("c") for call in send_command_spy.call_args_list)
        < 200
    )


def test_deduplication_rerun_is_idempotent_and_skips_older_files(spark, tmp_path):
    def deduplicate_load(load_id, *ids):
        df = table(
            spark,
            "id bigint, ts timestamp_ntz",
            [(row_id, timestamp_at(days=20 * row_id)) for row_id in ids],
        )
        return deduplicate_across_loads(df, str(tmp_path), load_id, "id", "ts").select(
            "id"
        )

    assert_rows_equal(deduplicate_load("nothing"), [])
    assert_rows_equal(deduplicate_load("first", 0, 2, 2), [(0,), (2,)])
    assert_rows_equal(deduplicate_load("second", 0, 1, 2, 3), [(1,), (3,)])
    assert_rows_equal(deduplicate_load("third", 1, 2), [])
    older_files = list(tmp_path.glob("*/*.parquet"))
    rerun_df = deduplicate_load("second", 0, 1, 2, 3)
    # Corrupt the older files so that any attempt to read them fails.
    for file in older_files:
        file.write_bytes(bytes(file.stat().st_size))
    assert_rows_equal(rerun_df, [(1,), (3,)])


def test_checkpoints_and_scratch_paths_use_shared_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert (
        ensure_checkpoint_dir(spark) == shared_dir
        and shared_dir in spark.sparkContext.getCheckpointDir()
    )
    assert new_scratch_path(spark, "job").startswith(shared_dir) and new_scratch_path(
        spark, "job"
    ) != new_scratch_path(spark, "job")


def test_refuses_to_overwrite_path_with_unrelated_content(
    spark, tmp_path, tmp_path_factory
):
    source = write_data_dir(
        tmp_path_factory.mktemp("source"),
        part=("cust_xref_id int, cust_mkt_cd string", [(1, "US")]),
    )
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(ValueError, match="not replaced"):
            reconcile_tables(spark, source, source, str(path), f"{source}-report")
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_csv_report_round_trips(spark, tmp_path):
    schema = 'cust_xref_id int, cust_mkt_cd string, ` a,"b"\nü ` double, nan double, low double'
    source = write_data_dir(
        tmp_path / "source",
        part=(schema, [(1, "US", 0.1 + 0.2, float("nan"), float("-inf"))]),
    )
    assert_rows_equal(
        reconcile_to_csv(spark, source, source, str(tmp_path), "report").select(
            "variable", "src_mean"
        ),
        [
            ("cust_xref_id", 1.0),
            ("cust_mkt_cd", None),
            (' a,"b"\nü ', 0.1 + 0.2),
            ("nan", float("nan")),
            ("low", float("-inf")),
        ],
    )
