"""Tests for table reconciliation and cleanup using hand-written rows."""

import re
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tallyglass.operators import reconcile
from tallyglass.operators.reconcile import (
    reconcile_by_name,
    reconcile_tables,
    reconcile_to_csv,
)
from tests.support import assert_rows_equal, write_data_dir, get_physical_plan, table

NAN = float("nan")
CUSTOMERS_SCHEMA = "cust_xref_id bigint, cust_mkt_cd string, `net.val` double"
SOURCE_ROWS = [
    (1, "US", 0.0),
    (1, "us", -4.0),
    (2, "US", -2.0),
    (3, None, None),
    (None, "US", 9.0),
    (4, "US", 1.0),
]
TARGET_ROWS = [
    (1, "US", -0.0),
    (1, "US", None),
    (2, None, -6.0),
    (3, "DE", NAN),
    (None, "US", 9.0),
    (5, "US", 1.0),
]


@pytest.fixture
def folder(spark, tmp_path):
    return write_data_dir(
        tmp_path,
        risk_customers=(CUSTOMERS_SCHEMA, SOURCE_ROWS),
        bureau_customers=(CUSTOMERS_SCHEMA, TARGET_ROWS),
    )


@pytest.fixture
def tables(folder):
    return f"{folder}/risk_customers.parquet", f"{folder}/bureau_customers.parquet"


def test_duplicate_keys_fan_out_and_alerts_preserve_sign_of_sum(
    spark, tables, either_plan
):
    report_df = reconcile_tables(spark, *tables, "metrics", "report")
    assert_rows_equal(
        report_df.filter(col("variable") == "net.val"),
        [
            (
                "net.val",
                "double",
                "US",
                3,
                3,
                2,
                2,
                1,
                -2 / 3,
                -3.0,
                0.2,
                1 / 3,
                -7 / 11,
            ),
            ("net.val", "double", "INTL", 3, 2, 2, 0, 1, -4.0, NAN, 0.0, 1.0, NAN),
        ],
    )
    assert_rows_equal(
        spark.table("metrics").filter(
            (col("variable") == "cust_mkt_cd") & (col("segment") == "US")
        ),
        [
            ("cust_mkt_cd", "string", "US", 3, 3, 2, None, None, None, None),
        ],
    )


def test_many_to_many_key_is_counted_without_materializing_pairs(spark, tmp_path):
    table_spec = (
        "cust_xref_id bigint, cust_mkt_cd string, flag bigint",
        [(1, "US", i % 2) for i in range(200_000)],
    )
    input_dir = write_data_dir(
        tmp_path, risk_customers=table_spec, bureau_customers=table_spec
    )
    is_flag = col("variable") == "flag"
    assert (
        reconcile.reconcile_report(spark, input_dir)
        .filter(is_flag)
        .first()
        .src_zero_count
        == 20_000_000_000
    )
    mismatches_df = reconcile.reconcile_value_mismatches(spark, input_dir).filter(
        is_flag
    )
    assert_rows_equal(
        mismatches_df, [("flag", "US", 40_000_000_000, 0, 0, 20_000_000_000, 1)]
    )


def test_wide_rows_are_not_broadcast(spark, tables):
    source_df, target_df = map(spark.read.parquet, tables)
    plan = get_physical_plan(
        reconcile.compare_columns(source_df, target_df, "cust_xref_id", "cust_xref_id")
    )
    assert len(re.findall(r"ShuffledHashJoin \[key.*BuildRight", plan)) == 2


def test_csv_report_overwrites_single_file_and_reports_zero_for_empty_counts(
    spark, tables, tmp_path
):
    for _ in range(2):
        report_df = reconcile_to_csv(
            spark, *tables, str(tmp_path / "new" / "folder"), "customers"
        )
    (file,) = tmp_path.glob("new/folder/customers.csv/*.csv")
    assert file.read_text().splitlines()[0] == ",".join(report_df.columns)
    assert_rows_equal(
        report_df.filter(col("variable") == "cust_xref_id").select("zero_alert"),
        [(0.0,), (0.0,)],
    )


def test_reconcile_by_name_computes_numeric_metrics_only_for_numeric_side(
    spark, tmp_path
):
    source_rows = [("k", "US", Decimal("1.50"))]
    source_dir = write_data_dir(
        tmp_path / "src",
        part=("a string, cust_mkt_cd string, paid decimal(5,2)", source_rows),
    )
    target_dir = write_data_dir(
        tmp_path / "trg", part=("b string, paid string", [("k", "")])
    )
    metrics_df = reconcile_by_name(
        spark, source_dir, target_dir, "a", "b", str(tmp_path / "metrics")
    )
    assert_rows_equal(
        metrics_df, [("paid", "NUMERIC", "US", 1, 1, 1, 0, None, 1.5, None)]
    )
    columns_df = spark.read.parquet(str(tmp_path / "metrics_columns")).orderBy(
        "position"
    )
    assert [row.column_name for row in columns_df.collect()] == metrics_df.columns


@pytest.mark.parametrize("by_name, target", [(False, "a int"), (True, "b string")])
def test_rejects_tables_without_comparable_columns(spark, by_name, target):
    with pytest.raises(ValueError, match="nothing to compare"):
        reconcile.compare_columns(
            table(spark, "a string", []),
            table(spark, target, []),
            "a",
            "a",
            by_name=by_name,
        )


def test_null_keys_are_unmatched_on_both_sides(spark, folder):
    assert_rows_equal(
        reconcile.unmatched_keys(spark, folder),
        [
            ("src_only", None, 1),
            ("src_only", 4, 1),
            ("trg_only", None, 1),
            ("trg_only", 5, 1),
        ],
    )


def test_value_mismatches(spark, folder, either_plan):
    assert_rows_equal(
        reconcile.reconcile_value_mismatches(spark, folder),
        [
            ("cust_mkt_cd", "US", 3, 1, 0, 0, 2),
            ("cust_mkt_cd", "INTL", 3, 0, 1, 2, 1),
            ("net.val", "US", 3, 1, 0, 1, 1),
            ("net.val", "INTL", 3, 1, 1, 1, 1),
        ],
    )


def test_detects_distribution_drift_when_means_are_equal(spark, tmp_path, either_plan):
    schema = "x double, unused double"
    input_dir = write_data_dir(
        tmp_path,
        risk_customers=(schema, [(0.0,), (-0.0,), (10.0,), (10.0,), (NAN,)]),
        bureau_customers=(schema, [(5.0, 1.0), (5.0,), (float("inf"),)]),
    )
    assert_rows_equal(
        reconcile.reconcile_distribution_drift(spark, input_dir),
        [("x", 4, 2, 0.5), ("unused", 0, 1, None)],
    )


def test_cleanup_reports_every_failed_cast(spark, tmp_path):
    # The malformed strings are synthetic test data.
    raw_rows = [
        ("\xa0-1.005\t", "-7", "2024-02-29", "TRUE"),
        ("N/A", " ", None, ""),
        ("1e3", "2147483648", "2023-02-29", "yes"),
        ("999.995", "1.0", "2021-3-14", "true\nfalse"),
        ("n/a", "007", "2021-03-14", " False"),
    ]
    work_dir = write_data_dir(
        tmp_path, raw=("price string, n string, day string, flag string", raw_rows)
    )
    types = {"price": "decimal(5,2)", "n": "int", "day": "date", "flag": "boolean"}
    assert_rows_equal(
        reconcile.table_cleanup(
            spark, work_dir, work_dir, table="raw", types=types, keep=[]
        ),
        [
            (Decimal("-1.01"), -7, date(2024, 2, 29), True, []),
            (None, None, None, None, []),
            (None, None, None, None, ["day", "flag", "n", "price"]),
            (None, None, None, None, ["day", "flag", "n", "price"]),
            (None, 7, date(2021, 3, 14), False, ["price"]),
        ],
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "lost_values")),
        [("price", 3), ("n", 2), ("day", 2), ("flag", 2)],
    )


@pytest.mark.parametrize(
    "spelling",
    ["{}/a", "{}/a/", "file://{}/a", "{}/b/../a", "{}/link", "{}/a/in", "{}", "Named"],
)
def test_report_never_overwrites_an_input_table(spark, tmp_path, spelling):
    source_dir = write_data_dir(
        tmp_path / "a", **{"part-0": (CUSTOMERS_SCHEMA, SOURCE_ROWS)}
    )
    (tmp_path / "link").symlink_to(source_dir)
    if spelling == "Named":
        spark.catalog.createTable("named", source_dir)
    with pytest.raises(ValueError, match="of its own"):
        reconcile_tables(
            spark, source_dir, source_dir, spelling.format(tmp_path), "report"
        )
    with pytest.raises(ValueError, match="of its own"):
        reconcile_by_name(
            spark,
            source_dir,
            source_dir,
            "cust_xref_id",
            "cust_xref_id",
            spelling.format(tmp_path),
        )
    assert (tmp_path / "a" / "part-0.parquet").exists()
