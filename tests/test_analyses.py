"""Tests for analysis caching, cache invalidation and incremental refresh."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    current_date,
    lit,
    transform,
    udf,
)

from tallyglass.operators import analyses
from tallyglass.operators.analyses import (
    Analysis,
    run_cached_analysis,
    count_of,
    max_of,
    mean_of,
    min_of,
    plan_fingerprint,
    refresh_analysis,
    sum_of,
)
from tests.support import assert_rows_equal, table, write_rows

COUNTS_SCHEMA = "name string, n bigint"


def test_cache_hit_requires_complete_result_for_same_query_and_data(spark, tmp_path):
    dataset = tmp_path / "data"

    def run_query(factor, aggregate=F.sum):
        def compute_total(df, factor):
            return df.select((aggregate("n") * factor).alias("total"))

        result_df, from_cache = run_cached_analysis(
            spark,
            str(tmp_path / "cache"),
            str(dataset),
            "total",
            compute_total,
            factor=factor,
        )
        return result_df.first().total, from_cache

    write_rows(dataset / "1.parquet", COUNTS_SCHEMA, [("x", 2)])
    for _ in range(2):
        with pytest.raises(PySparkException, match="OVERFLOW"):
            run_query(2**62)
    assert [run_query(1), run_query(1), run_query(2)] == [
        (2, False),
        (2, True),
        (4, False),
    ]
    write_rows(dataset / "2.parquet", COUNTS_SCHEMA, [("x", 4)])
    assert [run_query(1), run_query(1), run_query(1, F.max), run_query(1)] == [
        (6, False),
        (6, True),
        (4, False),
        (6, True),
    ]
    assert len(list(tmp_path.glob("cache/total/*/*/result/_SUCCESS"))) == 4


def test_different_plans_have_different_fingerprints(spark):
    def iter_variants():
        for value in (1, 2):
            yield lambda df: df.filter(col("n").isin([*range(10, 90), value]))
            yield lambda df: df.select(
                *[lit(0).alias(f"c{i}") for i in range(40)], lit(value).alias("last")
            )
            yield lambda df: df.select(
                transform(array("n"), lambda n: n + value).alias("raised")
            )
            yield lambda df: df.select(
                udf(lambda n: n + value, "bigint")("n").alias("raised")
            )
            yield lambda df: df.join(
                table(spark, COUNTS_SCHEMA, [("x", value)]), "n", "left_semi"
            )
            yield lambda df: df.join(
                df.filter("n > 0"), "name", ["left_semi", "left_anti"][value - 1]
            )
            yield lambda df: df.select(col("n").alias(f"n{value}"))

    input_df = table(spark, COUNTS_SCHEMA, [])
    first_run, second_run = (
        [plan_fingerprint(input_df, analysis) for analysis in iter_variants()]
        for _ in range(2)
    )
    assert first_run == second_run and len(set(first_run)) == len(first_run)
    assert (
        len(
            {
                plan_fingerprint(input_df, lambda df: df.select(current_date()))
                for _ in range(2)
            }
        )
        == 2
    )


def test_refresh_reads_only_new_files_without_double_counting(spark, tmp_path):
    dataset = tmp_path / "the data"
    measures = {
        "rows": count_of(),
        "sum": sum_of("n"),
        "min": min_of("n"),
        "max": max_of("n"),
        "mean": mean_of("n"),
    }

    def refresh_and_count_rows(where=None):
        analysis = Analysis(["name"], measures, where)
        result_df, rows_read = refresh_analysis(
            spark, f"{tmp_path}/store", str(dataset), "all", analysis
        )
        source_df = spark.read.parquet(str(dataset)).filter(
            "true" if where is None else where
        )
        assert_rows_equal(
            result_df,
            source_df.groupBy("name").agg(
                count("*"), F.sum("n"), F.min("n"), F.max("n"), avg("n")
            ),
        )
        return rows_read

    write_rows(
        dataset / "day=1" / "1.parquet",
        COUNTS_SCHEMA,
        [("x", 1), (None, None), ("x", 1)],
    )
    write_rows(dataset / "day=1" / "2.parquet", COUNTS_SCHEMA, [("y", 9)])
    assert [refresh_and_count_rows(), refresh_and_count_rows()] == [4, 0]
    write_rows(
        dataset / "day=2" / "08%3A00 [3].parquet", COUNTS_SCHEMA, [("x", 5), ("z", 0)]
    )
    assert refresh_and_count_rows() == 2

    # Simulate the last refresh being interrupted before it committed its file manifest.
    max(tmp_path.glob("store/all/*/*/files/_SUCCESS")).unlink()
    assert refresh_and_count_rows() == 2
    write_rows(dataset / "day=1" / "2.parquet", COUNTS_SCHEMA, [("y", 7), ("y", 8)])
    assert refresh_and_count_rows() == 5
    assert [
        refresh_and_count_rows(col("day") == 2),
        refresh_and_count_rows(col("day") == 2),
        refresh_and_count_rows(),
    ] == [7, 0, 0]


def test_rollups_serve_older_loads_and_are_invalidated_by_file_changes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(analyses, "LOADS_PER_ROLLUP", 2)
    dataset = tmp_path / "data"
    analysis = Analysis(
        ["name"],
        {
            "rows": count_of(),
            "sum": sum_of("n"),
            "max": max_of("n"),
            "mean": mean_of("n"),
        },
    )

    def load_and_count_input_dirs(file_index, amount):
        rows = [("x", Decimal(amount) / 4), (str(file_index), None)]
        write_rows(
            dataset / f"{file_index}.parquet", "name string, n decimal(12,2)", rows
        )
        result_df, rows_read = refresh_analysis(
            spark, f"{tmp_path}/store", str(dataset), "all", analysis
        )
        expected_aggs = [
            count("*"),
            F.sum("n"),
            F.max("n"),
            avg(col("n").cast("double")),
        ]
        assert_rows_equal(
            result_df,
            spark.read.parquet(str(dataset)).groupBy("name").agg(*expected_aggs),
        )
        assert rows_read == 2
        return len({path.rsplit("/", 1)[0] for path in result_df.inputFiles()})

    assert [
        load_and_count_input_dirs(file_index, 100 - file_index)
        for file_index in range(4)
    ] == [1, 1, 2, 1]
    # Overwriting the maximum amount with a small one must invalidate every rollup that includes it.
    assert load_and_count_input_dirs(0, 1) == 2
    assert len(list(tmp_path.glob("store/all/*/rollups/*"))) == 4
