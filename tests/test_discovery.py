"""Tests for type inference, and for key and functional dependency discovery against brute-force search."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal
from itertools import combinations

import pytest

from tallyglass.operators.discovery import (
    dependency_discovery,
    discover_dependencies,
    discover_keys,
    discover_schema,
    key_discovery,
    read_cleaned,
)
from tallyglass.plans.column_groups import CHUNK_SETTING
from tests.support import (
    assert_rows_equal,
    read_rows,
    settings,
    table,
    run_and_measure_shuffle,
    write_rows,
)

SCHEMA = "id bigint, half bigint, `odd.even` string, wide bigint, x bigint, y string, z bigint, xy bigint, none string"


def get_non_null_keys(rows, columns):
    return [
        key
        for key in zip(*([row[name] for row in rows] for name in columns))
        if None not in key
    ]


def expected_approximate_keys(rows, column_names, sizes=(1, 2, 3)):
    key_stats = {}
    for columns in (
        columns
        for size in sizes
        for columns in combinations(sorted(column_names), size)
    ):
        if not any(
            subset in key_stats
            for size in (1, 2)
            for subset in combinations(columns, size)
        ):
            keys = get_non_null_keys(rows, columns)
            if 10 * len(set(keys)) >= 9 * len(rows):
                distinct_count = len(set(keys))
                key_stats[columns] = (
                    ",".join(columns),
                    len(columns),
                    len(keys),
                    distinct_count,
                    distinct_count / len(rows),
                )
    return list(key_stats.values())


def expected_functional_dependencies(rows, column_names, sizes=(1, 2)):
    dependencies = {}
    for determinant in (
        columns
        for size in sizes
        for columns in combinations(sorted(column_names), size)
    ):
        for dependent in set(column_names) - set(determinant):
            groups = defaultdict(list)
            for key, count in Counter(
                get_non_null_keys(rows, (*determinant, dependent))
            ).items():
                groups[key[:-1]].append(count)
            row_count = sum(map(sum, groups.values()))
            violations = sum(sum(counts) - max(counts) for counts in groups.values())
            is_minimal = not any(
                (name, dependent) in dependencies for name in determinant
            )
            if (
                is_minimal
                and row_count > len(groups)
                and 100 * violations <= row_count - len(groups)
            ):
                dependencies[",".join(determinant), dependent] = (
                    row_count,
                    len(groups),
                    violations,
                )
    return [(*dependency, *stats) for dependency, stats in dependencies.items()]


@pytest.fixture(scope="module")
def rows():
    rng, records = random.Random(0), []
    for i in range(600):
        x, y = (0, "0") if i % 12 == 0 else (rng.randrange(9), str(rng.randrange(9)))
        values = (
            i if i % 8 else None,
            i // 2,
            " N/A"[i % 2 :],
            7 if i % 3 == 0 else rng.randrange(10**6),
            x,
            y,
            rng.randrange(150),
            None if i == 1 else (x + int(y)) % 5 + (i == 2),
            None,
        )
        records.append(
            dict(
                zip(
                    ("id", "half", "odd.even", "wide", "x", "y", "z", "xy", "none"),
                    values,
                )
            )
        )
    return records


@pytest.mark.parametrize("chunk_rows", [100_000, 40])
def test_keys_and_dependencies_match_brute_force(spark, rows, chunk_rows):
    keys = expected_approximate_keys(rows, rows[0])
    dependencies = expected_functional_dependencies(rows, rows[0])
    assert {row[1] for row in keys} == {2, 3} and (
        "x,y",
        "xy",
        599,
        81,
        1,
    ) in dependencies
    with settings(spark, {CHUNK_SETTING: chunk_rows}):
        assert_rows_equal(
            discover_keys(spark, table(spark, SCHEMA, rows + rows[:99])), keys
        )
        assert_rows_equal(
            discover_dependencies(spark, table(spark, SCHEMA, rows)), dependencies
        )


def test_violated_dependencies_are_pruned_before_full_aggregation(spark):
    row_count = 80_000
    noise_exprs = [
        f"sha2(string(pmod(hash(id, {i}), 200)), 256) AS noise_{i}" for i in range(6)
    ]
    input_df = spark.range(row_count).selectExpr(
        "id % 4000 AS customer", "string(id % 4) AS plan", *noise_exprs
    )
    with settings(spark, {CHUNK_SETTING: 2000}):
        actual, shuffle_size = run_and_measure_shuffle(
            spark, lambda: discover_dependencies(spark, input_df, most_columns=1)
        )
    assert_rows_equal(actual, [("customer", "plan", row_count, 4000, 0)])
    assert shuffle_size < 60 * row_count


def test_float_columns_distinguish_rows_but_are_not_key_candidates(spark):
    rows = [
        (1, 0.0),
        (1, -0.0),
        (2, float("nan")),
        (2, float("nan")),
        *[(i, 1.0) for i in range(3, 10)],
        (9, 2.0),
    ]
    assert_rows_equal(
        discover_keys(spark, table(spark, "id bigint, value double", rows)),
        [("id", 1, 10, 9, 0.9)],
    )
    assert_rows_equal(discover_keys(spark, table(spark, "id bigint", [])), [])


def test_discovers_keys_in_bureau_customers(spark, data_dir):
    rows = list(
        {repr(row): row for row in read_rows(data_dir, "bureau_customers")}.values()
    )
    non_null_values = {
        name: [row[name] for row in rows if row[name] is not None] for name in rows[0]
    }
    candidate_columns = [
        name
        for name, values in non_null_values.items()
        if 10 * len(values) >= 9 * len(rows) and not isinstance(values[0], float)
    ]
    expected = expected_approximate_keys(rows, candidate_columns)
    assert {"cust_xref_id", "bureau_ref"} < {row[0] for row in expected}
    assert_rows_equal(key_discovery(spark, data_dir), expected)


def test_discovers_dependencies_in_card_auths(spark, small_data_dir):
    rows = list(
        {
            row["auth_id"]: row for row in read_rows(small_data_dir, "card_auths")
        }.values()
    )
    string_columns = [
        name for name in rows[0] if any(isinstance(row[name], str) for row in rows)
    ]
    expected = expected_functional_dependencies(
        rows, ["merchant_id", "cust_xref_id", *string_columns]
    )
    assert_rows_equal(dependency_discovery(spark, small_data_dir), expected)


def test_infers_narrowest_type_matching_90_percent_of_values(spark, tmp_path):
    cases = {
        "flag": (["\xa0TRUE "] * 9 + ["yes"], "boolean", True, 1),
        "count": (["-007"] * 9 + [str(2**63)], "bigint", -7, 1),
        "a.b": (["1"] * 8 + [str(2**63), "0.5"], "decimal", Decimal(1), 0),
        "day": (["0001-01-01"] * 9 + ["2021-02-29"], "date", date(1, 1, 1), 1),
        "time": (
            ["2025-03-09T02:30:00.5"] * 5
            + ["2021-03-14"] * 4
            + ["2021-03-14 24:00:00"],
            "timestamp",
            datetime(2025, 3, 9, 2, 30, 0, 500_000),
            1,
        ),
        "mixed": ([" 1"] * 8 + ["1e3", "n/a"], "string", "1", 0),
    }
    schema = ", ".join(f"`{name}` string" for name in [*cases, "absent"])
    rows = [
        *zip(*(values for values, *_ in cases.values())),
        ("N/A ",) * 7,
        ("",) * 7,
        (),
    ]
    write_rows(tmp_path / "raw.parquet", schema, rows)
    write_rows(tmp_path / "other.parquet", "n bigint", [(1,)])

    for source, name in (("other", "first"), ("other", "second"), ("raw", "first")):
        result_df = discover_schema(
            spark, f"{tmp_path}/{source}.parquet", name, f"{tmp_path}/library"
        )
    expected = [
        ("first", name, data_type, 10, failed_casts)
        for name, (_, data_type, _, failed_casts) in cases.items()
    ]
    assert_rows_equal(result_df, [*expected, ("first", "absent", "string", 0, 0)])
    cleaned_rows = (
        read_cleaned(spark, f"{tmp_path}/library", "first").toArrow().to_pylist()
    )
    assert len(cleaned_rows) == 13 and list(cleaned_rows[0].values()) == [
        *(value for _, _, value, _ in cases.values()),
        None,
    ]
    assert_rows_equal(read_cleaned(spark, f"{tmp_path}/library", "second"), [(1,)])
