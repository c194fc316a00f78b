"""Tests for column profiles, sketches, associations and dataset onboarding."""

import bisect
import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyglass.operators import profiles
from tallyglass.operators.insights import (
    dataset_hypotheses,
    dimension_associations,
    insight_narratives,
    onboard_with_hypotheses,
)
from tallyglass.sources.schemas import MEASURES
from tests.support import assert_rows_equal, timestamp_at, write_data_dir, read_rows

NAN = float("nan")


def test_column_profile_handles_edge_cases(spark, tmp_path):
    rows = [
        (0.0, "", timestamp_at(days=67, hours=2, minutes=30, milliseconds=999), 1),
        (-0.0, " ", None, 1),
        (NAN, None, None, 2),
    ]
    schema = "`a.b` double, value string, ts timestamp_ntz, auth_id int, unset boolean"
    dst_gap_ts = "2025-03-09 02:30:00"
    assert_rows_equal(
        profiles.column_profile(
            spark, write_data_dir(tmp_path, card_auths=(schema, rows))
        ),
        [
            ("a.b", "double", 3, 0, 2, 0.0, 0.0, 0.0, 0.0, None, None),
            ("value", "string", 3, 1, 2, None, None, None, None, "", " "),
            (
                "ts",
                "timestamp_ntz",
                3,
                2,
                1,
                None,
                None,
                None,
                None,
                dst_gap_ts,
                dst_gap_ts,
            ),
            ("auth_id", "int", 3, 0, 2, *[None] * 6),
            ("unset", "boolean", 3, 3, 0, *[None] * 6),
        ],
    )


def test_histograms_handle_constant_and_all_null_columns(spark, tmp_path):
    input_dir = write_data_dir(
        tmp_path,
        card_auths=("x double, same int, unset int", [(0.0, 7), (3.0, 7), (NAN, None)]),
    )
    assert_rows_equal(
        profiles.column_histograms(
            spark, input_dir, columns=["x", "same", "unset"], bins=3
        ),
        [
            ("x", 1, 0.0, 1.0, 1),
            ("x", 2, 1.0, 2.0, 0),
            ("x", 3, 2.0, 3.0, 1),
            ("same", 1, 7.0, 7.0, 2),
        ],
    )


def test_correlations_handle_large_offsets_and_zero_pairwise_variance(spark, tmp_path):
    x, y = np.random.default_rng(0).integers(0, 100, (2, 50)).astype(float)
    rows = [(a, b + 1e14, 0.1, 0.1, b) for a, b in zip(x.tolist(), y.tolist())] + [
        (NAN, None, 0.1, 5.0, 1e12)
    ]
    schema = "a double, far double, fixed double, locally_fixed double, outlier double, unset int"
    correlations_df = profiles.column_correlations(
        spark, write_data_dir(tmp_path, risk_customers=(schema, rows))
    )
    coefficient = float(np.corrcoef(x, y)[0, 1])
    assert_rows_equal(
        correlations_df.filter(col("column_a") == "a").drop("column_a"),
        [
            ("far", 50, coefficient),
            ("fixed", 50, None),
            ("locally_fixed", 50, None),
            ("outlier", 50, coefficient),
            ("unset", 0, None),
        ],
    )


def test_associations_for_dependent_independent_and_constant_columns(spark, tmp_path):
    rows = [
        ("x", "p", "1", "k"),
        ("x", "p", "2", "k"),
        (None, "q", "1", "k"),
        (None, "q", "2", "k"),
    ]
    schema = "auth_id int, a string, b string, c string, d string"
    auth_rows = [(auth_id, *row) for auth_id, row in enumerate(rows)]
    result_df = dimension_associations(
        spark,
        write_data_dir(tmp_path, card_auths=(schema, auth_rows)),
        columns=list("abcd"),
    )
    assert_rows_equal(
        result_df.filter(col("column_a") == "a"),
        [
            ("a", "b", 2, 2, 4.0, 1.0),
            ("a", "c", 2, 2, 0.0, 0.0),
            ("a", "d", 2, 1, 0.0, None),
        ],
    )


def test_approx_profile_is_within_error_bounds(spark, data_dir):
    values = defaultdict(list)
    for auth in read_rows(data_dir, "card_auths"):
        for period in ("all", f"{auth['auth_ts']:%Y-%m}"):
            for name, value in auth.items():
                values[name, period] += [] if value is None else [value]
    rows = profiles.approx_column_profile(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(values)
    for row in rows:
        non_null_values = values[row.column_name, row.period]
        assert row.non_null == len(non_null_values)
        assert abs(row.distinct_values - len(set(non_null_values))) <= max(
            2, 0.05 * len(set(non_null_values))
        )
        if row.column_name not in MEASURES:
            assert row.p50 is row.p99 is None
            continue
        sorted_values = sorted(filter(np.isfinite, map(float, non_null_values)))
        tolerance = 0.001 * len(sorted_values) + 1
        for quantile, estimate in ((0.5, row.p50), (0.99, row.p99)):
            min_rank = bisect.bisect_left(sorted_values, estimate) + 1
            max_rank = bisect.bisect_right(sorted_values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(sorted_values)
                <= max_rank + tolerance
            )


def test_approx_top_merchants_are_within_error_bounds(spark, data_dir):
    auths = read_rows(data_dir, "card_auths")
    auth_counts = Counter(auth["merchant_id"] for auth in auths)
    top_merchants = {
        row.merchant_id: row
        for row in profiles.approx_top_merchants(spark, data_dir).collect()
    }
    assert {
        merchant
        for merchant, count in auth_counts.items()
        if count >= 0.005 * len(auths)
    } <= top_merchants.keys()
    for merchant, row in top_merchants.items():
        customer_count = len(
            {auth["cust_xref_id"] for auth in auths if auth["merchant_id"] == merchant}
            - {None}
        )
        assert row.total_rows == len(auths) and row.row_estimate == auth_counts[
            merchant
        ] >= 0.004 * len(auths)
        assert abs(row.customer_estimate - customer_count) <= max(
            2, 0.05 * customer_count
        )


def test_reonboarding_overwrites_only_the_target_dataset(spark, tmp_path):
    library_dir = str(tmp_path)
    rows = [(1, ""), (1, ""), (None, None), (2, "N/A")]

    def onboard(schema, records, name, key):
        upload_dir = write_data_dir(tmp_path / "inbox", upload=(schema, records))
        profiles.onboard_dataset(spark, upload_dir, name, key, library_dir)

    onboard("id int, note string", rows, "kept a/ü", "id")
    onboard("id int, old string", rows, "replaced", "id")
    onboard("id int", [], "replaced", "id")

    assert_rows_equal(
        spark.read.parquet(f"{library_dir}/registry").drop("key_column", "location"),
        [
            (4, 2, 1, 2, 0.75, 0.5, 0.625, "kept a/ü"),
            (0, 1, 0, 0, None, None, None, "replaced"),
        ],
    )
    assert_rows_equal(spark.read.parquet(f"{library_dir}/data/kept*"), rows)
    for name in ("metrics", "documents"):
        columns_df = (
            spark.read.parquet(f"{library_dir}/{name}")
            .select("dataset", "column_name")
            .distinct()
        )
        assert_rows_equal(
            columns_df, [("kept a/ü", "id"), ("kept a/ü", "note"), ("replaced", "id")]
        )
    with pytest.raises(ValueError, match="no key column"):
        onboard("id int", [], "refused", "other")


def test_every_finding_and_file_gets_a_narrative(spark, data_dir):
    narratives = insight_narratives(spark, data_dir).collect()
    assert Counter(row.dataset for row in narratives) == {
        "card_auths": 10,
        "json_files": len(read_rows(data_dir, "json_files")),
    }
    assert all(row.explanation and row.recommendation for row in narratives)
    (failed_verification,) = [
        row for row in narratives if row.subject == "verification_status=failed"
    ]
    assert (
        "fewer" in failed_verification.explanation
        and "verification" in failed_verification.recommendation
    )


def test_dataset_with_map_column_can_be_reonboarded_from_stored_copy(spark, tmp_path):
    rows = [(1, [("a", 1), ("b", 2)]), (1, [("b", 2), ("a", 1)]), (2, None)]
    upload_dir = write_data_dir(
        tmp_path / "upload", part=("id int, tags map<string, int>", rows)
    )
    library_dir = str(tmp_path / "library")
    entry = profiles.onboard_dataset(
        spark, upload_dir, "tags", "id", library_dir
    ).first()
    assert (entry.row_count, entry.repeated_rows) == (3, 1)
    assert (
        profiles.onboard_dataset(
            spark, f"file://{entry.location}/", "tags", "id", library_dir
        ).first()
        == entry
    )


def test_hypotheses_match_reference_implementation(spark, small_data_dir):
    def bucketize(values):
        numbers = [
            value
            for value in values
            if not isinstance(value, (str, bool, date, type(None)))
        ]
        finite = sorted(filter(math.isfinite, numbers))
        quartiles = (
            [
                finite[math.ceil(quartile * len(finite) / 4) - 1]
                for quartile in (1, 2, 3)
            ]
            if finite
            else []
        )
        for value in values:
            if value is None or isinstance(value, str):
                yield value
            elif isinstance(value, (bool, date)):
                yield str(value).lower()[:7]
            else:
                yield (
                    f"Q{1 + bisect.bisect_left(quartiles, value)}"
                    if math.isfinite(value)
                    else None
                )

    expected = []
    for dataset, outcome in (("risk_customers", "churned"), ("card_auths", "is_fraud")):
        rows = [
            row
            for row in read_rows(small_data_dir, dataset)
            if row[outcome] is not None
        ]
        base_rate, labels_by_slice = sum(row[outcome] for row in rows) / len(
            rows
        ), defaultdict(list)
        for name in (
            name for name in rows[0] if name != outcome and not name.endswith("_id")
        ):
            for value, row in zip(bucketize([row[name] for row in rows]), rows):
                labels_by_slice[name, value].append(row[outcome])
        slice_stats = [
            (*key, len(labels), sum(labels) / len(labels), base_rate)
            for key, labels in labels_by_slice.items()
        ]
        scored_slices = [
            (*row, abs(row[3] - base_rate) * math.sqrt(row[2])) for row in slice_stats
        ]
        scored_slices.sort(
            key=lambda row: (-round(row[-1], 9), row[0], row[1] is None, row[1] or "")
        )
        expected += [
            (dataset, rank, *row) for rank, row in enumerate(scored_slices[:10], 1)
        ]
    assert_rows_equal(
        dataset_hypotheses(spark, small_data_dir).drop("hypothesis"), expected
    )


def test_onboarding_rejects_missing_outcome_column(spark, small_data_dir, tmp_path):
    with pytest.raises(ValueError, match="churned"):
        onboard_with_hypotheses(
            spark,
            f"{small_data_dir}/card_auths.parquet",
            "a",
            "auth_id",
            "churned",
            str(tmp_path),
        )
    assert not list(tmp_path.iterdir())
