"""Tests for listing, matching and scoring stored fraud rules, using hand-written rows."""

import pytest

from tallyglass.operators.fraud_rules import (
    fraud_rule_listing,
    fraud_rule_scores,
    match_rules,
)
from tests.support import assert_rows_equal, write_data_dir, table

RULES_SCHEMA = (
    "rule_id string, conditions array<string>, confidence double, model_version string"
)
AUTHS_SCHEMA = "auth_id bigint, score double, note string, is_fraud boolean"
AUTH_ROWS = [
    (1, 5.0, "a b", True),
    (1, 5.0, "a b", True),
    (2, 1.0, "", None),
    (3, None, None, False),
    (4, float("nan"), "B", False),
]


def test_confidence_is_rounded_from_exact_binary_value(spark, tmp_path, either_plan):
    confidences = {
        "a": 0.125,
        "b": 0.615,
        "c": 1.0,
        "d": float("inf"),
        "e": None,
        "f": -0.375,
        "g": 0.125,
        "h": 1234.5,
    }
    rules = [
        (rule_id, ["x", None, "y"] if rule_id == "a" else None, confidence)
        for rule_id, confidence in confidences.items()
    ]
    assert_rows_equal(
        fraud_rule_listing(
            spark, write_data_dir(tmp_path, fraud_rules=(RULES_SCHEMA, rules))
        ).drop("model_version"),
        [
            ("h", 1, "", "1234.50"),
            ("c", 2, "", "1.00"),
            ("b", 3, "", "0.61"),
            ("a", 4, "- x\n- y", "0.13"),
            ("g", 5, "", "0.13"),
            ("f", 6, "", "-0.38"),
            ("d", 7, "", ""),
            ("e", 8, "", ""),
        ],
    )


@pytest.mark.parametrize("rules_per_scan", [3, 500])
def test_only_valid_conditions_match(spark, rules_per_scan):
    expected_matches = {
        "score > 1e0": [1, 1],
        "score != 5": [2, 4],
        "note == a b": [1, 1],
        "note = ": [2],
        "note < a": [2, 4],
    }
    invalid_conditions = [
        "score > high",
        "score  > 1",
        "score >",
        "Score > 0",
        "score <> 1",
        "is_fraud == true",
        "",
        None,
    ]
    rules = [
        (str(condition), [condition])
        for condition in [*expected_matches, *invalid_conditions]
    ] + [("none", None), ("empty", [])]
    rules.append(("both", ["score >= 1", "note != a b"]))
    result_df = match_rules(
        table(spark, AUTHS_SCHEMA, AUTH_ROWS),
        table(spark, RULES_SCHEMA, rules),
        rules_per_scan=rules_per_scan,
    )
    assert_rows_equal(
        result_df,
        [
            (auth_id, condition)
            for condition, auth_ids in expected_matches.items()
            for auth_id in auth_ids
        ]
        + [(2, "both")],
    )


def test_scores_deduplicate_authorizations_and_keep_unmatched_rules(spark, tmp_path):
    rules = [("busy", ["score > 0"], 0.5), ("idle", None, None)]
    assert_rows_equal(
        fraud_rule_scores(
            spark,
            write_data_dir(
                tmp_path,
                card_auths=(AUTHS_SCHEMA, AUTH_ROWS),
                fraud_rules=(RULES_SCHEMA, rules),
            ),
        ),
        [("busy", 2, 1, 1, 1.0, 1.0, 0.5), ("idle", 0, 0, 0, None, 0.0, None)],
    )


def test_mined_rules_impute_missing_values_as_in_training_and_reject_invalid_conditions(
    spark,
):
    expected_matches = {
        "score <= -1": [3, 4],
        "note in a b|": [1, 1, 2],
        "note not in unknown|B": [1, 1, 2],
    }
    auths_df = table(spark, AUTHS_SCHEMA, AUTH_ROWS)
    rules_df = table(
        spark,
        RULES_SCHEMA,
        [(condition, [condition]) for condition in expected_matches],
    )
    expected = [
        (auth_id, condition)
        for condition, auth_ids in expected_matches.items()
        for auth_id in auth_ids
    ]
    assert_rows_equal(match_rules(auths_df, rules_df, mined=True), expected)
    assert_rows_equal(match_rules(auths_df, rules_df), [])
    for conditions in (["score in 5"], ["other > 1"], ["score > high"], [None], []):
        with pytest.raises(ValueError, match="cannot be read"):
            match_rules(
                auths_df, table(spark, RULES_SCHEMA, [("bad", conditions)]), mined=True
            )
