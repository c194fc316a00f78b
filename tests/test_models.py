"""Tests that evaluate the models on held-out data."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tallyglass.operators import models
from tallyglass.operators.fraud_rules import match_rules
from tallyglass.sources.schemas import CARD_AUTHS_SCHEMA, MEASURES
from tallyglass.streaming.payments import mined_rule_rollout
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    write_data_dir,
    settings,
    table,
    collect_tuples,
)

JUNE = datetime(2025, 6, 1)


@pytest.fixture(scope="module")
def auths(large_data_dir):
    return pd.read_parquet(f"{large_data_dir}/card_auths.parquet").drop_duplicates(
        "auth_id"
    )


def compute_auc(labels, scores):
    labels = np.asarray(labels, bool)
    num_positives = labels.sum()
    rank_sum = pd.Series(np.asarray(scores)).rank()[labels].sum()
    return (
        (rank_sum - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (~labels).sum()
    )


def evaluate_conditions(pdf, conditions):
    mask = np.ones(len(pdf), bool)
    for condition in conditions:
        column, operator, operand = condition.replace(" not in ", " not_in ", 1).split(
            " ", 2
        )
        if column in MEASURES:
            left_branch_mask = pdf[column].astype(float).fillna(-1) <= float(operand)
        else:
            left_branch_mask = pdf[column].fillna("unknown").isin(operand.split("|"))
        mask &= left_branch_mask if operator in ("<=", "in") else ~left_branch_mask
    return mask


def test_auc_gives_half_credit_for_ties(spark):
    scores = [
        ("a", 1.0, 0.9),
        ("a", 1.0, 0.5),
        ("a", 0.0, 0.5),
        ("a", 0.0, 0.1),
        ("a", None, 0.7),
        ("b", 1.0, 0.3),
    ]
    assert_rows_equal(
        models.area_under_roc(
            table(spark, "key string, label double, probability double", scores),
            ["key"],
        ),
        [("a", 0.875), ("b", None)],
    )


def test_mined_rules_partition_training_rows_and_rank_holdout_fraud(
    spark, large_data_dir, auths
):
    rules = models.fraud_rule_mining(spark, large_data_dir).collect()
    labelled = auths[auths.is_fraud.notna()]
    rule_masks = np.array(
        [evaluate_conditions(labelled, rule.conditions) for rule in rules]
    )
    is_train = (labelled.auth_ts < JUNE).to_numpy()
    assert (rule_masks.sum(axis=0) == 1).all()
    for rule, mask in zip(rules, rule_masks):
        assert len(rule.conditions) <= 5 and rule.support == (mask & is_train).sum()
        assert rule.confidence == pytest.approx(
            labelled.is_fraud[mask & is_train].mean()
        )
    scores = np.array([rule.confidence for rule in rules]) @ rule_masks
    assert compute_auc(labelled.is_fraud[~is_train], scores[~is_train]) >= 0.7


def test_mined_rules_are_scored_on_matching_holdout_rows(spark, large_data_dir, auths):
    holdout = auths[auths.is_fraud.notna() & (auths.auth_ts >= JUNE)]
    rules = models.mined_rule_scores(spark, large_data_dir).collect()
    assert sum(rule.later_support for rule in rules) == len(holdout)
    for rule in rules:
        labels = holdout.is_fraud[evaluate_conditions(holdout, rule.conditions)]
        assert (rule.later_support, rule.later_frauds) == (len(labels), labels.sum())
        assert rule.lift == (
            pytest.approx(labels.mean() / holdout.is_fraud.mean())
            if len(labels)
            else None
        )


def test_rule_mining_learns_rare_categories_and_enforces_cardinality_limit(
    spark, tmp_path
):
    banks = [f"bank{i}" for i in range(298) for _ in range(30)] + ["", "a|b"] * 25
    rows = [
        {
            "auth_id": i,
            "auth_ts": timestamp_at(),
            "issuer_bank": bank,
            "is_fraud": not bank.startswith("bank"),
        }
        for i, bank in enumerate(banks)
    ]
    input_dir = write_data_dir(tmp_path, card_auths=(CARD_AUTHS_SCHEMA, rows))
    rules_df = models.fraud_rule_mining(spark, input_dir, max_depth=1)
    match_counts_df = (
        match_rules(table(spark, CARD_AUTHS_SCHEMA, rows), rules_df, mined=True)
        .groupBy("rule_id")
        .count()
    )
    result_df = rules_df.join(match_counts_df, "rule_id").select(
        "confidence", "support", "count"
    )
    assert_rows_equal(result_df, [(1.0, 50, 50), (0.0, 8940, 8940)])
    with settings(spark, {models.CATEGORIES_SETTING: 299}), pytest.raises(
        ValueError, match="issuer_bank"
    ):
        models.fraud_rule_mining(spark, input_dir)


def test_monthly_versions_flag_exactly_the_rows_matching_published_rules(
    spark, large_data_dir, auths, tmp_path
):
    flags_df = mined_rule_rollout(spark, large_data_dir, str(tmp_path))
    published_rules = spark.read.parquet(str(tmp_path / "published")).collect()
    versions = auths.auth_ts.dt.strftime("%Y.%m")
    expected = []
    for rule in published_rules:
        training = auths[auths.is_fraud.notna() & (versions < rule.model_version)]
        labels = training.is_fraud[evaluate_conditions(training, rule.conditions)]
        assert rule.support == len(labels)
        assert (
            2 * training.is_fraud.mean()
            < rule.confidence
            == pytest.approx(labels.mean())
        )
        month_auths = auths[versions == rule.model_version]
        expected += [
            (auth_id, rule.rule_id)
            for auth_id in month_auths.auth_id[
                evaluate_conditions(month_auths, rule.conditions)
            ]
        ]
    assert_rows_equal(flags_df.select("auth_id", "rule_id"), expected)

    scored_auths = auths[versions > versions.min()]
    is_flagged = scored_auths.auth_id.isin(dict(expected))
    assert (
        is_flagged.mean() <= 0.2
        and is_flagged[scored_auths.is_fraud.eq(True)].mean() >= 0.4
    )
    backtest = spark.read.parquet(str(tmp_path / "backtest")).collect()
    active_month_rows = [
        row for row in backtest if f"{row.month:%Y.%m}" <= row.model_version
    ]
    assert (
        sum(row.caught for row in active_month_rows)
        == is_flagged[scored_auths.is_fraud.eq(True)].sum()
    )

    files = sorted(tmp_path.glob("published/*/*"))
    models.publish_monthly_rules(
        spark, spark.read.parquet(f"{large_data_dir}/card_auths.parquet"), str(tmp_path)
    )
    assert sorted(tmp_path.glob("published/*/*")) == files


def test_stored_rules_are_reused_until_version_changes(spark, tmp_path):
    def mine_rules(version, is_fraud):
        input_dir = write_data_dir(
            tmp_path,
            card_auths=(
                CARD_AUTHS_SCHEMA,
                [{"auth_id": 1, "auth_ts": timestamp_at(), "is_fraud": is_fraud}],
            ),
        )
        return models.fraud_rule_mining(
            spark, input_dir, input_dir, version=version
        ).drop("rule_id")

    assert_rows_equal(mine_rules("one", True), [("one", [], 1.0, 1)])
    assert_rows_equal(mine_rules("one", False), [("one", [], 1.0, 1)])
    assert_rows_equal(mine_rules("two", False), [("two", [], 0.0, 1)])


def test_fraud_model_meets_auc_threshold_and_is_calibrated(
    spark, large_data_dir, auths
):
    scores = models.fraud_model(spark, large_data_dir).toPandas()
    labelled = scores[scores.is_fraud.notna()]
    assert sorted(scores.auth_id) == sorted(auths.auth_id[auths.auth_ts >= JUNE])
    assert scores.probability.between(0, 1).all()
    assert list(scores.auc.unique()) == [
        pytest.approx(compute_auc(labelled.is_fraud, labelled.probability))
    ]
    assert scores.auc[0] >= 0.8
    assert 1 / 1.5 <= labelled.probability.mean() / labelled.is_fraud.mean() <= 1.5


def test_fraud_model_is_registered_and_returns_probabilities_without_labels(
    spark, tmp_path
):
    rows = [
        {
            "auth_id": 1,
            "auth_ts": JUNE,
            "channel": "unseen",
            "distance_km": float("nan"),
        }
    ]
    input_dir = write_data_dir(tmp_path, card_auths=(CARD_AUTHS_SCHEMA, rows))
    for _ in range(2):
        assert_rows_equal(
            models.fraud_model(spark, input_dir, input_dir), [(1, None, 0.5, None)]
        )
    assert len(list(tmp_path.glob("*/card/_SUCCESS"))) == 2


def test_all_model_types_handle_extreme_values_and_unusual_categories(spark, tmp_path):
    extreme_values = [float("nan"), float("inf"), float("-inf"), -1e15, 1e15, 0.0, None]
    rows = [
        {
            "auth_id": i,
            "auth_ts": timestamp_at(days=i / 2),
            "distance_km": extreme_values[i % 7],
            "channel": ["", "a|b", "__unknown", None][i % 4],
            "approval_status": ["approved", "declined"][i % 7 % 2],
        }
        for i in range(360)
    ]
    candidates = models.decline_model_selection(
        spark, write_data_dir(tmp_path, card_auths=(CARD_AUTHS_SCHEMA, rows))
    ).collect()
    assert len(candidates) == 3 and all(0.5 <= row.test_auc <= 1 for row in candidates)


def test_churn_model_meets_auc_threshold_on_holdout_customers(spark, large_data_dir):
    scores = (
        models.churn_model(spark, large_data_dir)
        .toPandas()
        .set_index("cust_xref_id")
        .sort_index()
    )
    customers = pd.read_parquet(f"{large_data_dir}/risk_customers.parquet")
    labels = customers.churned.astype(float).groupby(customers.cust_xref_id).max()
    np.testing.assert_array_equal(scores.churned.astype(float), labels)
    np.testing.assert_array_equal(
        scores.split,
        np.select(
            [labels.isna(), labels.index % 5 == 0], ["unlabelled", "test"], "train"
        ),
    )
    holdout = scores[scores.split == "test"]
    assert scores.probability.between(0, 1).all()
    assert (
        0.7
        <= scores.auc.iloc[0]
        == pytest.approx(compute_auc(holdout.churned, holdout.probability))
    )


def test_decline_model_with_best_validation_auc_is_registered(
    spark, large_data_dir, auths, tmp_path
):
    candidates = models.decline_model_selection(
        spark, large_data_dir, str(tmp_path)
    ).collect()
    months = auths.auth_ts[auths.approval_status.notna()].dt.month
    assert sorted(row.model for row in candidates) == [
        "decision_tree",
        "logistic_regression",
        "tree_ensemble",
    ]
    assert {row[1:4] for row in candidates} == {
        ((months < 5).sum(), (months == 5).sum(), (months > 5).sum())
    }
    (chosen,) = [row for row in candidates if row.chosen]
    assert (
        chosen.validation_auc == max(row.validation_auc for row in candidates)
        and chosen.test_auc >= 0.72
    )
    (model_card,) = [
        row
        for row in spark.read.json(f"{tmp_path}/*/card").collect()
        if row.chosen and row.settings
    ]
    assert (model_card["model"], model_card["test_auc"]) == (
        chosen.model,
        chosen.test_auc,
    )


def test_forecast_outperforms_mean_rate_baseline(spark, large_data_dir, auths):
    forecast = models.processor_failure_forecast(spark, large_data_dir).toPandas()
    labelled = auths.dropna(subset=["approval_status", "processor_type"])
    history = labelled[labelled.auth_ts < JUNE]
    assert len(forecast) == 30 * history.processor_type.nunique()
    assert forecast.auths.sum() == (labelled.auth_ts.dt.month == 6).sum()

    def weighted_squared_error(predicted):
        return (forecast.auths * (forecast.actual_rate - predicted) ** 2).sum()

    assert weighted_squared_error(
        forecast.predicted_rate
    ) <= 0.95 * weighted_squared_error((history.approval_status != "approved").mean())


def test_forecast_has_no_future_data_leakage(spark, tmp_path):
    schema = "auth_id bigint, processor_type string, auth_ts timestamp_ntz, approval_status string"
    history = [
        ("a", JUNE - timedelta(days), i < 30 - days)
        for days in range(1, 20)
        for i in range(100)
    ]

    def run_forecast(future_auths):
        rows = [
            (i, processor_type, ts, "declined" if is_declined else "approved")
            for i, (processor_type, ts, is_declined) in enumerate(
                history + future_auths
            )
        ]
        forecast_df = models.processor_failure_forecast(
            spark, write_data_dir(tmp_path, card_auths=(schema, rows)), days=3
        )
        return collect_tuples(
            forecast_df.select("processor_type", "day", "predicted_rate")
        )

    assert len(run_forecast([])) == 3
    assert_rows_equal(
        run_forecast([("a", JUNE, True)] * 500 + [("new", JUNE, False)] * 5),
        run_forecast([]),
    )
