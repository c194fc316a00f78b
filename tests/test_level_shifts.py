"""Tests comparing pruned change point detection with brute-force and quadratic reference searches."""

import math
from itertools import combinations

import numpy as np

from tallyglass.operators.level_shifts import processor_level_shifts, find_change_points
from tallyglass.sources.schemas import CARD_AUTHS_SCHEMA
from tests.support import assert_rows_equal, timestamp_at, write_data_dir


def binomial_deviance(row_counts, failure_counts):
    total_rows = sum(row_counts)
    total_failures = sum(failure_counts)
    return -2 * sum(
        count * math.log(count / total_rows)
        for count in (total_failures, total_rows - total_failures)
        if count
    )


def test_short_series_match_brute_force_and_break_ties_by_earliest_last_segment():
    for seed in range(150):
        rng = np.random.default_rng(seed)
        num_days = int(rng.integers(1, 9))
        row_counts, failure_counts, penalty = (
            np.full(num_days, 4),
            rng.choice([0, 2, 4], num_days),
            2 * math.log(num_days),
        )
        segmentations = [
            [0, *change_points]
            for size in range(num_days)
            for change_points in combinations(range(1, num_days), size)
        ]
        costs = [
            sum(
                binomial_deviance(row_counts[start:end], failure_counts[start:end])
                + penalty
                for start, end in zip(starts, [*starts[1:], num_days])
            )
            for starts in segmentations
        ]
        optimal_segmentations = [
            starts
            for starts, cost in zip(segmentations, costs)
            if cost <= min(costs) + 1e-7
        ]
        assert find_change_points(row_counts, failure_counts, penalty) == min(
            optimal_segmentations, key=lambda starts: starts[::-1]
        )


def test_long_series_match_quadratic_search():
    for seed in range(5):
        rng = np.random.default_rng(seed)
        row_counts = rng.integers(1, 300, 150)
        failure_counts, penalty = rng.binomial(
            row_counts, np.repeat(rng.uniform(0, 0.5, 15), 10)
        ), 2 * math.log(150)
        best = [(0.0, [])]
        for end in range(1, 151):
            costs = [
                binomial_deviance(
                    row_counts[start:end].tolist(), failure_counts[start:end].tolist()
                )
                + penalty
                for start in range(end)
            ]
            best.append(
                min(
                    (best[start][0] + costs[start], [*best[start][1], start])
                    for start in range(end)
                )
            )
        assert find_change_points(row_counts, failure_counts, penalty) == best[-1][1]


def test_detects_dates_of_injected_outage_and_sustained_shift(spark, tmp_path):
    def get_failure_count(processor, day):
        return 2 if processor != "shaky" else 18 if day == 9 else 10 if day >= 20 else 2

    rows = [
        {
            "processor": processor,
            "auth_ts": timestamp_at(days=day),
            "approval_status": (
                "x" if i < get_failure_count(processor, day) else "approved"
            ),
        }
        for processor in ("shaky", "steady", None)
        for day in range(30)
        for i in range(20)
    ]
    rows = [
        row | {"auth_id": i}
        for i, row in enumerate(
            [*rows, {"processor": "steady", "auth_ts": timestamp_at(days=40)}]
        )
    ]
    result_df = processor_level_shifts(
        spark,
        write_data_dir(tmp_path, card_auths=(CARD_AUTHS_SCHEMA, rows + rows[:2] * 30)),
    )
    segments = [
        ("shaky", 0, 8, 0.1, None),
        ("shaky", 9, 9, 0.9, 0.8),
        ("shaky", 10, 19, 0.1, -0.8),
    ]
    segments += [("shaky", 20, 29, 0.5, 0.4), ("steady", 0, 29, 0.1, None)]
    assert_rows_equal(
        result_df,
        [
            (
                processor,
                timestamp_at(days=first_day).date(),
                timestamp_at(days=last_day).date(),
                20 * (last_day - first_day + 1),
                rate,
                shift,
            )
            for processor, first_day, last_day, rate, shift in segments
        ],
    )
