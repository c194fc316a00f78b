"""Tests comparing the pruned slice search with a full cube computation."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest

from tallyglass.operators import interactions
from tallyglass.operators.interactions import (
    interaction_findings,
    find_top_interactions,
)
from tallyglass.plans.skew import BROADCAST_SETTING
from tallyglass.sources.schemas import DIMENSIONS
from tests.support import assert_rows_equal, read_rows, settings, table


def expected_top_slices(rows, dimensions, least_rows=30, top=10):
    """Return the top slices of each size and the number of four-dimensional slices with at least `least_rows` rows."""
    outcomes = [row["approved"] for row in rows]
    overall_rate, cube = sum(outcomes) / len(rows), {}
    columns = {name: [(name, row[name]) for row in rows] for name in dimensions}
    for cuboid in (
        names
        for size in range(1, 5)
        for names in combinations(sorted(dimensions), size)
    ):
        keys = list(zip(*map(columns.get, cuboid)))
        approvals = Counter(key for key, approved in zip(keys, outcomes) if approved)
        for key, count in Counter(keys).items():
            if count >= least_rows:
                cube[key] = (
                    count,
                    approvals[key] / count,
                    overall_rate,
                    abs(approvals[key] / count - overall_rate) * math.sqrt(count),
                )

    def sort_key(key):
        return (
            -round(cube[key][3], 9),
            [name for name, _ in key],
            [(value is None, value) for _, value in key],
        )

    top_slices = []
    for size in (2, 3, 4):
        candidates = [key for key in cube if len(key) == size]
        candidates = [
            key
            for key in candidates
            if all(
                sort_key(key)[0] < sort_key(parent)[0]
                for parent in combinations(key, size - 1)
            )
        ]
        for rank, key in enumerate(sorted(candidates, key=sort_key)[:top], 1):
            top_slices.append((size, rank, *map(list, zip(*key)), *cube[key]))
    return top_slices, sum(len(key) == 4 for key in cube)


def test_payment_findings_match_full_cube(spark, data_dir):
    auths_by_id = {
        row["auth_id"]: row
        for row in read_rows(data_dir, "card_auths")
        if row["approval_status"] is not None
    }
    rows = [
        row | {"approved": row["approval_status"] == "approved"}
        for row in auths_by_id.values()
    ]
    expected, _ = expected_top_slices(rows, DIMENSIONS[9:])
    assert len(expected) == 30
    assert_rows_equal(
        interaction_findings(spark, data_dir, dimensions=DIMENSIONS[9:]), expected
    )


def test_finds_slice_with_low_scoring_parents_while_pruning_most_of_cube(spark):
    rows = []
    for i in range(3**6 * 2):
        a, b, c, d, e, f = values = [i // 3**position % 3 for position in range(6)]
        is_declined = (a, b, c, d) == (0, 0, 0, 0) or (c, d, e, f) == (1, 1, 2, 2)
        rows.append(
            {"approved": not is_declined}
            | {name: [None, "", "x"][value] for name, value in zip("abcdef", values)}
        )
    expected, cube_slice_count = expected_top_slices(
        rows, "abcdef", least_rows=5, top=2
    )
    input_df = table(
        spark,
        "approved boolean, " + ", ".join(f"{name} string" for name in "abcdef"),
        [*rows, {"a": "x"}],
    )
    with settings(spark, {BROADCAST_SETTING: 10}):
        actual = find_top_interactions(
            input_df, "fedcba", "approved", least_rows=5, top=2
        ).collect()
    assert_rows_equal([row[:-1] for row in actual], expected)
    assert all(row.counted < cube_slice_count / 10 for row in actual if row.size == 4)


@pytest.mark.parametrize("most_cells", [1 << 20, 1300])
def test_unprunable_slices_are_counted_in_bulk(spark, monkeypatch, most_cells):
    rng = random.Random(0)
    candidate_counts = []
    original_count_block = interactions._count_block
    rows = [
        {"approved": rng.random() < 0.5}
        | {name: rng.choice([None, *"vwxyz"]) for name in "abcdef"}
        for _ in range(8000)
    ]
    # Values below the minimum support still count towards parent slices, and push their cuboids over 1,300 cells.
    rows += [row | {"a": f"rare {i}"} for i, row in enumerate(rows[:300] * 5)]
    expected, cube_slice_count = expected_top_slices(rows, "abcdef", least_rows=5)
    monkeypatch.setattr(interactions, "MOST_CELLS", most_cells, raising=False)
    monkeypatch.setattr(
        interactions,
        "_count_block",
        lambda *args: candidate_counts.append(len(args[2]))
        or original_count_block(*args),
    )
    input_df = table(
        spark,
        "approved boolean, " + ", ".join(f"{name} string" for name in "abcdef"),
        rows,
    )
    actual = find_top_interactions(
        input_df, "abcdef", "approved", least_rows=5
    ).collect()
    assert_rows_equal([row[:-1] for row in actual], expected)
    assert {row.counted for row in actual if row.size == 4} == {cube_slice_count}
    assert max(candidate_counts) <= (10 if most_cells == 1300 else 4) * 6**4
