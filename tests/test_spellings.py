"""Test the edit-distance join against a brute-force pairwise comparison. All names and shops are synthetic."""

import random
from itertools import combinations

import pytest

from tallyglass.operators.spellings import (
    generate_candidate_pairs,
    cluster_names,
    find_similar_texts,
)
from tallyglass.plans.components import find_component_roots
from tests.support import assert_rows_equal, table


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("pairs_per_text", [64, 1])
def test_edit_distance_join_matches_brute_force(spark, pairs_per_text):
    rng, texts = random.Random(0), set()
    for length in (3, 5, 6, 9, 10, 11, 14, 23):
        variants = ["".join(rng.choices("ab𝄞é ", k=length))]
        for _ in range(30):
            text = rng.choice(variants)
            position = rng.randint(0, len(text))
            variants.append(
                text[:position]
                + rng.choice(["", "a", "𝄞", "c"])
                + text[position + rng.randint(0, 1) :]
            )
        texts.update(variants)
    expected = [
        (left, right)
        for left, right in combinations(
            sorted(texts, key=lambda text: (len(text), text)), 2
        )
        if len(right) - len(left) <= 2
        and edit_distance(left, right) <= min(2, len(left) // 5)
    ]
    assert_rows_equal(
        find_similar_texts(table(spark, "text string", zip(texts)), pairs_per_text),
        expected,
    )


def test_candidate_pairs_are_pruned_despite_long_common_suffix(spark):
    rng = random.Random(1)
    names = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12)) + " running shoe black"
        for _ in range(3000)
    ]
    assert (
        generate_candidate_pairs(table(spark, "text string", zip(names))).count()
        < 0.02 * len(names) ** 2 / 2
    )


def test_connected_components_handle_chain_and_star_graphs(spark, tiny_tasks):
    chain = random.Random(2).sample(range(1, 41), 40)
    edges = [
        *zip(chain, chain[1:]),
        *[(199, node) for node in range(100, 199)],
        (7, 7),
        (300, 300),
    ]
    expected = [(node, 1) for node in range(2, 41)] + [
        (node, 100) for node in range(101, 200)
    ]
    assert_rows_equal(
        find_component_roots(table(spark, "a bigint, b bigint", edges)), expected
    )


def test_canonical_name_is_spelling_used_by_most_sites(spark):
    listings = [
        ("Wool  Hat\xa0", "a"),
        ("wool hat", "b"),
        ("wool hats", "a"),
        ("wool cats", "c"),
        ("wool cats", "c"),
    ]
    listings += [
        ("cap", "a"),
        ("cup", "a"),
        (" ", "a"),
        (None, "a"),
        ("boots", "a"),
        ("boats", "b"),
    ]
    assert_rows_equal(
        cluster_names(table(spark, "name string, site string", listings)),
        [
            *[
                (name, "wool hat", 3, 3)
                for name in ("Wool  Hat\xa0", "wool hat", "wool hats", "wool cats")
            ],
            ("cap", "cap", 1, 1),
            ("cup", "cup", 1, 1),
            ("boots", "boats", 2, 2),
            ("boats", "boats", 2, 2),
        ],
    )
