"""Test phrase counts and collocations against brute-force n-gram counts. All inline texts are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest

from tallyglass.llm import collocations
from tests.llm import brute_force
from tests.llm.conftest import make_documents_df
from tests.support import assert_matches_sql, assert_rows_equal, load_job_sql, table


def generate_skewed_texts(seed, count):
    """Generate documents from a small vocabulary with one very frequent bigram and every separator type."""
    rng = random.Random(seed)
    words = ["of the"] * 8 + [
        "New York City",
        "a",
        "A",
        "b",
        "c",
        "É",
        "é",
        "漢",
        "x\xa0y",
    ]
    words += ["\x00", "𝄞", "\uffff", "z\x01"]
    separators = [" "] * 30 + list("\t.,;:!?\n\x0b\x0c\r") + ["  ", " . "]
    lengths = [rng.randrange(60) for _ in range(count)]
    texts = [
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(length))
        for length in lengths
    ]
    return [
        (doc_id, text[:-1], rng.choice(["en", "en", "und", None, "", "e n"]))
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize("least", [1, 7, 10_000])
def test_quicksort_counts_every_frequent_prefix(least):
    rng = np.random.default_rng(least)
    keys = rng.zipf(1.6, (900, 4)) % 50
    weights = rng.integers(1, 4, 900)
    expected = Counter()
    for row, weight in zip(keys.tolist(), weights.tolist()):
        expected.update({tuple(row[:size]): weight for size in range(1, 5)})
    actual = zip(*collocations.find_frequent_prefixes(keys, weights, least))
    assert sorted(
        (tuple(keys[row, :size]), total) for row, size, total in actual
    ) == sorted((prefix, total) for prefix, total in expected.items() if total >= least)


def test_corpus_collocations_match_sql(spark, data_dir):
    job = collocations.language_collocations
    assert assert_matches_sql(job(spark, data_dir), load_job_sql(job), data_dir) > 100


@pytest.mark.parametrize("bucket_suffixes", [1_000_000, 60])
def test_phrase_counts_are_independent_of_hot_keys(
    spark, odd_rows, bucket_suffixes, monkeypatch
):
    monkeypatch.setattr(collocations, "_SLICE_WORDS", 7_001)
    rows = generate_skewed_texts(1, 200) + [(*row, None) for row in odd_rows]
    actual = collocations.find_frequent_phrases(
        make_documents_df(spark, rows), 3, 4, bucket_suffixes
    )
    counts = brute_force.count_phrases(rows)
    assert_rows_equal(
        actual,
        [
            (lang, " ".join(words), count)
            for (lang, words), count in counts.items()
            if count >= 3
        ],
    )


@pytest.mark.parametrize("top, most_words", [(40, 4), (10_000, 2)])
def test_scores_ties_and_subsumed_phrases(spark, tiny_tasks, top, most_words):
    # Exactly 80% of "p q" occurrences are in "p q r"; just under 80% of "s t" occurrences are in "s t u".
    boundary_rows = [(0, "p q r." * 4 + "p q." + "s t u." * 7 + "s t." * 2, "xx")]
    rows = generate_skewed_texts(2, 150) + boundary_rows
    expected = brute_force.rank_collocations(rows, top, 2, most_words)
    assert most_words == 2 or {row[2] for row in expected if row[0] == "xx"} == {
        "p q r",
        "s t u",
        "s t",
    }
    assert_rows_equal(
        collocations.top_collocations(
            make_documents_df(spark, rows), top, 2, most_words
        ),
        expected,
    )


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 2**61 + 1
    left_count = 2**62 + 5
    right_count = 2**62 + 7
    rows = [
        ("en", "x y", phrase_count),
        ("en", "x", left_count),
        ("en", "y", right_count),
    ]
    counts = table(spark, "lang string, phrase string, count bigint", rows)
    assert_rows_equal(
        collocations.score_collocations(counts),
        [("en", "x y", phrase_count, left_count, right_count, 499_999)],
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " .", "en")]])
def test_input_without_words_has_no_collocations(spark, rows):
    assert_rows_equal(
        collocations.top_collocations(make_documents_df(spark, rows), least_count=1), []
    )
