"""Test near duplicates, repeated spans and benchmark contamination against brute force. All inline texts are synthetic."""

import hashlib
import os
import random
from itertools import compress, pairwise

import numpy as np
import pytest

from tallyglass.llm import contamination, near_duplicates, repeated_spans
from tallyglass.llm.arrays import BATCH_SETTING
from tallyglass.plans.skew import HOT_KEY_SETTING
from tests.llm import brute_force
from tests.llm.conftest import make_documents_df, generate_text
from tests.support import (
    assert_rows_equal,
    write_data_dir,
    get_physical_plan,
    read_rows,
    settings,
    table,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def apply_random_edits(text, rng, max_edits):
    """Randomly replace, delete or insert a few words; different copies often get the same edit."""
    words = text.split()
    for _ in range(rng.randint(0, max_edits)):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = rng.choice(
            [[], ["x"], ["Y"], [generate_text(rng.random(), 1)]]
        )
    return " ".join(words)


def generate_near_duplicate_clusters(first_id, seed):
    """Generate large and small clusters of near duplicates, some of which share a passage."""
    rng = random.Random(seed)
    shared_passage = generate_text(seed, 25)
    bases = [
        (generate_text(seed + 1, 80), 150),
        (f"{shared_passage} {generate_text(seed + 2, 9)}", 40),
        (shared_passage, 30),
    ]
    bases += [
        (f"{generate_text(seed + i, rng.randint(6, 70))} {shared_passage * (i % 2)}", 3)
        for i in range(3, 30)
    ]
    texts = [
        apply_random_edits(base, rng, 4)
        for base, n_copies in bases
        for _ in range(n_copies)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, first_id))


def test_corpus_components_match_brute_force(spark, data_dir, corpus):
    expected = brute_force.connected_components(corpus)
    assert len({row[2] for row in expected}) < len({text for _, text in corpus})
    assert_rows_equal(near_duplicates.document_components(spark, data_dir), expected)


@pytest.mark.parametrize("width, percent, group_sets", [(5, 75, 32), (2, 60, 3)])
def test_components_handle_clusters_chains_thresholds_and_edge_cases(
    spark, odd_rows, width, percent, group_sets
):
    words = generate_text(50, 200).split()
    chain = [
        (5000 - 37 * start % 101, " ".join(words[start : start + 40]))
        for start in range(0, 160, 4)
    ]
    # Nested sets of 12, 9 and 6 shingles: Jaccard similarity is exactly 75% for the first pair and lower for the next.
    nested = [(6000 + size, generate_text(51, size + 4)) for size in (12, 9, 6)]
    rows = (
        odd_rows
        + generate_near_duplicate_clusters(100, 20)
        + chain
        + nested
        + [(7000, "a b c"), (7001, "a b b c")]
    )
    actual = near_duplicates.near_duplicate_components(
        make_documents_df(spark, rows), width, percent, group_sets
    )
    assert_rows_equal(actual, brute_force.connected_components(rows, width, percent))


def test_jaccard_join_finds_all_edges_between_distinct_texts(
    spark, odd_rows, either_plan
):
    rows = (
        odd_rows
        + generate_near_duplicate_clusters(100, 20)
        + [(6000 + size, generate_text(51, size + 4)) for size in (12, 9, 6)]
    )
    members, edges = near_duplicates.jaccard_join(
        make_documents_df(spark, rows), group_sets=8
    )
    expected_members, expected_edges = brute_force.jaccard_join(rows)
    assert len(expected_edges) > len(rows) and (6009, 6012, 0.75) in expected_edges
    assert_rows_equal(members, expected_members)
    assert_rows_equal(edges, expected_edges)


@pytest.mark.parametrize("depth", [1, 9, 40, 700])
@pytest.mark.parametrize("letters", [1, 2, 256])
def test_builds_suffix_and_lcp_arrays(depth, letters):
    chunk = np.random.default_rng(depth).integers(0, letters, 200).astype(np.uint8)
    text = np.concatenate([chunk, chunk[30:], chunk[:150]])
    suffixes = repeated_spans.build_suffix_array(text, depth)
    prefixes = [(text[start:].tobytes() + bytes(depth))[:depth] for start in suffixes]
    assert sorted(suffixes) == list(range(len(text))) and prefixes == sorted(prefixes)
    for mask in (suffixes >= 0, suffixes % 50 < 30):
        expected_lcp = [
            0,
            *(
                len(os.path.commonprefix(pair))
                for pair in pairwise(compress(prefixes, mask))
            ),
        ]
        assert (
            repeated_spans.build_lcp_array(text, suffixes[mask], depth).tolist()
            == expected_lcp
        )


def test_corpus_repeated_spans_match_brute_force(spark, small_data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_rows(small_data_dir, "documents")
    ]
    expected = []
    for (
        doc_id,
        n_bytes,
        removed,
        retained,
        _,
        max_shared_words,
    ) in brute_force.remove_repeated_ranges(rows):
        stats = (
            n_bytes,
            n_bytes - len(retained),
            len(removed),
            hashlib.sha256(retained).hexdigest(),
        )
        expected.append(
            (
                doc_id,
                *stats,
                bool(removed) or max_shared_words > 50,
                retained.decode(errors="replace"),
            )
        )
    assert_rows_equal(
        repeated_spans.deduplicated_documents(spark, small_data_dir), expected
    )


def test_flags_repeats_over_fifty_words_even_if_too_short_to_remove(spark, tmp_path):
    texts = [
        f"{generate_text(i, 40)} {i}{generate_text(size, size)}{i}"
        for i, size in enumerate([51, 51, 50, 50])
    ]
    input_dir = write_data_dir(
        tmp_path, documents=("doc_id bigint, text string", enumerate(texts))
    )
    actual = repeated_spans.deduplicated_documents(spark, input_dir).select(
        "doc_id", "has_repeat", "text"
    )
    assert_rows_equal(actual, [(i, i < 2, text) for i, text in enumerate(texts)])


@pytest.mark.parametrize(
    "length, head, shard_windows, hot_anchor",
    [(400, 200, 600_000, 500), (400, 200, 2_000, 4), (30, 12, 3_000, 20)],
)
def test_removes_repeats_within_and_across_shards_with_edge_cases(
    spark, odd_rows, length, head, shard_windows, hot_anchor
):
    passage = generate_text(60, 200)
    # One repeat is a byte below the threshold; the other reaches it via the shared second byte of a UTF-8 character.
    below_threshold = passage[:399]
    at_threshold = passage[500:899]
    boundary_rows = [
        (20, f"<{below_threshold}>"),
        (21, f"[{below_threshold}]"),
        (22, f"é{at_threshold}"),
        (23, f"ĩ{at_threshold}"),
    ]
    split_rows = [(24, passage[:450]), (25, passage[450:]), (26, passage[250:650])]
    rows = (
        odd_rows
        + boundary_rows
        + split_rows
        + generate_near_duplicate_clusters(100, 70)
    )
    with settings(spark, {BATCH_SETTING: 20_000, HOT_KEY_SETTING: hot_anchor}):
        actual = repeated_spans.remove_repeated_spans(
            make_documents_df(spark, rows), length, shard_windows, hot_anchor, head
        )
        assert_rows_equal(
            actual, brute_force.remove_repeated_ranges(rows, length, head)
        )


def test_corpus_contamination_matches_brute_force_without_python_udfs(
    spark, data_dir, corpus
):
    items = [(row["item_id"], row["text"]) for row in read_rows(data_dir, "benchmark")]
    actual = contamination.benchmark_contamination(spark, data_dir)
    expected = brute_force.detect_contamination(corpus, items)
    assert any(row[-1] for row in expected)
    assert not any(
        keyword in get_physical_plan(actual)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    assert_rows_equal(
        actual,
        [
            (
                doc_id,
                n_words,
                n_hit,
                len(item_ids),
                hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
                is_contaminated,
            )
            for doc_id, n_words, n_hit, item_ids, is_contaminated in expected
        ],
    )


def test_finds_shared_ngrams_at_any_length_and_position(spark, odd_rows, either_plan):
    long_item = generate_text(80, 40).split()
    items = [(10, " ".join(long_item)), (9, " ".join(long_item[5:25])), (9, "ab " * 20)]
    items += [(None, "One!"), (1, None), (2, "?")]
    items += [(100 + size, generate_text(81 + size, size)) for size in (2, 3, 7, 12)]
    excerpts = [
        long_item[start : start + size] for start in range(20) for size in (12, 13, 15)
    ]
    texts = [
        f"{generate_text(i, i % 9)} {', '.join(excerpt).upper()} {generate_text(-i, i % 2)}"
        for i, excerpt in enumerate(excerpts, 1)
    ]
    texts += [
        f"{generate_text(90, 5)} {text[:end]}"
        for _, text in items[6:]
        for end in (None, -1)
    ]
    texts += [
        f"{generate_text(91, n_filler_words)} {' '.join(long_item[:13])}"
        for n_filler_words in (247, 248)
    ]
    rows = odd_rows + list(enumerate(texts, 100))
    actual = contamination.measure_contamination(
        make_documents_df(spark, rows), table(spark, ITEMS_SCHEMA, items)
    )
    assert_rows_equal(actual, brute_force.detect_contamination(rows, items))


def test_instruction_shared_by_many_items_causes_no_join_fanout(spark):
    instruction = generate_text(7, 20)
    items = [(i, f"{instruction} {generate_text(i, 15)}") for i in range(100, 300)]
    rows = [
        (i, f"{generate_text(i, 9)} {instruction} {generate_text(-i - 1000, 9)}")
        for i in range(400, 430)
    ]
    docs = make_documents_df(spark, rows)
    benchmark = table(spark, ITEMS_SCHEMA, items)
    passages, item_lookup = contamination.find_shared_passages(docs, benchmark)
    assert (
        passages.count() < 2 * 20 * len(rows) and item_lookup.count() <= len(items) + 10
    )
    assert_rows_equal(
        contamination.measure_contamination(docs, benchmark),
        brute_force.detect_contamination(rows, items),
    )


def test_empty_tables(spark):
    empty_docs = make_documents_df(spark, [])
    assert_rows_equal(near_duplicates.near_duplicate_components(empty_docs), [])
    for result in near_duplicates.jaccard_join(empty_docs):
        assert_rows_equal(result, [])
    assert_rows_equal(repeated_spans.remove_repeated_spans(empty_docs), [])
    assert_rows_equal(
        contamination.measure_contamination(
            empty_docs, table(spark, ITEMS_SCHEMA, [(1, "a")])
        ),
        [],
    )
    actual = contamination.measure_contamination(
        make_documents_df(spark, [(1, "a")]), table(spark, ITEMS_SCHEMA, [])
    )
    assert_rows_equal(actual, [(1, 1, 0, [], False)])
