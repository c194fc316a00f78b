"""Test sequence packing and token files against token IDs from the reference tokenizer."""

import itertools
import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyglass.llm import tokens
from tests.llm.conftest import make_documents_df
from tests.support import assert_rows_equal, read_rows, collect_tuples


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(rows, tokenizer_name, eos_id):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return [
        (doc_id, np.array([*encoding.ids, eos_id], "<u4"))
        for (doc_id, _), encoding in zip(rows, encodings)
    ]


def expected_token_chunks(rows, capacity):
    return [
        (doc_id, start // capacity, start, len(chunk), chunk.tobytes())
        for doc_id, ids in encode_documents(rows, "word_bpe_49k.json", 1)
        for start in range(0, len(ids), capacity)
        for chunk in [ids[start : start + capacity]]
    ]


def validate_and_get_sequence_lengths(packed_df, capacity):
    """Return the length of each sequence, asserting that its chunks are contiguous and fit within capacity."""
    lengths = Counter()
    for sequence_id, offset, length in sorted(
        collect_tuples(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == lengths[sequence_id] <= capacity - length
        lengths[sequence_id] += length
    return lengths


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_caching_tokenizer_matches_full_text_encoding(name):
    rng = random.Random(1)
    parts = [
        *"   \n\n\t\raéÉİßΣςǅª.,!'-1\xa0\x85\u2003\u0301漢𝄞\x00\x1cЖ_",
        "Bc",
        "'s",
        "'ll",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(4000)]
    texts += [
        "".join(chr(rng.randrange(32, 0x540)) for _ in range(4)) for _ in range(4000)
    ]
    tokenizer = tokens.WordCachingTokenizer(
        Path(get_tokenizer_path(name)).read_text("utf-8")
    )
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    expected = [
        ids.tolist() for _, ids in encode_documents(list(enumerate(texts)), name, 0)
    ]
    uncached, cached = tokenizer.encode_documents([batch, batch], 0)
    for _, ids, offsets in (uncached, cached):
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
        ] == expected


def test_bin_packing_minimises_sum_of_squares_for_each_item():
    lengths = np.random.default_rng(0).integers(1, 31, 400).tolist()
    gaps = []

    def score_placement(bin_index, length):
        gap_counts = Counter(
            gap - length * (i == bin_index) for i, gap in enumerate(gaps)
        )
        return sum(count**2 for gap, count in gap_counts.items() if gap)

    for length, bin_index, offset in zip(
        lengths, *tokens.pack_bins_sum_of_squares(lengths, 30)
    ):
        if candidate_bins := [i for i, gap in enumerate(gaps) if gap >= length]:
            assert bin_index in candidate_bins
            assert score_placement(bin_index, length) == min(
                score_placement(i, length) for i in candidate_bins
            )
        else:
            gaps.append(30)
        assert offset == 30 - gaps[bin_index]
        gaps[bin_index] -= length


def test_corpus_packing_is_near_optimal(spark, small_data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_rows(small_data_dir, "documents")
    ]
    packed_df = tokens.packed_documents(spark, small_data_dir)
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"),
        [(*row[:4], zlib.crc32(row[4])) for row in expected_token_chunks(rows, 4096)],
    )
    lengths = validate_and_get_sequence_lengths(packed_df, 4096)
    assert len(lengths) < lengths.total() / 4096 + 2


def test_packs_and_assembles_edge_case_rows_across_shards(spark, odd_rows):
    chunks_df = tokens.tokenize_and_chunk(
        make_documents_df(spark, odd_rows),
        get_tokenizer_path("word_bpe_49k.json"),
        1,
        capacity=100,
    )
    packed_df = tokens.pack_chunks(chunks_df, capacity=100, shard_pieces=200)
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"), expected_token_chunks(odd_rows, 100)
    )
    sequences = dict(
        collect_tuples(
            tokens.assemble_sequences(packed_df).select("sequence_id", "ids")
        )
    )
    assert {
        sequence_id: len(ids) // 4 for sequence_id, ids in sequences.items()
    } == validate_and_get_sequence_lengths(packed_df, 100)
    assert all(
        sequences[row.sequence_id].startswith(row.ids, 4 * row.offset)
        for row in packed_df.collect()
    )


@pytest.mark.parametrize(
    "counts", [[1, 1, 2, 3, 50, 800], [5, 0, 5, 5, 5, 5], [0, 9, 0, 1]]
)
@pytest.mark.parametrize("max_bits", [3, 5])
def test_length_limited_codes_are_optimal(counts, max_bits):
    nonzero_counts = [count for count in counts if count]
    candidates = itertools.product(range(1, max_bits + 1), repeat=len(nonzero_counts))
    min_cost = min(
        np.dot(nonzero_counts, lengths)
        for lengths in candidates
        if sum(2.0**-length for length in lengths) <= 1
    )
    lengths = tokens.limited_code_lengths(np.array(counts), max_bits)
    assert lengths.max() <= max_bits and np.dot(counts, lengths) == min_cost


def test_codes_are_canonical():
    codes, decode_table = tokens.build_canonical_code(
        np.array([3, 1, 0, 3, 2], np.uint8)
    )
    assert (codes >> np.uint64(61)).tolist() == [0b110, 0b000, 0, 0b111, 0b100]
    assert decode_table.tolist() == [1, 1, 1, 1, 4, 4, 0, 3]


def test_token_files_compress_corpus_and_round_trip_in_order(
    spark, small_data_dir, tmp_path
):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_rows(small_data_dir, "documents")
    )
    expected, token_offset = [], 0
    for doc_id, ids in encode_documents(rows, "byte_bpe_50k.json", 0):
        expected.append((doc_id, token_offset, len(ids), zlib.crc32(ids)))
        token_offset += len(ids)
    assert_rows_equal(
        tokens.token_file_round_trip(spark, small_data_dir, str(tmp_path)), expected
    )
    assert (
        sum(file.stat().st_size - 50_257 for file in tmp_path.glob("*.huff"))
        < 1.2 * token_offset
    )
    with pytest.raises(ValueError, match="not empty"):
        tokens.token_file_round_trip(spark, small_data_dir, str(tmp_path))


@pytest.mark.parametrize("count", [0, 1, None])
def test_round_trip_handles_empty_single_token_and_edge_case_inputs(
    spark, odd_rows, tmp_path, count
):
    rows = odd_rows[:count]
    docs_df = make_documents_df(spark, rows)
    tokens.write_token_files(
        docs_df, str(tmp_path), get_tokenizer_path("byte_bpe_50k.json"), 0, max_bits=13
    )
    actual = sorted(
        collect_tuples(tokens.read_token_files(spark, str(tmp_path))),
        key=lambda row: row[1],
    )
    expected = [
        (doc_id, len(ids), ids.tobytes())
        for doc_id, ids in encode_documents(rows, "byte_bpe_50k.json", 0)
    ]
    assert_rows_equal(
        [(doc_id, n_tokens, ids) for doc_id, _, n_tokens, ids in actual], expected
    )
    assert [row[0] for row in actual] == sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is not None, doc_id or 0)
    )
    assert [row[1] for row in actual] == [
        0,
        *itertools.accumulate(row[2] for row in actual),
    ][:-1]


def test_empty_input_produces_no_sequences(spark):
    assert tokens.sequence_layout(make_documents_df(spark, [])).count() == 0
