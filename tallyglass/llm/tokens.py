"""Convert text to training data: token ids packed into sequences, and Huffman-encoded token files.

Token ids are passed between steps as a binary column of little-endian unsigned integers.

A token file stores documents sorted by ascending ``doc_id``. All integers are little-endian::

    header   "TGHUFF01", the vocabulary size (u32), and the code length of every token id (u8; 0 if unused)
    block    the document count and checkpoint count (2 x u32)
             per document: its doc_id (i64), a non-null flag (u8), and its token count (u32)
             per checkpoint: the bit offset (u64) of a document's first token, and of every 128th after it
             the codes, most significant bit first, with every document byte-aligned
    block    ...

The ``blocks`` table next to the files indexes each block's location, so blocks can be decoded independently.
"""

import math
import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    percentile_approx,
    pmod,
    sort_array,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from tallyglass.llm.arrays import (
    build_binary_array,
    lengths_to_offsets,
    expand_ranges,
    to_bytes_and_offsets,
    set_default_arrow_batch_size,
    split_batches_by_bytes,
    rolling_hashes,
)
from tallyglass.plans.skew import repartition_if_small
from tallyglass.sources.storage import (
    to_arrow_uri,
    ensure_checkpoint_dir,
    glob_paths,
    new_scratch_path,
    whole_file,
)

SEQUENCE_TOKENS = 4096
IDS_PER_CHECKPOINT = 128
MAGIC = b"TGHUFF01"

_TEXT_SLICE_BYTES = 256 << 10
_WORDS_PER_LOOKUP = 20_000
_ID_SLICE_BYTES = 128 << 10
_BLOCK_BYTES = 512 << 10
# The word cache has 2^21 slots of 16 integers: four for the word's bytes and length, then its token count and ids.
_SLOT_BITS = 21
_SLOT_SIZE = 16
_COUNT_AT = 4
_IDS_AT = 5
_CACHED_WORD_BYTES = 15
# UTF-8 byte lookup tables: bytes that cannot start whitespace or an added token, ASCII letters, and punctuation.
_IS_WORD_START = np.array(
    [byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3<[" for byte in range(256)]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_PUNCTUATION = np.array([byte in b'!"#$%&)*,-.:;?' for byte in range(256)])
# Exclusive upper bound on the code points of the Latin, Greek and Cyrillic letters.
_ALPHABETS_END = 0x530
_DOCUMENT_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_ids", "<u4")])
_BLOCKS_SCHEMA = (
    "file string, offset bigint, size bigint, ids_before bigint, n_ids bigint"
)


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where texts can be split without changing their token ids, plus the end offset.

    Boundaries fall before a space or line feed that precedes a word, after such a line feed,
    and between a letter and punctuation. Byte-level and word-level BPE never merge across them.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    space_idx = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    space_idx = space_idx[
        _IS_WORD_START[data[space_idx + 1]] & ~is_boundary[space_idx + 1]
    ]
    is_boundary[space_idx] = is_boundary[
        space_idx[data[space_idx] == ord("\n")] + 1
    ] = True
    punct_idx = np.flatnonzero((data > ord(" ")) & (data < ord("@")))
    is_boundary[
        punct_idx[_IS_PUNCTUATION[data[punct_idx]] & _IS_LETTER[data[punct_idx - 1]]]
    ] = True
    return np.flatnonzero(is_boundary)


def _word_cache_keys(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build a two-integer cache key for each word from its first 15 bytes and its length, capped at 16."""
    sizes = np.minimum(np.diff(offsets), _CACHED_WORD_BYTES + 1)
    byte_windows = np.ndarray(
        len(data) + 8, "<u8", data.tobytes() + bytes(16), strides=(1,)
    )
    masks = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)
    key_low = byte_windows[offsets[:-1]] & masks[np.minimum(sizes, 8)]
    return key_low, byte_windows[offsets[:-1] + 8] & masks[np.clip(sizes - 8, 0, 7)] | (
        sizes << 56
    ).view(np.uint64)


class WordCachingTokenizer:
    """A BPE tokenizer that caches token ids per word.

    The cache is a fixed-size, direct-mapped hash table, which allows vectorized lookups of all words
    in a batch of documents. Words that do not fit in a slot are encoded every time.
    """

    def __init__(self, definition: str) -> None:
        self.definition = definition

    @cached_property
    def cache(self) -> np.ndarray:
        return np.zeros((1 << _SLOT_BITS, _SLOT_SIZE), "<u4")

    @cached_property
    def encode_words(self) -> Callable[[pa.BinaryArray], pa.ListArray]:
        """Return a function that encodes each word to its token ids.

        A run of letters is a single pre-token whose characters map independently. Such words take a much faster
        path: they are mapped through a translation table and passed directly to the BPE model.
        """
        tokenizer = Tokenizer.from_str(self.definition)

        def pre_tokenize(text: str) -> list[str]:
            normalized = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer
                else text
            )
            return [
                pre_token
                for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            ]

        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        splits_words = tokenizer.pre_tokenizer and pre_tokenize("ab, c")[:2] == [
            "ab",
            ",",
        ]
        if not splits_words or not all(
            re.fullmatch(r"[<\[][\w|/]+[>\]]", token) for token in added_tokens
        ):
            raise ValueError(
                "the tokenizer must part words at spaces and punctuation, and add only bracketed tokens"
            )
        letters = filter(str.isalpha, map(chr, range(_ALPHABETS_END)))
        char_map = {
            letter: parts[0][1:-1]
            for letter in letters
            if len(parts := pre_tokenize(f"a{letter}a")) == 1
        }
        is_alphabetic = re.compile(f" ?[{''.join(char_map)}]+").fullmatch
        translation_table = str.maketrans(char_map | {" ": pre_tokenize(" a")[0][:-1]})
        bpe_tokenize = tokenizer.model.tokenize

        def encode(words: pa.BinaryArray) -> pa.ListArray:
            ids = [
                (
                    [
                        token.id
                        for token in bpe_tokenize(text.translate(translation_table))
                    ]
                    if is_alphabetic(text := word.decode("utf-8", "replace"))
                    else tokenizer.encode(text, add_special_tokens=False).ids
                )
                for word in words.to_numpy(zero_copy_only=False)
            ]
            return pa.array(ids, pa.list_(pa.uint32()))

        return encode

    def _look_up(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-word token counts, encoding and caching words on a miss."""
        key_low, key_high = _word_cache_keys(data, offsets)
        slots = (
            rolling_hashes(key_low ^ rolling_hashes(key_high, 1), 1)
            >> np.uint64(64 - _SLOT_BITS)
        ).view(np.int64)
        entries = self.cache.take(slots, axis=0)
        keys = entries.view("<u8")
        misses = np.flatnonzero((keys[:, 0] != key_low) | (keys[:, 1] != key_high))

        words = build_binary_array(data, offsets).take(misses).dictionary_encode()
        encoded = self.encode_words(words.dictionary).take(words.indices)
        encoded_offsets = encoded.offsets.to_numpy().astype(np.int64)
        buffer = np.concatenate([entries.ravel(), encoded.values.to_numpy()])
        starts = np.arange(_IDS_AT, entries.size, _SLOT_SIZE)
        counts = entries[:, _COUNT_AT].astype(np.int64)
        starts[misses], counts[misses] = entries.size + encoded_offsets[:-1], np.diff(
            encoded_offsets
        )

        is_cacheable = (np.diff(offsets)[misses] <= _CACHED_WORD_BYTES) & (
            counts[misses] <= _SLOT_SIZE - _IDS_AT
        )
        new = misses[is_cacheable]
        keys[new, 0], keys[new, 1], entries[new, _COUNT_AT] = (
            key_low[new],
            key_high[new],
            counts[new],
        )
        entries[new, _IDS_AT:] = buffer.take(
            starts[new, None] + np.arange(_SLOT_SIZE - _IDS_AT), mode="clip"
        )
        self.cache[slots[new]] = entries[new]
        return buffer[expand_ranges(starts, counts)], counts

    def encode_documents(
        self, batches: Iterable[pa.RecordBatch], end_id: int
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield the ``doc_id`` values, concatenated token ids and per-document offsets for each small batch."""
        for batch in split_batches_by_bytes(batches, "text", _TEXT_SLICE_BYTES):
            data, text_offsets = to_bytes_and_offsets(batch["text"])
            word_offsets = _find_word_boundaries(data, text_offsets)
            group_starts = range(0, max(len(word_offsets) - 1, 1), _WORDS_PER_LOOKUP)
            offset_groups = (
                word_offsets[start : start + _WORDS_PER_LOOKUP + 1]
                for start in group_starts
            )
            encoded = [
                self._look_up(data[group[0] : group[-1]], group - group[0])
                for group in offset_groups
            ]
            ids, counts = map(np.concatenate, zip(*encoded))
            doc_offsets = lengths_to_offsets(counts)[
                np.searchsorted(word_offsets, text_offsets)
            ]
            yield batch["doc_id"], np.insert(
                ids, doc_offsets[1:], end_id
            ), doc_offsets + np.arange(len(doc_offsets))


def _get_worker_tokenizer(shared: Broadcast) -> WordCachingTokenizer:
    """Return the worker's tokenizer for a broadcast ``definition``, cached on the broadcast for reuse across tasks."""
    return shared.value.setdefault(
        "tokenizer", WordCachingTokenizer(shared.value["definition"])
    )


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize documents into chunks of at most ``capacity`` tokens: ``doc_id, piece, start, length, ids``.

    ``end_id`` is appended to every document, so null or empty text produces a single one-token chunk.
    Rows with a null or duplicate ``doc_id`` are processed normally. Very long text is tokenized in full
    and produces many chunks. Other columns are ignored, and empty input returns no rows.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids, doc_offsets in _get_worker_tokenizer(
            broadcast
        ).encode_documents(batches, end_id):
            chunk_counts = -(-np.diff(doc_offsets) // capacity)
            chunk_idx = expand_ranges(np.zeros_like(chunk_counts), chunk_counts)
            chunk_offsets = np.append(
                expand_ranges(doc_offsets[:-1], chunk_counts, capacity), len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(
                        np.repeat(np.arange(len(chunk_counts)), chunk_counts)
                    ),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * capacity,
                    "length": np.diff(chunk_offsets),
                    "ids": build_binary_array(ids, chunk_offsets),
                }
            )

    texts = repartition_if_small(docs.select(col("doc_id").cast("bigint"), "text"))
    return texts.mapInArrow(
        chunk_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_bins_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, in order, a bin and offset using sum-of-squares bin packing (Csirik et al., 2006).

    With N(g) open bins of remaining capacity g, each item goes to the bin that minimizes the sum of N(g)^2;
    full bins are closed and excluded from the sum. Ties go to the tightest fit. A new bin is opened
    only when no other has room: the input is finite, so the spare capacity would never be filled.
    """
    # Change in the sum when N(g) is incremented or decremented. New bins start with a gap of `capacity`.
    infeasible_cost = 1 << 30
    add_cost = np.ones(capacity + 1, np.int32)
    remove_cost = np.full(capacity + 1, infeasible_cost, np.int32)
    add_cost[0], remove_cost[capacity] = 0, infeasible_cost // 2
    open_bins: list[list[int]] = [[] for _ in range(capacity)]
    bin_ids, offsets, n_bins = [], [], 0

    for length in lengths:
        new_gap = int(
            (remove_cost[length:] + add_cost[: capacity + 1 - length]).argmin()
        )
        gap = new_gap + length
        if gap == capacity:
            bin_id, n_bins = n_bins, n_bins + 1
        else:
            bin_id = open_bins[gap].pop()
        if new_gap:
            open_bins[new_gap].append(bin_id)
        for changed_gap in {gap, new_gap} - {0, capacity}:
            count = len(open_bins[changed_gap])
            add_cost[changed_gap], remove_cost[changed_gap] = 2 * count + 1, (
                1 - 2 * count if count else infeasible_cost
            )
        bin_ids.append(bin_id)
        offsets.append(capacity - gap)
    return np.array(bin_ids, np.int64), np.array(offsets, np.int64)


def pack_chunks(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, shard_pieces: int = 50_000
) -> DataFrame:
    """Bin-pack the chunks from ``tokenize_and_chunk`` into sequences, adding ``sequence_id`` and ``offset``.

    Chunks are hash-partitioned into shards of about ``shard_pieces`` rows, so every shard reflects the corpus's
    length distribution. Each shard is packed independently, longest chunk first with ties broken by ``doc_id``.
    Other columns are passed through, so drop ``ids`` first when only the layout is needed.
    """
    ensure_checkpoint_dir(chunks.sparkSession)
    checkpointed = chunks.drop("sequence_id", "offset").checkpoint()
    n_shards = max(1, math.ceil(checkpointed.count() / shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        sorted_shard = shard.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        bin_ids, offsets = pack_bins_sum_of_squares(
            sorted_shard["length"].to_pylist(), capacity
        )
        sequence_ids = bin_ids * n_shards + sorted_shard["sequence_id"].to_numpy()
        packed = sorted_shard.drop_columns("sequence_id").append_column(
            "sequence_id", pa.array(sequence_ids)
        )
        return packed.append_column("offset", pa.array(offsets))

    # Before packing, sequence_id holds the shard index, which is also the shard's first sequence id.
    sharded = checkpointed.withColumn("sequence_id", pmod(xxhash64("*"), lit(n_shards)))
    schema = StructType(
        [*sharded.schema, StructField("offset", LongType())]
    ).toNullable()
    return (
        sharded.repartition(n_shards, "sequence_id")
        .groupBy("sequence_id")
        .applyInArrow(pack_shard, schema)
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Aggregate chunks into one row per sequence: ``ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_chunks = sort_array(collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def sequence_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each chunk's position in packed sequences of 4,096 word-level BPE tokens, with a checksum of its ids."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    chunks = tokenize_and_chunk(docs, tokenizer_path, end_id=1)
    return pack_chunks(
        chunks.select(
            "doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32")
        )
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence layout for all documents in ``data_dir``."""
    return sequence_layout(
        spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_dir
    )


def limited_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal prefix code lengths of at most ``max_bits`` using the package-merge algorithm."""
    used_ids = np.flatnonzero(counts)
    if len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"{len(used_ids)} different ids need codes of more than {max_bits} bits"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    weights = leaf_weights = counts[used_ids]
    leaf_masks = [np.ones(len(used_ids), bool)]
    for _ in range(max_bits - 1):
        merged = np.concatenate([leaf_weights, weights[:-1:2] + weights[1::2]])
        order = np.argsort(merged, kind="stable")
        weights = merged[order]
        leaf_masks.append(order < len(used_ids))

    # Select the 2n - 2 lowest-weight items. A token's code length is the number of levels at which it is selected.
    lengths = np.zeros(len(counts), np.uint8)
    n_selected = 2 * len(used_ids) - 2
    for leaf_mask in reversed(leaf_masks):
        n_selected_leaves = int(leaf_mask[:n_selected].sum())
        lengths[used_ids[:n_selected_leaves]] += 1
        n_selected = 2 * (n_selected - n_selected_leaves)
    lengths[used_ids] = np.maximum(lengths[used_ids], 1)
    return lengths


def build_canonical_code(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build canonical Huffman codes, left-aligned in 64 bits, and a decoding table indexed by max-length bit pattern.

    Codes are assigned in order of length and token id, so the lengths alone determine them.
    """
    max_length = int(lengths.max())
    ids = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths == 0) :]
    entry_counts = 1 << (max_length - lengths[ids].astype(np.int64))
    codes = np.zeros(len(lengths), np.uint64)
    codes[ids] = lengths_to_offsets(entry_counts)[:-1].astype(np.uint64) << np.uint64(
        64 - max_length
    )
    return codes, np.repeat(ids.astype("<u4"), entry_counts)


def _encode_documents(
    ids: np.ndarray, doc_offsets: np.ndarray, codes: np.ndarray, lengths: np.ndarray
) -> dict:
    """Huffman-encode documents into ``n_ids``, ``checkpoints`` and ``codes`` columns, with per-document bit offsets."""
    n_ids = np.diff(doc_offsets)
    bit_offsets = lengths_to_offsets(lengths[ids])
    byte_offsets = lengths_to_offsets((np.diff(bit_offsets[doc_offsets]) + 7) // 8)
    n_checkpoints = -(-n_ids // IDS_PER_CHECKPOINT)
    checkpoints = bit_offsets[
        expand_ranges(doc_offsets[:-1], n_checkpoints, IDS_PER_CHECKPOINT)
    ]
    checkpoints -= np.repeat(bit_offsets[doc_offsets[:-1]], n_checkpoints)

    # A code spans at most two 32-bit words. Codes never overlap, so addition is equivalent to bitwise OR.
    bit_offsets = bit_offsets[:-1] + np.repeat(
        8 * byte_offsets[:-1] - bit_offsets[doc_offsets[:-1]], n_ids
    )
    word_pairs = np.zeros(byte_offsets[-1] // 4 + 2, np.uint64)
    np.add.at(
        word_pairs, bit_offsets >> 5, codes[ids] >> (bit_offsets & 31).view(np.uint64)
    )
    words = (word_pairs >> np.uint64(32)).astype(np.uint32)
    words[1:] |= word_pairs[:-1].astype(np.uint32)
    return {
        "n_ids": n_ids,
        "checkpoints": build_binary_array(
            checkpoints.astype("<i8"), lengths_to_offsets(n_checkpoints)
        ),
        "codes": build_binary_array(words.astype(">u4").view(np.uint8), byte_offsets),
    }


def _serialise_block(batch: pa.RecordBatch) -> bytes:
    entries = np.zeros(len(batch), _DOCUMENT_ENTRY_DTYPE)
    entries["doc_id"], entries["n_ids"] = (
        batch["doc_id"].fill_null(0).to_numpy(),
        batch["n_ids"].to_numpy(),
    )
    entries["has_id"] = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    codes, code_offsets = to_bytes_and_offsets(batch["codes"])
    doc_checkpoints, checkpoint_offsets = to_bytes_and_offsets(batch["checkpoints"])
    checkpoints = doc_checkpoints.view("<i8") + np.repeat(
        8 * code_offsets[:-1], np.diff(checkpoint_offsets) // 8
    )
    header = struct.pack("<II", len(entries), len(checkpoints))
    return b"".join(
        [
            header,
            entries.tobytes(),
            checkpoints.astype("<u8").tobytes(),
            codes.tobytes(),
        ]
    )


def _decode_block(
    block: bytes, table: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a block's document entries and token ids, vectorized over checkpoints with one table lookup per step."""
    n_documents, n_checkpoints = struct.unpack_from("<II", block)
    entries = np.frombuffer(block, _DOCUMENT_ENTRY_DTYPE, n_documents, 8)
    bit_offsets = np.frombuffer(block, "<u8", n_checkpoints, 8 + entries.nbytes).astype(
        np.int64
    )
    # Decoding from a document's last checkpoint reads past its end; the extra ids are dropped below.
    codes = block[8 + entries.nbytes + bit_offsets.nbytes :] + bytes(
        4 * IDS_PER_CHECKPOINT + 8
    )
    byte_windows = np.ndarray(len(codes) - 7, ">u8", codes, strides=(1,)).astype(
        np.uint64
    )
    unused_bits = np.uint64(64 - int(lengths.max()))

    decoded = np.empty((IDS_PER_CHECKPOINT, n_checkpoints), "<u4")
    for step in range(IDS_PER_CHECKPOINT):
        lookahead = (
            byte_windows[bit_offsets >> 3] << (bit_offsets & 7).view(np.uint64)
        ) >> unused_bits
        decoded[step] = table.take(lookahead.view(np.int64), mode="clip")
        bit_offsets += lengths.take(decoded[step])

    n_ids = entries["n_ids"].astype(np.int64)
    n_remaining = expand_ranges(
        n_ids, -(-n_ids // IDS_PER_CHECKPOINT), -IDS_PER_CHECKPOINT
    )
    return entries, decoded.T[np.arange(IDS_PER_CHECKPOINT) < n_remaining[:, None]]


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, max_bits: int = 18
) -> None:
    """Tokenize documents and write them, sorted by ascending ``doc_id``, to token files in a new folder.

    A single length-limited Huffman code is built from the global token frequencies. ``end_id`` is appended
    to every document, so null or empty text has one token. Rows with a null ``doc_id`` sort first, and rows
    with the same ``doc_id`` are adjacent. Very long text is encoded in full, in a single block.
    Other columns are ignored, and empty input produces no token files.
    """
    spark = docs.sparkSession
    if glob_paths(spark, f"{folder}/*"):
        raise ValueError(f"{folder} is not empty")
    ensure_checkpoint_dir(spark)
    set_default_arrow_batch_size(spark)
    folder_uri = to_arrow_uri(spark, folder)
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )
    vocab_size = max(Tokenizer.from_file(tokenizer_path).get_vocab_size(), end_id + 1)
    dtype = np.min_scalar_type(vocab_size - 1)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids, doc_offsets in _get_worker_tokenizer(
            broadcast
        ).encode_documents(batches, end_id):
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "ids": build_binary_array(ids.astype(dtype), doc_offsets),
                }
            )

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros(vocab_size, np.int64)
        for batch in split_batches_by_bytes(batches, "ids", _BLOCK_BYTES):
            partial_counts += np.bincount(
                to_bytes_and_offsets(batch["ids"])[0].view(dtype), minlength=vocab_size
            )
        yield pa.record_batch(
            {
                "id": np.flatnonzero(partial_counts),
                "n": partial_counts[partial_counts > 0],
            }
        )

    texts = repartition_if_small(docs.select(col("doc_id").cast("bigint"), "text"))
    tokenized = texts.mapInArrow(
        tokenize_batches, "doc_id bigint, ids binary"
    ).checkpoint()
    # The collected result has at most one row per token id in the vocabulary.
    totals = (
        tokenized.mapInArrow(count_ids, "id bigint, n bigint")
        .groupBy("id")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    lengths = limited_code_lengths(counts, max_bits)

    # Compute the file ranges from doc_id alone; repartitionByRange would encode every document twice.
    n_files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    quantiles = percentile_approx(
        col("doc_id").cast("bigint"),
        [n / n_files for n in range(n_files)],
        100 * n_files,
    )
    upper_bounds = np.array(docs.agg(quantiles).first()[0] or [], np.int64)[1:]

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, _ = build_canonical_code(lengths)
        for batch in split_batches_by_bytes(batches, "ids", _ID_SLICE_BYTES):
            data, offsets = to_bytes_and_offsets(batch["ids"])
            encoded = _encode_documents(
                data.view(dtype).astype(np.intp),
                offsets // dtype.itemsize,
                codes,
                lengths,
            )
            file_idx = np.searchsorted(
                upper_bounds, batch["doc_id"].fill_null(-(2**63)).to_numpy()
            ).astype(np.int32)
            yield pa.record_batch(
                {"file": file_idx, "doc_id": batch["doc_id"], **encoded}
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_batches = split_batches_by_bytes(batches, "codes", _BLOCK_BYTES)
        if (first_batch := next(block_batches, None)) is None:
            return
        name = f"tokens-{TaskContext.get().partitionId():07d}.huff"
        blocks = []
        ids_before = 0
        with whole_file(folder_uri, name) as stream:
            offset = stream.write(
                MAGIC + struct.pack("<I", vocab_size) + lengths.tobytes()
            )
            for batch in chain([first_batch], block_batches):
                size, n_ids = stream.write(_serialise_block(batch)), int(
                    batch["n_ids"].to_numpy().sum()
                )
                blocks.append(
                    {
                        "file": name,
                        "offset": offset,
                        "size": size,
                        "ids_before": ids_before,
                        "n_ids": n_ids,
                    }
                )
                offset, ids_before = offset + size, ids_before + n_ids
        yield pa.RecordBatch.from_pylist(blocks)

    # Encode documents before repartitioning and sorting to minimize shuffle size.
    (
        tokenized.mapInArrow(
            encode_batches,
            "file int, doc_id bigint, n_ids bigint, checkpoints binary, codes binary",
        )
        .repartitionById(n_files, "file")
        .sortWithinPartitions("doc_id", "codes")
        .mapInArrow(write_partition, _BLOCKS_SCHEMA)
        .write.parquet(f"{folder}/blocks")
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read documents from token files: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``."""
    folder_uri = to_arrow_uri(spark, folder)

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(folder_uri)
        lengths = decode_table = None
        for block in (row for batch in batches for row in batch.to_pylist()):
            with file_system.open_input_file(f"{root}/{block['file']}") as file:
                magic, vocab_size = struct.unpack("<8sI", file.read(12))
                if magic != MAGIC:
                    raise ValueError(f"{block['file']} is not a token file")
                file_code_lengths = np.frombuffer(file.read(vocab_size), np.uint8)
                if not np.array_equal(file_code_lengths, lengths):
                    lengths, decode_table = (
                        file_code_lengths,
                        build_canonical_code(file_code_lengths)[1],
                    )
                entries, ids = _decode_block(
                    file.read_at(block["size"], block["offset"]), decode_table, lengths
                )
            doc_offsets = lengths_to_offsets(entries["n_ids"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        entries["doc_id"].copy(), mask=~entries["has_id"]
                    ),
                    "start": block["start"] + doc_offsets[:-1],
                    "n_tokens": np.diff(doc_offsets),
                    "ids": build_binary_array(ids, doc_offsets),
                }
            )

    blocks = spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{folder}/blocks")
    # This unpartitioned window processes only one row per file.
    preceding_files_window = Window.orderBy("file").rowsBetween(
        Window.unboundedPreceding, -1
    )
    file_starts = (
        blocks.groupBy("file")
        .agg(F.sum("n_ids").alias("n_ids"))
        .select(
            "file",
            zeroifnull(F.sum("n_ids").over(preceding_files_window)).alias("file_start"),
        )
    )
    return (
        blocks.join(file_starts, "file")
        .select(
            "file",
            "offset",
            "size",
            (col("file_start") + col("ids_before")).alias("start"),
        )
        .repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), "file", "offset"
        )
        .mapInArrow(
            decode_blocks, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files using byte-level BPE, read them back, and return a summary row for each."""
    folder = output or new_scratch_path(spark, "token-files")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    write_token_files(
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        folder,
        tokenizer_path,
        end_id=0,
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
