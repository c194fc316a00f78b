"""Remove every long passage that occurs more than once in a corpus, using suffix arrays.

A *window* is a ``length``-byte substring of one document. Every byte of a repeated window is removed.
Its leading bytes are its *prefix*. Sorting also groups equal prefixes, so the same search reports
shared passages that are too short to be removed.

1. Each window is marked with its *anchor*, the minimum hash among the long substrings of its prefix. Equal prefixes
   have equal anchors, so a window whose anchor occurs once is unique and needs no sorting.
2. The remaining text segments are partitioned into shards, with similar ones co-located. Each shard builds
   its suffix array by Larsson-Sadakane refinement and finds its duplicates with Kasai's LCP array.
3. Windows whose anchor also occurs in another shard are emitted in suffix order. These sorted runs
   are shuffled to merge groups and merged by binary search, which finds the cross-shard duplicates.

Hashes only determine where bytes are compared; a byte is removed only after an exact comparison. Shards
are never compared pairwise, so the work scales linearly with the corpus.
"""

from collections import Counter, deque
from collections.abc import Iterable, Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyglass.llm.arrays import (
    build_binary_array,
    lengths_to_offsets,
    expand_ranges,
    to_bytes_and_offsets,
    run_start_mask,
    split_batches_by_bytes,
    rolling_hashes,
)
from tallyglass.plans.skew import HOT_KEY_ROWS, HOT_KEY_SETTING, repartition_if_small
from tallyglass.sources.storage import ensure_checkpoint_dir

REPEAT_BYTES, HEAD_BYTES = 400, 200
# A repeated passage with more words than this is reported, even if it has too few bytes to be removed.
PASSAGE_WORDS = 50

# Number of candidate substrings from which a prefix's anchor is chosen.
_ANCHOR_CHOICES = 128
_SCAN_BYTES = 32 << 10
_TEXT_SLICE_BYTES = 2 << 20
# A segment stores one byte per window plus the rest of its last window; this is that overhead amortized per mark.
_MARK_BYTES = 12
# Target number of segments with the same anchor per shard.
_COPIES_PER_SHARD = 32
# Rows are keyed by their id and a hash of id and text, so null and duplicate ids are handled safely.
_ROW_KEY_COLUMNS = ["id_key", "text_key"]
_SPAN_SCHEMA = (
    "id_key bigint, text_key bigint, start bigint, end bigint, matched bigint"
)
_SPAN_COLUMNS = [*_ROW_KEY_COLUMNS, "start", "end", "matched"]
# This byte never occurs in UTF-8. It pads windows whose prefix ends near the end of their document.
_PADDING_BYTE = b"\xff"


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix start offsets, sorted by at least the first ``depth`` bytes (Larsson and Sadakane, 2007).

    Suffixes that are tied so far form a group, ranked by its first position. Each round sorts only
    the unresolved groups, by the rank of the suffix at a later offset, which doubles the sorted depth.
    """
    size = len(text)
    position_bits = size.bit_length()
    sorted_depth = min(7, (63 - position_bits) // 8)
    leading_bytes = np.ndarray(
        size, ">u8", text.tobytes() + bytes(8), strides=(1,)
    ) >> np.uint64(64 - 8 * sorted_depth)
    # Build the keys in place, since they are the widest arrays here.
    keys = leading_bytes.view(np.int64)
    positions = np.arange(size, dtype=np.int32)
    keys <<= position_bits
    keys |= positions
    keys.sort()
    suffixes = unresolved = keys.astype(np.int32) & ((1 << position_bits) - 1)
    keys >>= position_bits

    # Offsets past the end of the text have rank 0.
    rank = np.zeros(size + depth + 1, np.int32)
    while sorted_depth < depth and len(positions):
        is_group_start = run_start_mask(keys)
        group_rank = np.maximum.accumulate(positions * is_group_start) + 1
        rank[unresolved] = group_rank
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        positions = positions.take(tied)
        unresolved = unresolved.take(tied)
        group_rank = group_rank.take(tied)

        step = min(sorted_depth, depth - sorted_depth)
        keys = np.left_shift(group_rank, 32, dtype=np.int64)
        keys |= rank[step:].take(unresolved)
        order = np.argsort(keys, kind="stable")
        keys = keys.take(order)
        unresolved = unresolved.take(order)
        suffixes[positions] = unresolved
        sorted_depth += step
    return suffixes


def build_lcp_array(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return each sorted suffix's longest common prefix (LCP) length with its predecessor, capped at ``depth``.

    The given suffixes are visited in text order, where the LCP drops by at most one per byte (Kasai et al., 2001).
    The text is split into chunks that are processed in lockstep, and is treated as zero-padded.
    """
    n_suffixes, chunk_size = len(suffixes), 64
    rank = np.full(len(text) + 1, n_suffixes, np.int32)
    rank[suffixes] = np.arange(n_suffixes, dtype=np.int32)
    padded = np.concatenate([text, np.zeros(2 * depth + 64, np.uint8)])
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    views = [sliding_window_view(padded, width) for width in (32, depth)]

    lcp = np.zeros(n_suffixes, np.int32)
    in_text_order = np.flatnonzero(rank < n_suffixes)
    match_len = np.zeros(-(-n_suffixes // chunk_size), np.int64)
    for step in range(min(chunk_size, n_suffixes)):
        current = in_text_order[step::chunk_size].copy()
        match_len = match_len[: len(current)]
        current_rank = rank.take(current)
        previous = suffixes.take(current_rank - 1)
        differing_bits = (
            uint64_view[current + match_len] ^ uint64_view[previous + match_len]
        )
        match_len += (
            np.bitwise_count(~differing_bits & (differing_bits - np.uint64(1))) >> 3
        )
        active = np.flatnonzero((differing_bits == 0) & (match_len < depth))
        for view in views:
            mismatches = (
                view[current[active] + match_len[active]]
                != view[previous[active] + match_len[active]]
            )
            has_mismatch = mismatches.any(axis=1)
            match_len[active] += np.where(
                has_mismatch, mismatches.argmax(axis=1), view.shape[1]
            )
            active = active[~has_mismatch & (match_len[active] < depth)]
        lcp[current_rank] = match_len = np.minimum(match_len, depth) * (
            current_rank > 0
        )
        # Suffixes tied at full depth may be in either order; the bound holds only if their successors keep that order.
        next_rank = rank.take(current + 1)
        match_len = np.maximum(match_len - 1, 0) * (
            (rank.take(previous + 1) < next_rank) & (next_rank < n_suffixes)
        )
    return lcp


def _iter_anchor_runs(
    data: np.ndarray, doc_offsets: np.ndarray, length: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield runs of consecutive windows sharing an anchor: row, first window, window count, anchor and its occurrences."""
    n_candidates = min(_ANCHOR_CHOICES, (2 * length + 1) // 3)
    for offset in range(0, len(data) - length + 1, _SCAN_BYTES):
        hashes = rolling_hashes(
            data[offset : offset + _SCAN_BYTES + length - 1], length - n_candidates + 1
        ).view(np.int64)
        # Pack the position into the low bits so that the minimum also gives the argmin.
        minima = hashes >> 24 << 24 | np.arange(len(hashes))
        covered = 1
        while covered < n_candidates:
            step = min(covered, n_candidates - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step

        # Also split runs after the last window of a document and before the first window of the next.
        is_run_start = run_start_mask(minima)
        local_offsets = (
            doc_offsets[
                np.searchsorted(doc_offsets, offset) : np.searchsorted(
                    doc_offsets, offset + len(minima) + length
                )
            ]
            - offset
        )
        boundaries = np.concatenate([local_offsets, local_offsets - length + 1])
        is_run_start[boundaries[(boundaries >= 0) & (boundaries < len(minima))]] = True
        starts = np.flatnonzero(is_run_start)
        counts = np.diff(starts, append=len(minima))
        rows = np.searchsorted(doc_offsets, offset + starts, side="right") - 1
        is_within_doc = offset + starts + length <= doc_offsets[rows + 1]
        starts = starts[is_within_doc]
        counts = counts[is_within_doc]
        rows = rows[is_within_doc]
        anchors = hashes[minima[starts] & 0xFFFFFF]

        runs = np.flatnonzero(run_start_mask(rows, anchors))
        first_window = offset + starts[runs] - doc_offsets[rows[runs]]
        yield rows[runs], first_window, np.add.reduceat(counts, runs), anchors[
            runs
        ], np.diff(runs, append=len(rows))


def _mark_windows(texts: DataFrame, length: int) -> tuple[DataFrame, int]:
    """Return each row's ``marks`` (runs of windows whose anchor occurs ``total`` > 1 times) and their estimated total bytes.

    Anchors are computed twice, since persisting them would take over half as much space as the texts.
    """

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "data", _TEXT_SLICE_BYTES):
            if anchor_runs := list(
                _iter_anchor_runs(*to_bytes_and_offsets(batch["data"]), length)
            ):
                rows, *columns = map(np.concatenate, zip(*anchor_runs))
                keys = batch.select(_ROW_KEY_COLUMNS).take(rows).columns
                yield pa.record_batch(
                    [*keys, *columns],
                    [*_ROW_KEY_COLUMNS, "first", "n_windows", "anchor", "occurrences"],
                )

    anchors = texts.select(*_ROW_KEY_COLUMNS, "data").mapInArrow(
        find_anchors,
        "id_key bigint, text_key bigint, first bigint, n_windows bigint, anchor bigint, occurrences bigint",
    )
    repeated_anchors = (
        anchors.groupBy("anchor")
        .agg(
            F.sum("occurrences").alias("total"),
            F.sum(col("n_windows") + _MARK_BYTES).alias("weight"),
        )
        .filter(col("total") > 1)
        .checkpoint()
    )
    n_marks, estimated_bytes = repeated_anchors.agg(
        zeroifnull(F.sum("total")), zeroifnull(F.sum("weight"))
    ).first()

    # Salt hot anchors across all partitions. Each exceeds one partition's share of the marks,
    # so there are fewer hot anchors than partitions.
    conf = texts.sparkSession.conf
    n_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    is_hot = col("total") > max(
        n_marks / n_partitions, int(conf.get(HOT_KEY_SETTING, HOT_KEY_ROWS))
    )
    hot_anchors = [row.anchor for row in repeated_anchors.filter(is_hot).collect()]
    n_salts = when(col("anchor").isin(hot_anchors), n_partitions).otherwise(1)
    salted_totals = repeated_anchors.select(
        "anchor", "total", explode(sequence(lit(0), n_salts - 1)).alias("salt")
    )
    marks = sort_array(
        collect_set(struct("first", "n_windows", "anchor", "occurrences", "total"))
    )
    marks_df = (
        anchors.withColumn("salt", pmod(F.hash("text_key", "first"), n_salts))
        .join(salted_totals.hint("shuffle_hash"), ["anchor", "salt"])
        .groupBy(*_ROW_KEY_COLUMNS)
        .agg(marks.alias("marks"))
    )
    return marks_df, estimated_bytes


def _extract_marked_segments(
    batch: pa.RecordBatch, length: int, n_shards: int
) -> pa.RecordBatch:
    """Extract the marked segments of a document batch, each with its ``shard``, ``start``, ``data`` and ``marks``."""
    data, offsets = to_bytes_and_offsets(batch["data"])
    marks = batch["marks"].flatten()
    rows = pc.list_parent_indices(batch["marks"]).to_numpy()
    first_window, n_windows, anchor, _, total = (
        column.to_numpy() for column in marks.flatten()
    )

    is_segment_start = run_start_mask(rows, first_window // _SCAN_BYTES)
    is_segment_start[1:] |= first_window[1:] != first_window[:-1] + n_windows[:-1]
    starts = np.flatnonzero(is_segment_start)
    sizes = np.add.reduceat(n_windows, starts) + length - 1
    keys = batch.select(_ROW_KEY_COLUMNS).take(rows[starts])

    # Shard each segment by its minimum anchor. Salting spreads the segments of a frequent anchor over many shards.
    min_anchor_idx = np.lexsort((anchor, np.cumsum(is_segment_start)))[starts]
    salt = (keys["text_key"].to_numpy() ^ first_window[starts]) % -(
        -total[min_anchor_idx] // _COPIES_PER_SHARD
    )
    return pa.record_batch(
        {
            "shard": ((anchor[min_anchor_idx] % n_shards + salt) % n_shards).astype(
                np.int32
            ),
            **dict(zip(_ROW_KEY_COLUMNS, keys.columns)),
            "start": first_window[starts],
            "data": build_binary_array(
                data[
                    expand_ranges(offsets[rows[starts]] + first_window[starts], sizes)
                ],
                lengths_to_offsets(sizes),
            ),
            "marks": pa.ListArray.from_arrays(
                np.append(starts, len(rows)).astype(np.int32), marks
            ),
        }
    )


def _windows_to_spans(
    segments: pa.Table,
    offsets: np.ndarray,
    windows: np.ndarray,
    is_run_start: np.ndarray,
    length: int,
) -> pa.Table:
    """Map runs of consecutive windows in the concatenated segments to spans in their source documents."""
    run_starts = np.flatnonzero(is_run_start)
    segment_idx = np.searchsorted(offsets, windows[run_starts], side="right") - 1
    start = (
        segments["start"].to_numpy()[segment_idx]
        + windows[run_starts]
        - offsets[segment_idx]
    )
    end = start + np.diff(run_starts, append=len(windows)) + length - 1
    return pa.table(
        [
            *segments.select(_ROW_KEY_COLUMNS).take(segment_idx).columns,
            start,
            end,
            np.full(len(end), length),
        ],
        _SPAN_COLUMNS,
    )


def _covering_spans(
    segments: pa.Table, offsets: np.ndarray, is_repeated: np.ndarray, length: int
) -> pa.Table:
    """Return the spans covering the repeated windows, skipping segments that already ``matched`` at least ``length`` bytes."""
    windows = np.flatnonzero(is_repeated)
    if "matched" in segments.column_names:
        windows = windows[
            segments["matched"].to_numpy()[
                np.searchsorted(offsets, windows, side="right") - 1
            ]
            < length
        ]
    return _windows_to_spans(
        segments,
        offsets,
        windows,
        run_start_mask(windows - np.arange(len(windows))),
        length,
    )


def _duplicate_window_mask(
    size: int, windows: np.ndarray, is_group_start: np.ndarray
) -> np.ndarray:
    """Return a mask over text offsets that flags the sorted windows in groups of two or more equal windows."""
    mask = np.zeros(size, bool)
    mask[windows] = ~(is_group_start & np.append(is_group_start[1:], True))
    return mask


def _window_checksums(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    content = text.tobytes()
    return np.array(
        [crc32(content[start : start + length]) for start in starts.tolist()], np.int64
    )


def _build_span_lists(spans: pa.Table, offsets: np.ndarray) -> pa.ListArray:
    span_structs = pa.StructArray.from_arrays(
        [column.combine_chunks() for column in spans.columns], spans.column_names
    )
    return pa.ListArray.from_arrays(np.asarray(offsets, np.int32), span_structs)


def _build_sorted_runs(
    segments: pa.Table,
    windows: np.ndarray,
    merge: np.ndarray,
    match_lengths: np.ndarray,
    length: int,
) -> pa.Table:
    """Build one sorted run per merge group, given a shard's windows in suffix order and the ``merge`` group of each.

    Each run holds its ``data``, the document ``spans`` that data comes from, and the offsets of its ``windows`` in it.
    ``match_lengths`` gives the length already matched within the shard at each offset, to avoid reporting it again.
    """
    text, offsets = to_bytes_and_offsets(segments["data"].combine_chunks())
    position_order = np.argsort(merge << 32 | windows)
    merge = merge[position_order]
    positions = windows[position_order]
    is_span_start = run_start_mask(merge, positions - np.arange(len(positions)))
    spans = _windows_to_spans(
        segments, offsets, positions, is_span_start, length
    ).drop_columns("matched")
    spans = spans.append_column(
        "matched",
        [np.minimum.reduceat(match_lengths[positions], np.flatnonzero(is_span_start))],
    )
    sizes = pc.subtract(spans["end"], spans["start"]).to_numpy()
    content = text.tobytes()
    data = b"".join(
        [
            content[start : start + size]
            for start, size in zip(positions[is_span_start].tolist(), sizes.tolist())
        ]
    )

    run_offsets = np.append(np.flatnonzero(run_start_mask(merge)), len(merge))
    span_offsets = lengths_to_offsets(is_span_start)[run_offsets]
    data_offsets = lengths_to_offsets(sizes)[span_offsets]
    positions_in_run = expand_ranges(
        lengths_to_offsets(sizes)[:-1], sizes - length + 1
    ) - np.repeat(data_offsets[:-1], np.diff(run_offsets))
    return pa.table(
        {
            "merge": merge[run_offsets[:-1]].astype(np.int32),
            "spans": _build_span_lists(spans, span_offsets),
            "data": build_binary_array(np.frombuffer(data, np.uint8), data_offsets),
            "windows": build_binary_array(
                positions_in_run[np.argsort(merge << 32 | position_order)].astype(
                    np.int32
                ),
                run_offsets,
            ),
        }
    )


def _search_shard(
    shard: pa.Table,
    length: int,
    prefix_length: int,
    n_merge_groups: int,
    hot_anchor_threshold: int,
) -> pa.Table:
    """Find the duplicates within a shard and split its suffix array into sorted runs for the merge groups.

    Merge groups with negative ids receive only prefixes. The shard's local duplicates are emitted as the spans
    of an extra row with empty data, which its merge group passes through.
    """
    encoded = shard["data"].combine_chunks().dictionary_encode()
    segment_ids = encoded.indices.to_numpy()
    _, unique_rows, n_copies = np.unique(
        segment_ids, return_index=True, return_counts=True
    )
    segments = shard.take(unique_rows)
    text, offsets = to_bytes_and_offsets(encoded.dictionary)

    mark_idx = np.full(len(text), -1, np.int32)
    _, n_windows, anchor, _, total = (
        c.to_numpy() for c in segments["marks"].combine_chunks().flatten().flatten()
    )
    mark_idx[expand_ranges(offsets[:-1], np.diff(offsets) - length + 1)] = np.repeat(
        np.arange(len(anchor)), n_windows
    )

    suffixes = build_suffix_array(text, length)
    windows = suffixes.compress(mark_idx.take(suffixes) >= 0)
    lcp = build_lcp_array(text, windows, length)
    is_new_window = lcp < length
    is_new_prefix = lcp < prefix_length
    is_repeated, shares_prefix = (
        _duplicate_window_mask(len(text), windows, is_new)
        for is_new in (is_new_window, is_new_prefix)
    )
    duplicate_segments = shard.filter(n_copies[segment_ids] > 1)
    ends = pc.add(
        duplicate_segments["start"], pc.binary_length(duplicate_segments["data"])
    )
    local_spans = [
        _covering_spans(segments, offsets, is_repeated, length),
        _covering_spans(segments, offsets, shares_prefix & ~is_repeated, prefix_length),
        pa.table(
            [
                *duplicate_segments.select([*_ROW_KEY_COLUMNS, "start"]).columns,
                ends,
                np.full(len(ends), length),
            ],
            _SPAN_COLUMNS,
        ),
    ]

    all_marks = shard["marks"].combine_chunks().flatten()
    local_counts = Counter()
    all_anchors, all_occurrences = (
        all_marks.field(name).to_numpy().tolist() for name in ("anchor", "occurrences")
    )
    for anchor_hash, occurrences in zip(all_anchors, all_occurrences):
        local_counts[anchor_hash] += occurrences
    is_cross_shard = total > np.array(
        [local_counts[anchor_hash] for anchor_hash in anchor.tolist()]
    )
    is_outgoing = is_new_window & is_cross_shard[mark_idx[windows]]
    outgoing = windows[is_outgoing]

    # Windows with the same anchor are shuffled to one merge group as contiguous text. A hot anchor
    # would skew that group, so its windows and prefixes are each partitioned by their own hash instead.
    partition_key = anchor[mark_idx[outgoing]]
    is_hot = total[mark_idx[outgoing]] > hot_anchor_threshold
    match_lengths = np.where(is_repeated, length, prefix_length * shares_prefix)
    runs = []
    if is_hot.any():
        hot_prefixes = outgoing[is_hot & is_new_prefix[is_outgoing]]
        runs.append(
            _build_sorted_runs(
                segments,
                hot_prefixes,
                -1
                - _window_checksums(text, hot_prefixes, prefix_length)
                % -(-n_merge_groups // 2),
                match_lengths,
                prefix_length,
            )
        )
        partition_key[is_hot] = _window_checksums(text, outgoing[is_hot], length)
        # The last windows of a segment extend into unique text, unless the segment was split at the size limit.
        starts = segments["start"].to_numpy()
        n_prefixes = np.diff(offsets) - length + 1
        candidate_ends = (
            offsets[:-1]
            + n_prefixes
            - (length - prefix_length)
            * (starts // _SCAN_BYTES == (starts + n_prefixes) // _SCAN_BYTES)
        )
        may_repeat = ~is_hot | (
            outgoing
            < candidate_ends[np.searchsorted(offsets, outgoing, side="right") - 1]
        )
        outgoing = outgoing[may_repeat]
        partition_key = partition_key[may_repeat]
    runs.append(
        _build_sorted_runs(
            segments, outgoing, partition_key % n_merge_groups, match_lengths, length
        )
    )

    spans = pa.concat_tables(local_spans)
    passthrough_row = [
        [shard["shard"][0].as_py() % n_merge_groups],
        _build_span_lists(spans, [0, len(spans)]),
        [b""],
        [b""],
    ]
    return pa.concat_tables([*runs, pa.table(passthrough_row, schema=runs[-1].schema)])


def _merge_runs(runs: pa.Table, length: int, prefix_length: int) -> pa.Table:
    """Merge sorted runs two at a time by binary search, and return the spans of duplicate windows and prefixes."""
    length = prefix_length if runs["merge"][0].as_py() < 0 else length
    has_data = pc.greater(pc.binary_length(runs["data"]), 0)
    segments, passthrough_spans = (
        pa.table(
            runs["spans"].filter(mask).combine_chunks().flatten().flatten(),
            _SPAN_COLUMNS,
        )
        for mask in (has_data, pc.invert(has_data))
    )
    if not len(segments):
        return passthrough_spans
    data, run_offsets = to_bytes_and_offsets(runs["data"].combine_chunks())
    window_view = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=(1,))
    is_repeated = np.zeros(len(data), bool)

    merge_queue = deque(
        start + np.frombuffer(windows, np.int32)
        for start, windows in zip(run_offsets, runs["windows"].to_pylist())
        if windows
    )
    while len(merge_queue) > 1:
        left = merge_queue.popleft()
        right = merge_queue.popleft()
        left_windows = window_view[left]
        right_windows = window_view[right]
        insert_idx = np.searchsorted(left_windows, right_windows)
        is_match = left_windows.take(insert_idx, mode="clip").view(
            f"V{length}"
        ) == right_windows.view(f"V{length}")
        is_repeated[right[is_match]] = is_repeated[left[insert_idx[is_match]]] = True
        merge_queue.append(np.insert(left, insert_idx[~is_match], right[~is_match]))

    offsets = lengths_to_offsets(
        pc.subtract(segments["end"], segments["start"]).to_numpy()
    )
    prefix_view = np.ndarray(len(window_view), f"S{prefix_length}", data, strides=(1,))
    shares_prefix = (
        _duplicate_window_mask(
            len(data), merge_queue[0], run_start_mask(prefix_view[merge_queue[0]])
        )
        & ~is_repeated
    )
    return pa.concat_tables(
        [
            passthrough_spans,
            _covering_spans(segments, offsets, is_repeated, length),
            _covering_spans(segments, offsets, shares_prefix, prefix_length),
        ]
    )


def _merge_spans(spans: Iterable[dict], size: int) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent sorted spans, clipping them to the document size."""
    boundaries: list[int] = []
    for span in spans:
        end = min(span["end"], size)
        if boundaries and span["start"] <= boundaries[-1]:
            boundaries[-1] = max(boundaries[-1], end)
        else:
            boundaries += [span["start"], end]
    return list(zip(boundaries[::2], boundaries[1::2]))


def _remove_repeated_windows(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Remove the bytes covered by each document's repeated windows. Windows that contain padding remove nothing."""
    span_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    removed_spans = []
    kept_bytes = []
    shared_spans = []
    passage_words = []
    for data, spans in zip(batch["data"].to_pylist(), batch["spans"].to_pylist()):
        full_matches = [
            span
            for span in spans or ()
            if span["matched"] == length and span["start"] + length <= len(data)
        ]
        removed_spans.append(_merge_spans(full_matches, len(data)))
        shared_spans.append(_merge_spans(spans or (), len(data)))
        boundaries = [0, *chain.from_iterable(removed_spans[-1]), len(data)]
        kept_bytes.append(
            b"".join(
                data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
            )
        )
        passage_words.append(
            max(
                (len(data[start:end].split()) for start, end in shared_spans[-1]),
                default=0,
            )
        )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": pc.binary_length(batch["data"]).cast(pa.int64()),
            "removed": pa.array(removed_spans, span_type),
            "kept": pa.array(kept_bytes, pa.binary()),
            "shared": pa.array(shared_spans, span_type),
            "passage_words": pa.array(passage_words, pa.int64()),
        }
    )


def remove_repeated_spans(
    docs: DataFrame,
    length: int = REPEAT_BYTES,
    windows_per_shard: int = 600_000,
    hot_anchor_threshold: int = 500,
    prefix_length: int = HEAD_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, maximal ``removed`` byte ranges, and ``kept`` bytes.

    A byte of UTF-8 text is removed when it is part of a ``length``-byte substring that also occurs anywhere
    else in the input, including the same text. All occurrences are removed, which may split a multi-byte character.
    ``shared`` holds the ranges covered by repeated substrings of ``prefix_length`` bytes, and ``passage_words``
    is the maximum word count among those ranges.

    A null text is treated as empty. Every row is a separate document regardless of id, so duplicate rows match each other.
    Long texts are searched in full, as segments spread across shards. Other columns are ignored, and empty input returns
    no rows. ``windows_per_shard`` and ``hot_anchor_threshold`` bound per-task memory and do not affect the result.
    """
    prefix_length = min(prefix_length, length)
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = repartition_if_small(
        docs.select(col("doc_id").cast("bigint"), "text")
    ).select(
        "doc_id",
        zeroifnull("doc_id").alias("id_key"),
        xxhash64("doc_id", "text").alias("text_key"),
        coalesce(col("text").cast("binary"), lit(b"")).alias("data"),
    )
    marks_df, total_windows = _mark_windows(texts, prefix_length)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(
        min(n_partitions, spark.sparkContext.defaultParallelism),
        total_windows // windows_per_shard + 1,
    )

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "data", _TEXT_SLICE_BYTES):
            yield _extract_marked_segments(batch, length, n_shards)

    marks_type = marks_df.schema["marks"].dataType.simpleString()
    spans = (
        texts.join(marks_df.hint("shuffle_hash"), _ROW_KEY_COLUMNS)
        .withColumn(
            "data", concat("data", lit(_PADDING_BYTE * (length - prefix_length)))
        )
        .mapInArrow(
            extract_segments,
            f"shard int, id_key bigint, text_key bigint, start bigint, data binary, marks {marks_type}",
        )
        .repartitionById(min(n_partitions, n_shards), "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _search_shard(
                shard, length, prefix_length, n_shards, hot_anchor_threshold
            ),
            f"merge int, spans array<struct<{_SPAN_SCHEMA}>>, data binary, windows binary",
        )
        .repartitionById(min(n_partitions, n_shards), "merge")
        .groupBy("merge")
        .applyInArrow(
            lambda runs: _merge_runs(runs, length, prefix_length), _SPAN_SCHEMA
        )
        .groupBy(*_ROW_KEY_COLUMNS)
        .agg(sort_array(collect_set(struct("start", "end", "matched"))).alias("spans"))
    )
    ranges_type = "array<struct<start bigint, end bigint>>"
    # Both joins reuse the same shuffle of the texts.
    return texts.join(spans.hint("shuffle_hash"), _ROW_KEY_COLUMNS, "left").mapInArrow(
        lambda batches: (
            _remove_repeated_windows(batch, length)
            for batch in split_batches_by_bytes(batches, "data", _TEXT_SLICE_BYTES)
        ),
        f"doc_id bigint, n_bytes bigint, removed {ranges_type}, kept binary, shared {ranges_type}, passage_words bigint",
    )


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplication statistics and the deduplicated ``text`` for every document in ``data_dir``.

    Partially removed characters become U+FFFD in ``text``. ``has_repeat`` flags documents that had bytes removed,
    and those that retain a repeated passage of over 50 words because it is shorter than 400 bytes.
    """
    return remove_repeated_spans(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        ((F.size("removed") > 0) | (col("passage_words") > PASSAGE_WORDS)).alias(
            "has_repeat"
        ),
        make_valid_utf8(col("kept").cast("string")).alias("text"),
    )
