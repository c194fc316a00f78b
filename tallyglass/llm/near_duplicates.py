"""Exact Jaccard self-join on word shingles using a token-group matrix, plus connected components.

1. Deduplicate documents with identical shingle sets, keeping one representative per set.
2. Count shingles across the corpus and prune sets with too many private shingles (found in no other set) to match.
3. Partition the remaining sets into groups of similar sets, and store each group's union of shingles
   as a row of the token-group matrix (Li, Yu and Koudas, 2021).
4. A set's overlap with a group's union is an upper bound on its overlap with any member. Compute exact
   similarities only for groups whose bound meets the threshold.
5. ``jaccard_join`` returns the matching pairs, and ``near_duplicate_components`` their connected components.

Every step is exact, apart from representing each shingle as a 64-bit hash. The quality of the grouping
affects performance but never the result.
"""

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    flatten,
    floor,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyglass.llm.arrays import (
    build_binary_array,
    lengths_to_offsets,
    to_bytes_and_offsets,
    set_default_arrow_batch_size,
    run_start_mask,
    split_batches_by_bytes,
    rolling_hashes,
)
from tallyglass.plans.skew import (
    BROADCAST_ROWS,
    BROADCAST_SETTING,
    salted_join,
    repartition_if_small,
)
from tallyglass.sources.storage import ensure_checkpoint_dir

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
SETS_PER_GROUP = 32

_TEXT_SLICE_BYTES = 4 << 20
_SHINGLES_PER_BUCKET = 2_000_000
_SIGNATURE_SHINGLES = 8
# Number of ids that take about as much space as one row of a narrow table. Scales the broadcast threshold.
_IDS_PER_ROW = 30
# Sentinel owner id for a shingle that occurs in multiple sets. Real owner ids are never negative.
_MULTIPLE_OWNERS = -1


def _iter_shingle_sets(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.Array, list, list[bytes]]]:
    """Yield the ids, sorted distinct shingle hashes and set digests for each small batch of documents."""
    for batch in split_batches_by_bytes(batches, "text", _TEXT_SLICE_BYTES):
        sets = []
        for text in batch["text"].to_pylist():
            words = (text or b"").lower().split()
            hashes = np.fromiter(
                map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
            )
            shingles = np.sort(
                rolling_hashes(hashes, max(1, min(width, len(words)))).view(np.int64)
            )
            sets.append(shingles[run_start_mask(shingles)])
        yield batch["doc_id"], sets, [
            hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
        ]


def _digests_to_owner_ids(digests: list[bytes]) -> np.ndarray:
    return np.array([int.from_bytes(digest[:8]) >> 1 for digest in digests], np.int64)


def _find_shingle_owners(
    shingles: np.ndarray, holders: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct shingles and each one's owner id, or ``_MULTIPLE_OWNERS`` if it is shared."""
    order = np.argsort(shingles)
    shingles = shingles[order]
    holders = holders[order]
    starts = np.flatnonzero(run_start_mask(shingles))
    min_ids = np.minimum.reduceat(holders, starts)
    max_ids = np.maximum.reduceat(holders, starts)
    return shingles[starts], np.where(min_ids == max_ids, min_ids, _MULTIPLE_OWNERS)


def _count_private_shingles(
    texts: DataFrame, total_shingles: int, width: int, percent: int
) -> DataFrame:
    """Return ``n_private`` per owner id (``holder``): a lower bound on its shingles that occur in no other set.

    A set can be pruned once just over (100 - ``percent``)% of its shingles are private, so only 1.5 times that
    fraction of the hash range is sampled, with hashes truncated to 32 bits per bucket. Both can only lower the bound.
    Shingles are deduplicated within each batch before the shuffle, so frequent ones do not skew the buckets.
    """
    sample_fraction = min(1.0, 1.5 * (101 - percent) / 100)
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(
        num_partitions, int(sample_fraction * total_shingles) // _SHINGLES_PER_BUCKET
    )
    hash_limit = int(sample_fraction * 2**32)

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets, digests in _iter_shingle_sets(batches, width):
            shingles = np.concatenate(sets).view(np.uint64)
            holders = np.repeat(
                _digests_to_owner_ids(digests),
                [len(shingle_set) for shingle_set in sets],
            )
            sample_mask = (shingles >> np.uint64(32)) < hash_limit
            shingles, holders = _find_shingle_owners(
                shingles[sample_mask], holders[sample_mask]
            )
            bucket = (
                (shingles >> np.uint64(32)).astype(np.int64) * num_buckets // hash_limit
            )
            # Sort by holder within each bucket to improve compression.
            order = np.argsort(bucket << 32 | holders & 0xFFFFFFFF)
            offsets = np.append(np.flatnonzero(run_start_mask(bucket)), len(bucket))
            yield pa.record_batch(
                {
                    "bucket": bucket[offsets[:-1]].astype(np.int32),
                    "shingles": build_binary_array(
                        shingles[order].astype(np.uint32), offsets
                    ),
                    "holders": build_binary_array(holders[order], offsets),
                }
            )

    def count_in_bucket(postings: pa.Table) -> pa.Table:
        """Count a bucket's private shingles per holder, packing the counts into one row per holder range."""
        shingles, holders = (
            to_bytes_and_offsets(postings[name].combine_chunks())[0]
            for name in ("shingles", "holders")
        )
        _, owner_ids = _find_shingle_owners(
            shingles.view(np.uint32), holders.view(np.int64)
        )
        holders, counts = np.unique(
            owner_ids[owner_ids != _MULTIPLE_OWNERS], return_counts=True
        )
        partition_ids = (holders >> 32) * num_partitions >> 31
        offsets = np.append(
            np.flatnonzero(run_start_mask(partition_ids)), len(partition_ids)
        )
        return pa.table(
            {
                "owner": partition_ids[offsets[:-1]].astype(np.int32),
                "holders": build_binary_array(holders, offsets),
                "counts": build_binary_array(counts.astype(np.int32), offsets),
            }
        )

    def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = pa.schema({"holder": "int64", "n_private": "int64"}).empty_table()
        for batch in batches:
            holders, counts = (
                to_bytes_and_offsets(batch[name])[0] for name in ("holders", "counts")
            )
            partials = pa.table(
                [holders.view(np.int64), counts.view(np.int32).astype(np.int64)],
                schema=totals.schema,
            )
            by_holder = pa.concat_tables([totals, partials]).group_by(
                "holder", use_threads=False
            )
            summed = by_holder.aggregate([("n_private", "sum")])
            totals = summed.rename_columns(totals.column_names)
        yield from totals.to_batches()

    return (
        texts.mapInArrow(bucket_shingles, "bucket int, shingles binary, holders binary")
        .repartitionById(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(count_in_bucket, "owner int, holders binary, counts binary")
        .repartitionById(num_partitions, "owner")
        .mapInArrow(sum_counts, "holder bigint, n_private bigint")
    )


def materialise_ids(ids: DataFrame) -> DataFrame:
    """Checkpoint document ids and add a join hint: broadcast if they are few enough, otherwise shuffle hash."""
    spark = ids.sparkSession
    ensure_checkpoint_dir(spark)
    checkpointed = ids.checkpoint()
    can_broadcast = checkpointed.count() <= _IDS_PER_ROW * int(
        spark.conf.get(BROADCAST_SETTING, BROADCAST_ROWS)
    )
    return checkpointed.hint("broadcast" if can_broadcast else "shuffle_hash")


def _build_ranked_sets(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Return the candidate sets with ``set_id, doc_id, size`` and their ``shared`` shingles, rarest first.

    ``signature`` holds the smallest hashes among the shingles at the set's median log frequency,
    which excludes both boilerplate and one-off edits. ``centrality`` is highest
    for the source text of a cluster of near duplicates.
    """

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, sets, _ in _iter_shingle_sets(batches, width):
            offsets = lengths_to_offsets(
                [len(shingle_set) for shingle_set in sets]
            ).astype(np.int32)
            shingles = pa.ListArray.from_arrays(offsets, np.concatenate(sets))
            yield pa.record_batch({"doc_id": doc_ids, "shingles": shingles})

    sets = (
        texts.mapInArrow(extract_shingles, "doc_id bigint, shingles array<bigint>")
        .withColumn("set_id", monotonically_increasing_id())
        .checkpoint()
    )
    postings = sets.select("set_id", explode("shingles").alias("shingle"))
    frequencies = (
        postings.groupBy("shingle")
        .count()
        .filter(col("count") > 1)
        .select("shingle", floor(log2("count")).cast("tinyint").alias("frequency"))
        .checkpoint()
    )
    ranked = col("ranked")
    median_frequency = ranked[floor(F.size(ranked) / 2)]["frequency"]
    median_shingles = F.filter(ranked, lambda x: x["frequency"] == median_frequency)[
        "shingle"
    ]
    sizes = sets.select(
        "set_id", "doc_id", F.size("shingles").cast("bigint").alias("size")
    )
    return (
        salted_join(postings, frequencies.hint("shuffle_hash"), ["shingle"])
        .repartition("set_id")
        .groupBy("set_id")
        .agg(sort_array(collect_list(struct("frequency", "shingle"))).alias("ranked"))
        .join(sizes.hint("shuffle_hash"), "set_id")
        .filter(100 * F.size(ranked).cast("bigint") >= percent * col("size"))
        .select(
            "set_id",
            "doc_id",
            "size",
            ranked["shingle"].alias("shared"),
            F.slice(median_shingles, 1, _SIGNATURE_SHINGLES).alias("signature"),
            struct(
                F.size(ranked) / col("size"), ranked[0]["frequency"], -col("doc_id")
            ).alias("centrality"),
        )
        .checkpoint()
    )


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, percent: int
) -> Column:
    return (100 + percent) * overlap.cast("bigint") >= percent * (size + other_size)


def _partition_sets(
    sets: DataFrame, percent: int, group_sets: int, settle: bool
) -> DataFrame:
    """Assign each set a ``group`` and a ``part`` (one of ``parts``), with up to about ``group_sets`` sets per part.

    Sets are grouped by pivot: the most central set with which they share a signature shingle.
    In an oversized group, sets that match the pivot record its id in ``settled_by``. These are already
    connected and need no pairwise comparison, which keeps the cost linear for huge clusters of near
    duplicates. They form one group per set size, and the remaining sets are split into small groups.
    If ``settle`` is false, all sets are split into small groups so that every matching pair is found.
    """
    signatures = sets.select(
        "set_id",
        explode("signature").alias("mark"),
        struct("centrality", "set_id").alias("bid"),
    )
    pivot_candidates = (
        signatures.groupBy("mark").agg(F.max("bid").alias("best")).checkpoint()
    )
    set_pivots = (
        salted_join(signatures, pivot_candidates, ["mark"])
        .groupBy("set_id")
        .agg(F.max("best")["set_id"].alias("pivot"))
        .checkpoint()
    )
    hot_pivots = (
        set_pivots.groupBy("pivot")
        .count()
        .filter(col("count") > group_sets)
        .join(sets, col("pivot") == col("set_id"))
        .select("pivot", struct("doc_id", "size", "shared").alias("centre"))
        .checkpoint()
    )
    pivot_set = col("centre")
    matches_pivot = _meets_jaccard_threshold(
        F.size(array_intersect("shared", pivot_set["shared"])),
        col("size"),
        pivot_set["size"],
        percent,
    )
    bucketed_sets = (
        sets.select("set_id", "doc_id", "size", "shared")
        .join(
            salted_join(set_pivots, hot_pivots.hint("merge"), ["pivot"], "left").hint(
                "shuffle_hash"
            ),
            "set_id",
        )
        .withColumn(
            "settled_by",
            when(
                lit(settle) & pivot_set.isNotNull() & matches_pivot, pivot_set["doc_id"]
            ),
        )
        .withColumn(
            "shelf",
            struct(
                "pivot",
                when(pivot_set.isNotNull(), col("size")).alias("size"),
                "settled_by",
            ),
        )
        .drop("pivot", "centre")
        .checkpoint()
    )
    oversized_buckets = (
        bucketed_sets.groupBy("shelf")
        .agg(ceil(count("*") / group_sets).alias("pieces"))
        .filter(col("pieces") > 1)
        .checkpoint()
    )
    has_hot_pivot = col("shelf.size").isNotNull()
    salt = pmod(xxhash64("doc_id"), coalesce("pieces", lit(1)))
    is_connected = col("settled_by").isNotNull()
    return (
        bucketed_sets.filter(has_hot_pivot)
        .join(oversized_buckets, "shelf", "left")
        .unionByName(bucketed_sets.filter(~has_hot_pivot), allowMissingColumns=True)
        .withColumns(
            {
                "group": struct(
                    "shelf.*", when(is_connected, 0).otherwise(salt).alias("number")
                ),
                "part": when(is_connected, salt).otherwise(0),
                "parts": coalesce(when(is_connected, col("pieces")), lit(1)),
            }
        )
        .drop("shelf", "pieces")
    )


def _find_similar_sets(sets: DataFrame, percent: int) -> DataFrame:
    """For each set and candidate ``group``, return its ``partners``: matching members of equal or smaller size."""
    size, n_shared = col("size"), F.size("shared")
    # The smaller set of a matching pair needs at least the overlap required between two sets of its size.
    members = sets.filter(_meets_jaccard_threshold(n_shared, size, size, percent))
    matrix = (
        members.groupBy("group", "part")
        .agg(
            collect_list(struct("doc_id", "size", "shared")).alias("members"),
            F.min("size").alias("least_size"),
        )
        .withColumn("union", array_distinct(flatten("members.shared")))
        .checkpoint()
    )

    # Prefix filtering: probe the sparse matrix by its rarest shingles. Two sets that overlap in n shingles
    # must share one before the last n - 1 of each, so groups without a prefix match cannot meet the threshold.
    def explode_prefix(min_overlap: Column) -> Column:
        return explode(
            F.slice("shared", 1, (n_shared - floor(min_overlap) + 1).cast("int"))
        ).alias("shingle")

    prefix_index = (
        members.select(
            "group",
            "parts",
            "size",
            explode_prefix(2 * percent * size / (100 + percent)),
        )
        .groupBy("shingle", "group", "parts")
        .agg(F.min("size").alias("least_size"))
        .checkpoint()
    )
    probes = sets.select(
        "set_id",
        "size",
        "settled_by",
        n_shared.alias("n_shared"),
        explode_prefix(percent * size / 100),
    )
    is_connected = coalesce(col("settled_by") == col("group.settled_by"), lit(False))
    min_size = col("least_size")
    candidate_groups = (
        probes.join(prefix_index.hint("merge"), "shingle")
        .filter(
            ~is_connected
            & (min_size <= size)
            & _meets_jaccard_threshold(col("n_shared"), size, min_size, percent)
        )
        .select("set_id", "group", "parts")
        .distinct()
        .select(
            "set_id", "group", explode(sequence(lit(0), col("parts") - 1)).alias("part")
        )
    )

    def is_match(member: Column) -> Column:
        is_smaller = (member["size"] < size) | (
            (member["size"] == size) & (member["doc_id"] < col("doc_id"))
        )
        overlap = F.size(array_intersect("shared", member["shared"]))
        return is_smaller & _meets_jaccard_threshold(
            overlap, size, member["size"], percent
        )

    return (
        sets.select("set_id", "doc_id", "size", "shared")
        .join(candidate_groups.hint("shuffle_hash"), "set_id")
        .join(matrix.hint("merge"), ["group", "part"])
        .filter(
            _meets_jaccard_threshold(
                F.size(array_intersect("shared", "union")), size, min_size, percent
            )
        )
        .select(
            "doc_id",
            "size",
            "shared",
            "group",
            F.filter("members", is_match).alias("partners"),
        )
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given edges ``doc_id, other_id``, map each non-root ``node`` to its ``root``, the minimum id in its component.

    Each iteration shortcuts a node's edge to its smallest neighbour by one hop, and rewires every other edge
    to the smallest neighbours of its endpoints (Liu and Tarjan, 2019). The iteration count is roughly
    logarithmic in the component diameter, and no node's adjacency list is ever collected in one place.
    """
    ensure_checkpoint_dir(pairs.sparkSession)
    id_cols = ("doc_id", "other_id")
    edges = (
        pairs.select(greatest(*id_cols).alias("node"), least(*id_cols).alias("root"))
        .distinct()
        .checkpoint()
    )
    while True:
        min_neighbours = (
            edges.groupBy("node").agg(F.min("root").alias("smallest")).checkpoint()
        )
        new_src = when(col("root") == col("smallest"), col("node")).otherwise(
            col("smallest")
        )
        new_dst = coalesce("beyond", "root")
        edges = (
            edges.join(min_neighbours, "node")
            .join(min_neighbours.toDF("root", "beyond"), "root", "left")
            .filter(new_src != new_dst)
            .select(
                greatest(new_src, new_dst).alias("node"),
                least(new_src, new_dst).alias("root"),
                ((new_src != col("node")) | (new_dst != col("root"))).alias("moved"),
            )
            .groupBy("node", "root")
            .agg(bool_or("moved").alias("moved"))
            .checkpoint()
        )
        if not edges.agg(bool_or("moved")).first()[0]:
            return edges.drop("moved")


def _deduplicate_sets(
    docs: DataFrame, width: int, percent: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's set ``digest``, the representative ``node`` per digest, and the ranked candidate sets."""
    ensure_checkpoint_dir(docs.sparkSession)
    set_default_arrow_batch_size(docs.sparkSession)
    texts = repartition_if_small(
        docs.select(col("doc_id").cast("bigint"), col("text").cast("binary"))
    )

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, sets, digests in _iter_shingle_sets(batches, width):
            sizes = [len(shingle_set) for shingle_set in sets]
            columns = {
                "doc_id": doc_ids,
                "n_shingles": sizes,
                "digest": digests,
                "holder": _digests_to_owner_ids(digests),
            }
            yield pa.record_batch(columns)

    doc_digests = (
        texts.mapInArrow(
            compute_digests,
            "doc_id bigint, n_shingles bigint, digest binary, holder bigint",
        )
        .checkpoint()
        .withColumn("takes_part", col("doc_id").isNotNull() & (col("n_shingles") > 0))
    )
    distinct_sets = (
        doc_digests.filter(col("takes_part"))
        .groupBy("digest", "holder", "n_shingles")
        .agg(F.min("doc_id").alias("node"))
        .checkpoint()
    )

    total_shingles = distinct_sets.agg(zeroifnull(F.sum("n_shingles"))).first()[0]
    # If two sets collide on the same holder, their counts are combined, so neither is pruned.
    n_private = when(
        count("*").over(Window.partitionBy("holder")) == 1, col("n_private")
    )
    candidate_ids = (
        distinct_sets.join(
            _count_private_shingles(texts, total_shingles, width, percent),
            "holder",
            "left",
        )
        .withColumn("n_private", zeroifnull(n_private))
        .filter(100 * col("n_private") <= (100 - percent) * col("n_shingles"))
        .select(col("node").alias("doc_id"))
    )
    sets = _build_ranked_sets(
        texts.join(materialise_ids(candidate_ids), "doc_id", "left_semi"),
        width,
        percent,
    )
    return doc_digests, distinct_sets, sets


def jaccard_join(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    group_sets: int = SETS_PER_GROUP,
) -> tuple[DataFrame, DataFrame]:
    """Return the full self-join as exact-duplicate group membership and the matching pairs between those groups.

    The first DataFrame maps each row's ``doc_id`` to its ``representative``: the minimum id with the same set.
    The second has ``doc_id``, a greater ``other_id`` and ``similarity`` for each matching pair of representatives.
    A cluster of n near duplicates produces up to n * (n - 1) / 2 pairs, so to deduplicate use
    ``near_duplicate_components``, which also documents the matching rules. A row with a null id or no words is its
    own representative and has no matches. Rows with the same id share their matches, keeping the highest similarity.
    """
    doc_digests, distinct_sets, sets = _deduplicate_sets(docs, width, percent)
    representative = (
        when(col("takes_part"), col("node"))
        .otherwise(col("doc_id"))
        .alias("representative")
    )
    members = doc_digests.join(
        distinct_sets.select("digest", "node"), "digest", "left"
    ).select("doc_id", representative)

    id_cols = ("doc_id", "partner.doc_id")
    overlap = F.size(array_intersect("shared", "partner.shared"))
    pairs = (
        _find_similar_sets(
            _partition_sets(sets, percent, group_sets, settle=False), percent
        )
        .withColumn("partner", explode_outer("partners"))
        .filter(col("doc_id") != col("partner.doc_id"))
        .groupBy(least(*id_cols).alias("doc_id"), greatest(*id_cols).alias("other_id"))
        .agg(
            F.max(overlap / (col("size") + col("partner.size") - overlap)).alias(
                "similarity"
            )
        )
    )
    return members, pairs


def near_duplicate_components(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    group_sets: int = SETS_PER_GROUP,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Text is split on ASCII whitespace, with A to Z lowercased. A document's set holds its distinct shingles
    of ``width`` words, or one shingle of all its words if it is shorter. Two documents match when their sets have
    a Jaccard similarity of at least ``percent`` / 100. Text that is null or has no words never matches.
    Rows with a null id are excluded from matching and get a null component; rows with words and the same id share
    a component. Long texts are not truncated. Other columns are ignored, and empty input returns no rows.
    """
    doc_digests, distinct_sets, sets = _deduplicate_sets(docs, width, percent)
    grouped_sets = _partition_sets(sets, percent, group_sets, settle=True)
    # One edge is enough for a group whose members are already connected through their pivot.
    partner_ids = col("partners.doc_id")
    required_ids = when(col("group.settled_by").isNull(), partner_ids).otherwise(
        F.slice(partner_ids, 1, 1)
    )
    edges = (
        _find_similar_sets(grouped_sets, percent)
        .select("doc_id", explode_outer(required_ids).alias("other_id"))
        .unionByName(grouped_sets.select("doc_id", col("settled_by").alias("other_id")))
        .filter(col("doc_id") != col("other_id"))
    )

    roots = connected_components(edges)
    components = distinct_sets.join(roots, "node", "left").select(
        "digest", coalesce("root", "node").alias("root")
    )
    component_id = (
        when(col("takes_part"), col("root"))
        .otherwise(col("doc_id"))
        .alias("component_id")
    )
    return doc_digests.join(components, "digest", "left").select(
        "doc_id", "n_shingles", component_id
    )


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate component of each document in ``data_dir``."""
    return near_duplicate_components(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
