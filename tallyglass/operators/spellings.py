"""Cluster similarly spelled names using an edit-distance similarity join over a segment index.

If two strings are within edit distance d and the shorter is split into d + 1 segments, at least one segment appears
unchanged in the longer, near its original position (Li, Deng, Wang and Feng, 2011). Only strings that share a
segment therefore need to be compared.

Common segments such as " running shoe" produce hot buckets. Removing the shared segment leaves remainders that are
still within edit distance d, so hot buckets are split recursively by the segments of those remainders.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    left,
    levenshtein,
    lit,
    lower,
    pmod,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from tallyglass.functions.text import normalise_whitespace
from tallyglass.operators.merchants import scrape_outcome
from tallyglass.plans.components import find_component_roots
from tallyglass.plans.skew import hot_key_salts, salted_join
from tallyglass.sources.storage import new_scratch_path, write_version

MOST_EDITS, LENGTH_PER_EDIT = 2, 5
# A segment bucket is hot if it would generate more than this many pairs per string in it.
PAIRS_PER_TEXT = 64
MAX_SPLITS = 3
# Indexed strings per task for buckets that are still hot after splitting.
TEXTS_PER_TASK = 256


def _explode_segment_buckets(entries: DataFrame) -> DataFrame:
    """Explode entries into one row per candidate segment, with its ``bucket`` and the remaining text as ``rest``.

    Each entry is either an index entry or a probe against indexed strings of a given ``length``. The shift of the
    first unchanged segment is bounded by the edits before it, and the edits after it must cover the remaining
    length difference.
    """
    edits = col("edits")
    segment = col("segment")
    length = col("length")
    start, end = (
        floor(index * length / (edits + 1)).cast("int")
        for index in (segment, segment + 1)
    )
    len_diff = F.length("rest") - length
    shifts = sequence(
        greatest(-segment, len_diff - (edits - segment)),
        least(segment, len_diff + (edits - segment)),
    )
    offset = start + col("shift")
    return (
        entries.withColumn("segment", explode(sequence(lit(0), edits)))
        .withColumn(
            "shift", explode(when(col("probes"), shifts).otherwise(array(lit(0))))
        )
        .select(
            "text",
            "probes",
            "edits",
            xxhash64(
                "bucket", length, segment, substr("rest", offset + 1, end - start)
            ).alias("bucket"),
            concat(
                left("rest", offset), substr("rest", offset + end - start + 1)
            ).alias("rest"),
            (length - (end - start)).alias("length"),
        )
    )


def generate_candidate_pairs(
    texts: DataFrame, pairs_per_text: int = PAIRS_PER_TEXT
) -> DataFrame:
    """Return candidate (``shorter``, ``longer``) pairs of distinct ``text`` values.

    The result is a superset of the pairs whose edit distance is within their ``edits`` threshold.
    """
    scratch_path = new_scratch_path(texts.sparkSession, "segments")
    text_length = F.length("text")

    def build_entry(length: Column, is_probe: bool) -> Column:
        edits = least(lit(MOST_EDITS), floor(length / LENGTH_PER_EDIT).cast("int"))
        return struct(
            length.alias("length"), edits.alias("edits"), lit(is_probe).alias("probes")
        )

    entry_structs = array(
        build_entry(text_length, False),
        *[build_entry(text_length - delta, True) for delta in range(MOST_EDITS + 1)],
    )
    entries = texts.select(
        "text", col("text").alias("rest"), lit(0).alias("bucket"), inline(entry_structs)
    ).filter(col("edits") >= greatest(text_length - col("length"), lit(1)))

    index_count = col("indexed")
    probe_count = col("probing")
    final_dfs = []
    for depth in range(MAX_SPLITS + 1):
        entries = write_version(_explode_segment_buckets(entries), scratch_path)
        bucket_sizes = (
            entries.groupBy("bucket")
            .agg(
                count_if(~col("probes")).alias("indexed"),
                count_if("probes").alias("probing"),
            )
            .filter((index_count > 0) & (probe_count > 1))
        )
        entries_with_sizes = write_version(
            salted_join(entries, bucket_sizes, ["bucket"]), scratch_path
        )
        is_hot = index_count.cast("double") * probe_count > pairs_per_text * (
            index_count + probe_count
        )
        should_split = is_hot & (col("length") > col("edits")) & lit(depth < MAX_SPLITS)
        final_dfs.append(entries_with_sizes.filter(~should_split))
        if (entries := entries_with_sizes.filter(should_split)).isEmpty():
            break

    bucketed = reduce(DataFrame.union, final_dfs)
    num_salts = ceil(index_count / TEXTS_PER_TASK)
    shorter = bucketed.filter(~col("probes")).select(
        "bucket", pmod(xxhash64("text"), num_salts), "text", "edits"
    )
    longer = bucketed.filter("probes").select(
        "bucket", explode(sequence(lit(0), num_salts - 1)), "text"
    )
    return (
        shorter.toDF("bucket", "part", "shorter", "edits")
        .join(longer.toDF("bucket", "part", "longer").hint("merge"), ["bucket", "part"])
        .filter(
            (F.length("shorter") < F.length("longer"))
            | (col("shorter") < col("longer"))
        )
        .select("shorter", "longer", "edits")
    )


def find_similar_texts(
    texts: DataFrame, pairs_per_text: int = PAIRS_PER_TEXT
) -> DataFrame:
    """Return the pairs of distinct ``text`` values within the edit-distance threshold.

    The threshold is one edit per five code points of the shorter string, capped at two.
    """
    is_similar = levenshtein("shorter", "longer", MOST_EDITS).between(0, col("edits"))
    return (
        generate_candidate_pairs(texts, pairs_per_text)
        .filter(is_similar)
        .select("shorter", "longer")
        .distinct()
    )


def cluster_names(listings: DataFrame) -> DataFrame:
    """Map each distinct ``name`` to its cluster's ``standard_name`` and its ``spellings`` and ``sites`` counts.

    A spelling is a lowercased, whitespace-normalised name, and a cluster is a connected component of similar
    spellings. The standard name is the cluster's spelling with the most distinct ``site`` values. Null and blank
    names are dropped.
    """
    scratch_path = new_scratch_path(listings.sparkSession, "names")
    normalised = (
        listings.select("name", "site")
        .distinct()
        .withColumn("text", normalise_whitespace(lower("name")))
    )
    normalised = write_version(normalised.filter(col("text").isNotNull()), scratch_path)
    spellings = write_version(
        normalised.groupBy("text").agg(count_distinct("site").alias("own_sites")),
        scratch_path,
    )

    roots = find_component_roots(find_similar_texts(spellings)).withColumnRenamed(
        "node", "text"
    )
    members = spellings.join(roots, "text", "left").withColumn(
        "root", coalesce("root", "text")
    )
    members = write_version(members, scratch_path)
    clustered_listings = salted_join(normalised, members, ["text"])
    standard_name = F.min(struct(-col("own_sites"), "text"))["text"]
    clusters = (
        members.groupBy("root")
        .agg(standard_name.alias("standard_name"), count("*").alias("spellings"))
        .join(
            clustered_listings.groupBy("root").agg(
                count_distinct("site").alias("sites")
            ),
            "root",
        )
    )
    salt, all_salts = hot_key_salts(members, ["root"])
    return (
        clustered_listings.select("name", "root")
        .distinct()
        .withColumn("salt", salt)
        .join(clusters.withColumn("salt", all_salts), ["root", "salt"])
        .select("name", "standard_name", "spellings", "sites")
    )


def product_name_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster similarly spelled product names across all shops and assign each cluster a standard name."""
    scrapes = spark.read.parquet(f"{data_dir}/scrapes.parquet").filter(
        scrape_outcome() == "accepted"
    )
    return cluster_names(
        scrapes.select("website_url", explode("result.products.name")).toDF(
            "site", "name"
        )
    )
