"""Build and verify Merkle manifests: one root digest covering all rows, and a short inclusion proof per row.

Each source's rows are the leaves of a tree, and the roots of those trees are the leaves of a top-level tree. Given
a trusted top-level root, a single document can be verified from its proof without the rest of the dataset.

Each level is built by self-joining its nodes on the index of each sibling. A node's sibling digests form
its proof step, and the first node of each sibling group emits the parent. Proofs are assembled top-down,
so a long proof is shuffled only once per group of leaves. All join keys include the node index,
so a source that holds most of the dataset does not cause skew.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    bool_and,
    bool_or,
    call_function,
    coalesce,
    col,
    concat,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    sha2,
    struct,
    substr,
    unhex,
    when,
)

from tallyglass.functions.text import quoted
from tallyglass.plans.skew import hot_key_salts, with_running_totals
from tallyglass.sources.storage import new_scratch_path

MANIFEST_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# A proof lists the left and right sibling digests of each node on the path from leaf to root.
PROOF_TYPE = "array<struct<before binary, after binary>>"


def to_hex(digests: Column | str) -> Column:
    """Encode digests as lowercase hex. Digests are stored as bytes but displayed and hashed as hex."""
    return lower(F.hex(digests))


def leaf_digest(fields: Sequence[str] = MANIFEST_FIELDS) -> Column:
    """Return a row's SHA-256 digest, encoding each field as ``<byte length>:<text>``, or ``-`` if null."""
    values = [col(quoted(name)).cast("string") for name in fields]
    encoded = [
        coalesce(concat(octet_length(value).cast("string"), lit(":"), value), lit("-"))
        for value in values
    ]
    return unhex(sha2(concat(*encoded), 256))


def _parent_digest(*children: Column | str) -> Column:
    return unhex(sha2(to_hex(concat(*children)), 256))


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf digest and its inclusion proof."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: _parent_digest(step["before"], node, step["after"]),
    )


def _materialise(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back.

    Unlike a checkpoint, this gives accurate size statistics; a self-join's estimate would grow with every level.
    """
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _parent_index(arity: int) -> Column:
    return call_function("div", col("index"), lit(arity))


def _is_root() -> Column:
    return (col("index") == 0) & (length("after") == 0)


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add ``before`` and ``after`` columns with the concatenated digests of each node's left and right siblings."""
    index, offsets = col("index"), range(1, arity)
    slot = index % arity
    joined = nodes
    for offset in offsets:
        # Re-key each node to the sibling ``offset`` slots to its left, wrapping around within the group.
        shifted_index = (
            index.bitwiseXOR(1)
            if arity == 2
            else index - slot + pmod(slot - offset, lit(arity))
        )
        siblings = nodes.select(
            "tree",
            shifted_index.alias("index"),
            col("digest").alias(f"sibling_{offset}"),
        )
        joined = joined.join(siblings.hint("merge"), ["tree", "index"], "left")

    def concat_siblings(is_left: bool) -> Column:
        digests = [
            when((slot + offset >= arity) == is_left, col(f"sibling_{offset}"))
            for offset in offsets
        ]
        return concat(*[coalesce(digest, lit(b"")) for digest in digests])

    return joined.select(
        *nodes.columns,
        concat_siblings(True).alias("before"),
        concat_siblings(False).alias("after"),
    )


def _build_tree_levels(
    leaves: DataFrame, order_by: Sequence[str], arity: int, output_dir: str
) -> list[DataFrame]:
    """Build one Merkle tree per ``tree`` value from materialised leaves, and return its stored levels, leaves first."""
    max_width = leaves.groupBy("tree").count().agg(F.max("count")).first()[0] or 1
    numbered = with_running_totals(leaves, ["tree"], order_by, number=lit(1))
    nodes = _materialise(
        numbered.select(*leaves.columns, (col("number") - 1).alias("index")),
        f"{output_dir}/numbered",
    )
    levels = []
    while True:
        levels.append(
            _materialise(
                _with_siblings(nodes, arity), f"{output_dir}/level-{len(levels)}"
            )
        )
        if max_width == 1:
            return levels
        max_width = -(-max_width // arity)
        nodes = (
            levels[-1]
            .filter((col("index") % arity == 0) & ~_is_root())
            .select(
                "tree",
                _parent_index(arity).alias("index"),
                _parent_digest("digest", "after").alias("digest"),
            )
        )


def _get_roots(levels: Sequence[DataFrame]) -> DataFrame:
    """Return the root ``digest`` and ``height`` of each ``tree``."""
    roots_by_level = [
        level.filter(_is_root()).withColumn("height", lit(height))
        for height, level in enumerate(levels)
    ]
    return reduce(
        DataFrame.unionByName,
        [roots.select("tree", "digest", "height") for roots in roots_by_level],
    )


def _propagate_proofs(
    levels: Sequence[DataFrame], roots: DataFrame, arity: int
) -> DataFrame:
    """Build proofs top-down and return the leaves with their ``proof``.

    ``roots`` holds each tree's ``height``, its root's proof, and any other columns to propagate to the leaves.
    """
    inherited_cols = [name for name in roots.columns if name not in ("tree", "height")]
    extended_proof = when(_is_root(), col("proof")).otherwise(
        array_prepend("proof", struct("before", "after"))
    )
    nodes = None
    for height in reversed(range(len(levels))):
        # A root has no parent, so it inherits from a placeholder parent row at index 0.
        parents = roots.filter(col("height") == height).select(
            "tree", lit(0).cast("bigint").alias("parent"), *inherited_cols
        )
        if nodes is not None:
            parents = parents.unionByName(
                nodes.select("tree", col("index").alias("parent"), *inherited_cols)
            )
        children = levels[height].withColumn("parent", _parent_index(arity))
        nodes = children.join(parents.hint("merge"), ["tree", "parent"]).withColumn(
            "proof", extended_proof
        )
    return nodes


def build_merkle_manifest(
    docs: DataFrame, arity: int = 2, fields: Sequence[str] = MANIFEST_FIELDS
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``position`` in that source, ``leaf``, ``subroot``, ``root`` and ``proof``.

    Each source's leaves are sorted by ``doc_id``. Groups of ``arity`` nodes (the last may be smaller) are hashed
    into parents until only the source's ``subroot`` remains. The subroots, sorted by source in byte
    order, are combined into the ``root`` in the same way.

    Null and empty fields hash differently, and very long text is hashed in full. Null sources and ids sort
    first. Ties on id are broken by leaf digest, and duplicate rows each get their own position.
    Columns outside ``fields`` are not covered by the digest. Empty input returns no rows.
    """
    if arity < 2:
        raise ValueError("a run needs room for at least two nodes")
    scratch_dir = new_scratch_path(docs.sparkSession, "manifest")
    # A non-null key with the same sort order as ``source``.
    tree_key = coalesce(concat(lit("+"), "source"), lit(""))
    leaves = _materialise(
        docs.select(
            tree_key.alias("tree"), "doc_id", leaf_digest(fields).alias("digest")
        ),
        f"{scratch_dir}/leaves",
    )
    doc_levels = _build_tree_levels(
        leaves, ["doc_id", "digest"], arity, f"{scratch_dir}/documents"
    )

    subroots = (
        _get_roots(doc_levels)
        .toDF("subtree", "digest", "subheight")
        .withColumn("tree", lit(""))
    )
    source_levels = _build_tree_levels(
        _materialise(subroots, f"{scratch_dir}/subroots"),
        ["subtree"],
        arity,
        f"{scratch_dir}/sources",
    )

    root = (
        _get_roots(source_levels)
        .withColumnRenamed("digest", "root")
        .withColumn("proof", array().cast(PROOF_TYPE))
    )
    source_proofs = _propagate_proofs(source_levels, root, arity).select(
        "subtree", "subheight", "digest", "root", "proof"
    )
    source_proofs = _materialise(
        source_proofs.toDF("tree", "height", "subroot", "root", "proof"),
        f"{scratch_dir}/source-proofs",
    )
    return _propagate_proofs(doc_levels, source_proofs, arity).select(
        "doc_id",
        when(col("tree") != "", substr("tree", lit(2))).alias("source"),
        col("index").alias("position"),
        col("digest").alias("leaf"),
        "subroot",
        "root",
        "proof",
    )


def write_manifest(
    spark: SparkSession, docs: DataFrame, output: str | None = None, arity: int = 2
) -> DataFrame:
    """Write the manifest for ``docs`` to a new Parquet table and return it."""
    return _materialise(
        build_merkle_manifest(docs, arity),
        output or new_scratch_path(spark, "manifest"),
    )


def verify_documents(
    spark: SparkSession,
    docs: DataFrame,
    manifest: DataFrame,
    fields: Sequence[str] = MANIFEST_FIELDS,
) -> DataFrame:
    """Verify a copy of a dataset against its stored manifest.

    Each manifest row gets a ``folded_root``, recomputed from the document in ``docs`` and the stored proof, and
    is ``verified`` if that matches ``root``. Missing documents have a null ``folded_root``. An id found only in
    ``docs``, or duplicated there with different content, adds a row with a null ``leaf``. If several modified rows
    share an id, the one with the smallest leaf digest is used. Duplicate counts of unchanged rows are not checked.
    """
    manifest_leaves = manifest.select("doc_id", "leaf", lit(True).alias("is_listed"))
    unmatched = (
        manifest_leaves.unionByName(
            docs.select(
                "doc_id",
                leaf_digest(fields).alias("leaf"),
                lit(False).alias("is_listed"),
            )
        )
        .groupBy("doc_id", "leaf")
        .agg(
            bool_or("is_listed").alias("is_listed"),
            bool_and("is_listed").alias("is_lost"),
        )
        .filter(col("is_listed") == col("is_lost"))
    )
    unmatched = _materialise(unmatched, new_scratch_path(spark, "unpaired-leaves"))
    missing = unmatched.filter("is_lost").select(col("doc_id").alias("lost_id"), "leaf")
    unexpected = (
        unmatched.filter(~col("is_lost"))
        .groupBy("doc_id")
        .agg(F.min("leaf").alias("shown"))
    )
    same_id = col("lost_id").eqNullSafe(col("doc_id"))

    salt, all_salts = hot_key_salts(manifest, ["leaf"])
    changes = missing.join(unexpected.hint("merge"), same_id, "left").select(
        "leaf", "shown", lit(True).alias("differs")
    )
    actual_leaf = when(col("differs"), col("shown")).otherwise(col("leaf"))
    return (
        manifest.withColumn("salt", salt)
        .join(
            changes.withColumn("salt", all_salts).hint("shuffle_hash"),
            ["leaf", "salt"],
            "left",
        )
        .select(
            *manifest.columns,
            compute_root_from_proof(actual_leaf, col("proof")).alias("folded_root"),
        )
        .unionByName(
            unexpected.join(missing.hint("merge"), same_id, "left_anti").select(
                "doc_id"
            ),
            allowMissingColumns=True,
        )
        .withColumn("verified", coalesce(col("folded_root") == col("root"), lit(False)))
    )
