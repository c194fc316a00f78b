"""Test Merkle manifests against in-memory reference trees. All documents and data corruption are synthetic."""

import pytest
from pyspark.sql.functions import lit

from tallyglass.llm.manifests import (
    build_merkle_manifest,
    verify_documents,
    write_manifest,
)
from tests.llm import brute_force
from tests.support import assert_rows_equal, table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def documents(spark, rows):
    conflicting_columns = (
        "tree",
        "index",
        "digest",
        "leaf",
        "proof",
        "root",
        "number",
        "block",
    )
    return table(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        {name: lit(-1) for name in conflicting_columns}
    )


def make_source_documents(counts_by_source):
    sources = [
        source for source, count in counts_by_source.items() for _ in range(count)
    ]
    return [
        {
            "doc_id": i * 37 % 101 - 20,
            "text": f"text\n{i}",
            "lang": "en",
            "source": source,
            "n_chars": i,
        }
        for i, source in enumerate(sources)
    ]


@pytest.mark.parametrize("arity, split", [(2, False), (3, True), (5, False)])
def test_manifest_matches_reference_across_tree_shapes_and_edge_cases(
    spark, odd_rows, request, arity, split
):
    if split:
        request.getfixturevalue("tiny_tasks")
    rows = make_source_documents(
        {"": 1, "+": 2, "a": 3, "B": 4, "\uffff": 9, "𝄞": 10, "hot": 28}
    )
    rows += [{"doc_id": doc_id, "text": text} for doc_id, text in odd_rows]
    actual = [
        (
            *row[:2],
            row.leaf.hex(),
            row.subroot.hex(),
            row.root.hex(),
            [(a.hex(), b.hex()) for a, b in row.proof],
        )
        for row in build_merkle_manifest(documents(spark, rows), arity).collect()
    ]
    assert_rows_equal(
        actual,
        [
            (row["doc_id"], row.get("source"), *rest)
            for row, *rest in brute_force.build_manifest(rows, arity)
        ],
    )


def test_only_modified_missing_and_added_documents_fail_verification(spark, tmp_path):
    rows = make_source_documents({"a": 4, "b": 1})
    manifest = write_manifest(spark, documents(spark, rows), str(tmp_path / "manifest"))
    tampered_rows = [
        {**rows[0], "text": None},
        {**rows[1], "lang": "de"},
        *rows[3:],
        {"doc_id": 500, "text": "new"},
    ]
    leaves = {row["doc_id"]: brute_force.leaf_of(row) for row in tampered_rows}
    expected = [(500, None, False)] + [
        (
            doc_id,
            (
                bytes.fromhex(
                    brute_force.compute_root_from_proof(leaves[doc_id], proof)
                )
                if doc_id in leaves
                else None
            ),
            row in tampered_rows,
        )
        for row, _, _, _, proof in brute_force.build_manifest(rows, 2)
        for doc_id in [row["doc_id"]]
    ]
    result_df = verify_documents(spark, documents(spark, tampered_rows), manifest)
    assert_rows_equal(result_df.select("doc_id", "folded_root", "verified"), expected)


def test_single_leaf_is_root_and_empty_input_returns_no_rows(spark):
    (row,) = build_merkle_manifest(documents(spark, [(1, "x")])).collect()
    assert row.leaf == row.subroot == row.root and row.proof == []
    empty_df = documents(spark, [])
    assert_rows_equal(
        verify_documents(spark, empty_df, write_manifest(spark, empty_df)), []
    )
