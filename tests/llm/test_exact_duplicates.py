"""Test exact duplicate detection against a naive group-by on text. All inline texts are synthetic."""

import pytest

from tallyglass.llm.exact_duplicates import (
    ascii_lower,
    document_copies,
    find_exact_duplicates,
)
from tests.llm import brute_force
from tests.llm.conftest import make_documents_df, generate_text
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    load_job_sql,
)


def expected_duplicate_groups(rows, normalise, select_keep_id):
    texts = [normalise(text or "") for _, text in rows]
    expected = []
    for (doc_id, _), text in zip(rows, texts):
        ids = [
            other_id
            for (other_id, _), other_text in zip(rows, texts)
            if other_text == text
        ]
        keep_id = select_keep_id(
            (other_id for other_id in ids if other_id is not None), default=None
        )
        expected.append(
            (doc_id, keep_id, len(ids), doc_id == keep_id, brute_force.sha256_hex(text))
        )
    return expected


def test_corpus_duplicates_match_sql_without_python_udfs(spark, data_dir):
    actual = document_copies(spark, data_dir)
    assert not any(
        keyword in get_physical_plan(actual)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    assert (
        assert_matches_sql(actual, load_job_sql(document_copies), data_dir)
        > actual.where("kept").count()
    )


def test_handles_edge_cases_ascii_case_folding_and_hot_key(
    spark, odd_rows, either_plan
):
    rows = odd_rows + [(20, "É"), (21, "é"), (22, "Éa"), (23, "ÉA"), (24, "one ")]
    rows += [(doc_id, "Hot") for doc_id in range(30, 90)]
    actual = find_exact_duplicates(
        make_documents_df(spark, rows), ascii_lower, keep="largest"
    )
    assert_rows_equal(
        actual, expected_duplicate_groups(rows, brute_force.ascii_lower, max)
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, odd_rows, either_plan):
    rows = odd_rows + [
        (doc_id, generate_text(doc_id % 300, 5)) for doc_id in range(100, 500)
    ]
    assert_rows_equal(
        find_exact_duplicates(make_documents_df(spark, rows), hash_bytes=1),
        expected_duplicate_groups(rows, str, min),
    )


def test_handles_empty_table_and_rejects_invalid_keep_option(spark):
    assert_rows_equal(find_exact_duplicates(make_documents_df(spark, [])), [])
    with pytest.raises(ValueError):
        find_exact_duplicates(make_documents_df(spark, []), keep="any")
