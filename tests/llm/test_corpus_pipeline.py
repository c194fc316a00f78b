"""Test the corpus pipeline, where each stage reads the previous one's output. All texts and the card number are synthetic."""

from pathlib import Path
from urllib.parse import urlsplit

import pytest

import corpus_pipeline
from tallyglass.llm.pseudonyms import SECRET_CONFIG_KEY
from tests.llm.conftest import make_documents_df, generate_text
from tests.support import write_data_dir, settings


def run_on(spark, input_dir, rows):
    write_data_dir(
        input_dir,
        benchmark=("item_id bigint, text string", [(1, generate_text(900, 30))]),
    )
    make_documents_df(spark, rows).write.parquet(str(input_dir / "documents.parquet"))
    with settings(spark, {SECRET_CONFIG_KEY: "made-up key"}):
        return corpus_pipeline.run_pipeline(spark, str(input_dir))


def test_each_stage_removes_only_targeted_content(spark, tmp_path, odd_rows):
    clean_rows = [(i, generate_text(i, 120)) for i in range(100, 170)]
    dirty_rows = [
        (200, generate_text(200, 120).replace(" ", "### ")),
        (201, generate_text(100, 120)),
        (202, generate_text(101, 118)),
        (203, f"{generate_text(203, 100)} {generate_text(900, 20)}"),
        (204, f"{generate_text(204, 120)} 4111111111111111"),
    ]
    layout = run_on(spark, tmp_path, clean_rows + dirty_rows + odd_rows)
    output_dir = Path(urlsplit(layout.inputFiles()[0]).path).parents[1]
    stage_outputs = [
        spark.read.parquet(str(output_dir / name)).collect()
        for name, _ in corpus_pipeline.PIPELINE_STAGES[:-1]
    ]

    expected_ids = sorted([-(2**62), 6, 9, *range(100, 170), 204])
    assert [sorted(row.doc_id for row in rows) for rows in stage_outputs] == [
        sorted([*expected_ids, 6, 7, 7, 201, 202, 203]),
        sorted([*expected_ids, 203]),
        expected_ids,
        expected_ids,
    ]
    assert all(
        tuple(rows[0].asDict()) == corpus_pipeline.COLUMNS for rows in stage_outputs
    )
    assert {
        doc_id
        for doc_id, _ in {row[:2] for row in stage_outputs[3]}
        - {row[:2] for row in stage_outputs[2]}
    } == {204}
    assert sorted({row.doc_id for row in layout.collect()}) == expected_ids


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("quality_rules", [None, None, 1, 2, 3, 4, 5, 8, 10, 11, 2**62]),
        ("near_duplicates", [None, None, 5, 6, 7, 7]),
        ("decontamination", [None, None, 6, 6]),
        ("pii", []),
        ("packing", []),
    ],
)
def test_isolated_stage_handles_edge_cases_and_empty_input(
    spark, tmp_path, odd_rows, name, dropped
):
    input_dir = write_data_dir(
        tmp_path, benchmark=("item_id bigint, text string", [(1, generate_text(2, 30))])
    )
    stage = dict(corpus_pipeline.PIPELINE_STAGES)[name]
    with settings(spark, {SECRET_CONFIG_KEY: "made-up key"}):
        result, empty_result = (
            stage(spark, make_documents_df(spark, rows), input_dir)
            for rows in (odd_rows, [])
        )
    retained_ids = [
        row.doc_id for row in result.collect() if name != "packing" or row.piece == 0
    ]
    assert sorted(retained_ids + dropped, key=str) == sorted(
        (doc_id for doc_id, _ in odd_rows), key=str
    )
    assert name == "packing" or tuple(result.columns) == corpus_pipeline.COLUMNS
    assert empty_result.count() == 0


def test_no_documents(spark, tmp_path):
    assert run_on(spark, tmp_path, []).count() == 0
