"""Tests for the command-line interface."""

import pytest
from pyspark.sql.functions import col

from tallyglass.__main__ import build_parser, find_jobs, main
from tallyglass.sources.schemas import CARD_AUTHS_SCHEMA
from tests.support import timestamp_at, write_rows


def test_help_lists_all_jobs():
    help_text = build_parser().format_help()
    assert len(find_jobs()) > 100 and all(
        name.replace("_", "-") in help_text for name in find_jobs()
    )


def test_options_match_job_signature():
    parse_args = build_parser().parse_args
    assert (
        parse_args(["ingest-scrapes", "in/", "out/", "--multi-line"]).multi_line is True
    )
    assert parse_args(["memory-index-lists", "in/", "--lists", "8"]).lists == 8
    assert parse_args(["merchant-site-report", "in/", "--urls", "a", "b"]).urls == [
        "a",
        "b",
    ]


def test_writes_query_result(spark, small_data_dir, tmp_path):
    main(["schema-diff", small_data_dir, "--result", str(tmp_path)])
    assert (
        spark.read.parquet(str(tmp_path))
        .filter(col("status") == "type_differs")
        .count()
        == 4
    )
    with pytest.raises(SystemExit):
        main(["nothing", small_data_dir])


def test_streaming_job_runs_to_completion(spark, small_data_dir, tmp_path):
    main(
        [
            "consume-topic",
            f"{small_data_dir}/topic_records.*",
            "ops-notes",
            "group",
            str(tmp_path),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "group" / "ops-notes" / "records")).count()
        > 0
    )


def test_dataframe_argument_is_loaded_from_path(spark, small_data_dir, tmp_path):
    main(
        [
            "write-subtitles",
            f"{small_data_dir}/transcript_segments.parquet",
            str(tmp_path),
        ]
    )
    assert list(tmp_path.glob("*/srt/*.srt"))


def test_result_cannot_overwrite_input(spark, tmp_path):
    input_path = tmp_path / "card_auths.parquet" / "part-0.parquet"
    write_rows(input_path, CARD_AUTHS_SCHEMA, [(1, timestamp_at(), timestamp_at())])
    with pytest.raises(ValueError, match="of its own"):
        main(["top-findings", str(tmp_path), "--result", f"{input_path.parent}/"])
    assert input_path.exists()
