"""Test caption and subtitle file generation on hand-written rows."""

from pathlib import Path

from tallyglass.operators.transcripts import (
    caption_context,
    split_captions,
    get_latest_subtitle_folder,
    transcript_windows,
    write_subtitles,
)
from tests.support import assert_rows_equal, write_data_dir, table

TIMED_TEXT_SCHEMA = (
    "rec_id bigint, seq bigint, start_s double, end_s double, text string"
)
EIGHT_WORD_TEXT = "a b\xa0c\td  e\nf g h"


def test_splits_only_segments_exceeding_both_word_and_duration_limits(spark):
    segments_df = table(
        spark,
        TIMED_TEXT_SCHEMA,
        [
            (1, 0, 0.0, 4.0, EIGHT_WORD_TEXT),
            (1, 0, 0.0, 4.0, EIGHT_WORD_TEXT),
            (1, 1, 4.0, 7.0, EIGHT_WORD_TEXT),
            (1, 2, 7.0, 20.0, "a b c d e f g"),
            (1, 3, 1.0, 1.0, " "),
            (1, 4, 0.0, 9.0, ""),
            (1, 5, 0.0, 9.0, None),
        ],
    )
    assert_rows_equal(
        split_captions(segments_df),
        [
            (1, 0, 0, 0.0, 2.0, "a b c d e"),
            (1, 0, 1, 2.0, 4.0, "f g h"),
            (1, 1, 0, 4.0, 7.0, EIGHT_WORD_TEXT),
            (1, 2, 0, 7.0, 20.0, "a b c d e f g"),
            (1, 3, 0, 1.0, 1.0, " "),
        ],
    )


def test_subtitle_files_match_result_and_replace_previous_version(spark, tmp_path):
    write_subtitles(
        spark,
        table(spark, TIMED_TEXT_SCHEMA, [(1, 0, 0.0, 1.0, "old " * 99)]),
        str(tmp_path),
    )
    segments_df = table(
        spark,
        TIMED_TEXT_SCHEMA,
        [(1, 7, 0.5, 1.001, "größer"), (1, 2, 3661.2567, 360000.0, "two\nlines")],
    )
    srt = "1\n01:01:01,256 --> 100:00:00,000\ntwo\nlines\n\n2\n00:00:00,500 --> 00:00:01,000\ngrößer\n\n"
    assert_rows_equal(write_subtitles(spark, segments_df, str(tmp_path)), [(1, 2, srt)])
    assert read_current_files(spark, tmp_path) == {"1.srt": srt.encode()}


def read_current_files(spark, output_dir):
    latest_dir = Path(
        get_latest_subtitle_folder(spark, str(output_dir)).removeprefix("file:")
    )
    return {file.name: file.read_bytes() for file in latest_dir.glob("*")}


def test_drops_subtitles_for_empty_or_removed_recordings(spark, tmp_path):
    write_subtitles(
        spark,
        table(
            spark,
            TIMED_TEXT_SCHEMA,
            [(rec_id, 0, 0.0, 1.0, "old") for rec_id in (1, 3)],
        ),
        str(tmp_path),
    )
    assert read_current_files(spark, tmp_path).keys() == {"1.srt", "3.srt"}
    empty_text_df = table(
        spark, TIMED_TEXT_SCHEMA, [(1, 0, 0.0, 1.0, ""), (2, 0, 0.0, 1.0, "")]
    )
    assert_rows_equal(write_subtitles(spark, empty_text_df, str(tmp_path)), [])
    assert read_current_files(spark, tmp_path) == {}


def test_long_recording_preserves_caption_order_in_file_and_result(
    spark, tmp_path, either_plan
):
    segments_df = table(
        spark, TIMED_TEXT_SCHEMA, [(1, -i, 0.0, 1.0, str(-i)) for i in range(3000)]
    )
    srt = write_subtitles(spark, segments_df, str(tmp_path)).first().srt
    assert read_current_files(spark, tmp_path) == {"1.srt": srt.encode()}
    assert list(map(int, srt.splitlines()[2::4])) == list(range(-2999, 1))


def test_caption_context_spans_blocks_but_not_recordings(spark, tmp_path, either_plan):
    rows = [(1, seq, 0.0, 1.0, str(seq)) for seq in range(40)] + [
        (2, 0, 0.0, 1.0, "alone")
    ]
    assert_rows_equal(
        caption_context(
            spark,
            write_data_dir(tmp_path, transcript_segments=(TIMED_TEXT_SCHEMA, rows)),
        ),
        [
            (1, 1, "Current: 0\nNext: 1\n"),
            *[
                (1, seq + 1, f"Previous: {seq - 1}\nCurrent: {seq}\nNext: {seq + 1}\n")
                for seq in range(1, 39)
            ],
            (1, 40, "Previous: 38\nCurrent: 39\n"),
            (2, 1, "Current: alone\n"),
        ],
    )


def test_windows_truncate_duration_to_whole_seconds_unless_keep_tail(spark, tmp_path):
    words = [
        (5.0, "b"),
        (5.0, "b"),
        (4.999, "a"),
        (10.2, "tail"),
        (None, "x"),
        (1.0, ""),
        None,
    ]
    schema = "rec_id bigint, seq bigint, duration_s double, words array<struct<t: double, word: string>>"
    input_dir = write_data_dir(
        tmp_path, transcript_segments=(schema, [(1, 0, 10.5, words)] * 2)
    )
    expected = [(1, 0, 5, "a", 1), (1, 5, 10, "b b", 2)]
    assert_rows_equal(transcript_windows(spark, input_dir), expected)
    assert_rows_equal(
        transcript_windows(spark, input_dir, keep_tail=True),
        [*expected, (1, 10, 15, "tail", 1)],
    )
