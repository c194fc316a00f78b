"""Test event-time closing of payment windows across stops and restarts."""

from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tallyglass.sources.schemas import CARD_AUTHS_SCHEMA
from tallyglass.sources.storage import list_active_deltas
from tallyglass.streaming import windows
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    timestamp_at,
    load_job_sql,
    write_rows,
)


def timestamp_at_minute(minute):
    """Return a timestamp at the given minute of the day DST starts in the test session's time zone."""
    return timestamp_at(days=67, minutes=minute)


def test_window_is_published_once_and_late_payments_emit_corrections(
    spark, tmp_path, monkeypatch
):
    output_dir = f"{tmp_path}/output"
    original_store_batch = windows._store_batch

    def deliver(*payments):
        """Stream payments of 2.50, each given as (auth ID, processor type, event minute, received minute)."""
        rows = [
            {
                "auth_id": auth_id,
                "processor_type": processor_type,
                "auth_ts": timestamp_at_minute(event_minute),
                "received_ts": timestamp_at_minute(received_minute),
            }
            | {"approval_status": "approved", "amount": Decimal("2.50")}
            for auth_id, processor_type, event_minute, received_minute in payments
        ]
        if rows:
            write_rows(
                tmp_path / "inbox" / f"{payments[0][0]}.parquet",
                CARD_AUTHS_SCHEMA,
                rows,
            )
        windows.publish_closed_windows(
            spark, f"{tmp_path}/inbox", output_dir, slide="1 hour"
        ).awaitTermination()
        return windows.read_window_outcomes(spark, output_dir)

    def make_window_row(hour, processor_type, auth_count, kind):
        return (
            timestamp_at_minute(60 * hour),
            processor_type,
            timestamp_at_minute(60 * hour + 60),
            auth_count,
            auth_count,
            auth_count * Decimal("2.50"),
            kind,
        )

    def store_then_fail(*args):
        original_store_batch(*args)
        raise RuntimeError("lost")

    # Payment 3 is dated days in the future and must not close any window. Payment 4 is late, but its window is still open.
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(windows, "_store_batch", store_then_fail)
        deliver(
            (1, "a", 0, 60),
            (1, "a", 0, 60),
            (2, "a", 150, 150),
            (3, "a", 6000, 150),
            (4, None, 70, 150),
        )
    stable_rows = [
        make_window_row(0, "a", 1, "closed"),
        make_window_row(100, "a", 1, "open"),
    ]
    assert_rows_equal(
        deliver(),
        [
            *stable_rows,
            make_window_row(1, None, 1, "open"),
            make_window_row(2, "a", 1, "open"),
        ],
    )

    # Payment 5 was received on time but delivered late, 6 is exactly at the lateness threshold, and 1 and 2 are duplicates.
    actual_df = deliver(
        (5, "a", 10, 10),
        (6, "b", 90, 150),
        (1, "a", 0, 60),
        (2, "a", 150, 150),
        (7, "a", 241, 241),
    )
    stable_rows += [
        make_window_row(0, "a", 2, "correction"),
        make_window_row(1, None, 1, "correction"),
        make_window_row(1, "b", 1, "closed"),
    ]
    assert_rows_equal(
        actual_df,
        [
            *stable_rows,
            make_window_row(2, "a", 1, "closed"),
            make_window_row(4, "a", 1, "open"),
        ],
    )
    published_df = spark.read.parquet(
        *list_active_deltas(spark, f"{output_dir}/published")
    )
    assert_rows_equal(published_df.drop("batch"), actual_df.filter("kind != 'open'"))


def test_results_are_independent_of_batch_size(spark, small_data_dir, tmp_path):
    file_size = (
        spark.read.format("binaryFile")
        .load(f"{small_data_dir}/card_auths.parquet")
        .select("length")
        .first()[0]
    )
    actual_df = windows.stream_window_closing(
        spark, small_data_dir, str(tmp_path), batch_bytes=file_size // 2 + 1
    )
    assert_matches_sql(
        actual_df, load_job_sql(windows.stream_window_closing), small_data_dir
    )
    assert len(list(tmp_path.glob("replay/arrived/*"))) == 2
    assert {row.kind for row in actual_df.select("kind").distinct().collect()} == {
        "closed",
        "correction",
        "open",
    }
