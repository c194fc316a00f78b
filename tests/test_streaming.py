"""Test that streaming jobs match batch results regardless of micro-batch boundaries, stops and restarts."""

import json
from collections.abc import Callable
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter
from tallyglass.sources.schemas import CARD_AUTHS_SCHEMA, TOPIC_RECORDS_SCHEMA
from tallyglass.sources.storage import get_latest_partition_paths
from tallyglass.streaming import payments, topics
from tallyglass.streaming.topics import from_kafka, parse_events
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    timestamp_at,
    run_sql,
    load_job_sql,
    table,
    write_rows,
)

TOPIC = "auth-events"


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return str(tmp_path / "inbox")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def deliver_with_a_crash(monkeypatch, data_dir, inbox):
    """Deliver a table in two overlapping batches, crash between writing and committing the second, then restart."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, write_batch):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise RuntimeError("lost")

        return original_foreach_batch(writer, write_then_fail)

    def deliver(
        table_name: str, sort_column: str, job: Callable, direction: str = "ascending"
    ) -> None:
        rows = pq.read_table(f"{data_dir}/{table_name}.parquet")
        rows = rows.sort_by(
            [(sort_column, direction), (rows.column_names[0], "ascending")]
        )
        midpoint = len(rows) // 2
        pq.write_table(rows[:midpoint], f"{inbox}/first.parquet")
        job().awaitTermination()
        pq.write_table(rows[midpoint - 50 :], f"{inbox}/second.parquet")
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            job().awaitTermination()
        job().awaitTermination()

    return deliver


def test_existing_consumer_group_resumes_and_new_group_starts_from_earliest_offset(
    spark, data_dir, inbox, output, deliver_with_a_crash
):
    job = partial(topics.consume_topic, spark, inbox, TOPIC, "old", output)
    deliver_with_a_crash("topic_records", "msg_value", job)
    topics.consume_topic(spark, inbox, TOPIC, "new", output).awaitTermination()
    for group in ("old", "new"):
        received_df = spark.read.parquet(f"{output}/{group}/{TOPIC}/records")
        assert_matches_sql(received_df, load_job_sql(topics.topic_consume), data_dir)


def test_restarted_publisher_sends_each_row_exactly_once(
    spark, data_dir, inbox, output
):
    rows = pq.read_table(f"{data_dir}/card_auths.parquet")
    broker = f"{output}/broker"
    for i, batch in enumerate((rows[:4000], rows[4000:], rows[:0])):
        pq.write_table(batch, f"{inbox}/{i}.parquet")
        topics.publish_auths(
            spark, inbox, broker, TOPIC, f"{output}/checkpoint"
        ).awaitTermination()
    topics.consume_topic(spark, broker, TOPIC, "group", output).awaitTermination()
    received_df = spark.read.parquet(f"{output}/group/{TOPIC}/records").withColumn(
        "topic", lit(TOPIC)
    )
    assert_matches_sql(
        received_df.select("topic", "msg_key", "msg_value"),
        load_job_sql(topics.topic_publish),
        data_dir,
    )


def test_auth_states_and_quarantine_handle_crash_and_out_of_order_events(
    spark, data_dir, inbox, output, deliver_with_a_crash
):
    job = partial(
        topics.track_auth_states,
        spark,
        f"{data_dir}/card_auths.parquet",
        inbox,
        TOPIC,
        output,
    )
    deliver_with_a_crash("topic_records", "partition_id", job)
    assert_matches_sql(
        topics.read_auth_states(spark, output),
        load_job_sql(topics.stream_auth_upsert),
        data_dir,
    )
    records_df = spark.read.parquet(f"{data_dir}/topic_records.parquet").filter(
        col("topic") == TOPIC
    )
    invalid_df = parse_events(records_df.distinct()).filter(col("reason").isNotNull())
    columns = ("partition_id", "log_offset", "reason")
    assert_rows_equal(
        spark.read.parquet(f"{output}/quarantine").select(*columns),
        invalid_df.select(*columns),
    )


def test_lifecycle_join_is_independent_of_arrival_order(
    spark, data_dir, inbox, output, deliver_with_a_crash
):
    broker = f"{data_dir}/{{topic_records.parquet}}"
    job = partial(topics.track_payment_lifecycles, spark, inbox, broker, TOPIC, output)
    deliver_with_a_crash("card_auths", "received_ts", job, "descending")
    assert_matches_sql(
        topics.read_payment_lifecycles(spark, output),
        load_job_sql(topics.stream_payment_lifecycle),
        data_dir,
    )


@pytest.mark.parametrize("order", ["received_ts", "amount"])
def test_window_metrics_handle_crash_and_out_of_order_events(
    spark, data_dir, inbox, output, deliver_with_a_crash, order
):
    job = partial(payments.track_window_metrics, spark, inbox, output)
    deliver_with_a_crash("card_auths", order, job, "descending")
    windows_df = spark.read.parquet(
        *get_latest_partition_paths(spark, f"{output}/windows")
    )
    assert_matches_sql(
        windows_df, load_job_sql(payments.stream_window_metrics), data_dir
    )
    _, expected_late = run_sql(
        "SELECT DISTINCT auth_id FROM card_auths WHERE received_ts > auth_ts + INTERVAL 1 HOUR",
        data_dir,
    )
    assert_rows_equal(
        spark.read.parquet(f"{output}/late").select("auth_id"), expected_late
    )


def test_future_event_time_does_not_mark_other_rows_late(
    spark, tmp_path, inbox, output
):
    batches = [
        [(1, timestamp_at(days=900), timestamp_at())],
        [
            (2, timestamp_at(), timestamp_at(hours=1)),
            (3, timestamp_at(), timestamp_at(hours=1, microseconds=1)),
        ],
    ]
    for i, rows in enumerate(batches):
        write_rows(tmp_path / "inbox" / f"{i}.parquet", CARD_AUTHS_SCHEMA, rows)
        payments.track_window_metrics(spark, inbox, output).awaitTermination()
    assert (
        spark.read.parquet(
            *get_latest_partition_paths(spark, f"{output}/windows")
        ).count()
        == 8
    )
    assert_rows_equal(
        spark.read.json(f"{output}/arrivals").select("batch", "new_rows", "late_rows"),
        [(0, 1, 0), (1, 2, 1)],
    )


def test_decline_alerts_handle_crash_and_out_of_order_events(
    spark, data_dir, inbox, output, deliver_with_a_crash
):
    deliver_with_a_crash(
        "card_auths",
        "amount",
        partial(payments.track_decline_alerts, spark, inbox, output),
    )
    assert_matches_sql(
        spark.read.parquet(f"{output}/alerts"),
        load_job_sql(payments.stream_decline_alerts),
        data_dir,
    )


def test_backlog_is_processed_in_bounded_batches_without_stateful_operators(
    spark, tmp_path, inbox, output, monkeypatch
):
    for i in range(2):
        write_rows(
            tmp_path / "inbox" / f"{i}.parquet",
            CARD_AUTHS_SCHEMA,
            [(1, timestamp_at(), timestamp_at())],
        )
    monkeypatch.setattr(payments, "BATCH_BYTES", 1)
    query = payments.track_window_metrics(spark, inbox, output)
    query.awaitTermination()
    assert [progress.stateOperators for progress in query.recentProgress] == [[], []]
    assert_rows_equal(
        spark.read.parquet(
            *get_latest_partition_paths(spark, f"{output}/windows")
        ).select("auths"),
        [(1,)] * 4,
    )


def test_monthly_rules_flag_auths_in_matching_month_exactly_once_after_crash(
    spark, data_dir, inbox, output, deliver_with_a_crash
):
    schema = "rule_id string, model_version string, conditions array<string>, confidence double, support bigint"
    rules_df = table(
        spark,
        schema,
        [
            ("a", "2025.02", ["risk_score <= 100"]),
            ("b", "2025.03", ["wallet in unknown"]),
        ],
    )
    deliver_with_a_crash(
        "card_auths",
        "amount",
        partial(payments.flag_by_monthly_rules, spark, inbox, rules_df, output),
    )
    _, expected = run_sql(
        "SELECT DISTINCT auth_id, if(month(auth_ts) = 2, 'a', 'b') FROM card_auths WHERE CASE month(auth_ts)"
        " WHEN 2 THEN coalesce(risk_score, -1) <= 100 WHEN 3 THEN coalesce(wallet, 'unknown') = 'unknown' END",
        data_dir,
    )
    assert_rows_equal(
        spark.read.parquet(f"{output}/flags").select("auth_id", "rule_id"), expected
    )


def test_event_must_be_single_json_object_with_valid_field_types(spark):
    def make_message(**overrides):
        return json.dumps(
            {
                "auth_id": 1,
                "approval_status": "settled",
                "event_ts": "2025-03-09T02:30:00",
                **overrides,
            }
        )

    # The malformed messages are synthetic test data.
    messages_by_reason = {
        None: [
            make_message(),
            f" {make_message(auth_id=-2**63, other=[{}])}\n",
            '{"auth_id": "replaced", ' + make_message()[1:],
        ],
        "no_value": [None],
        "not_a_json_object": [
            "",
            "7",
            "null",
            f"[{make_message()}]",
            make_message()[:-1],
            make_message() + " x",
            make_message() + make_message(),
            f"{make_message()},{make_message()}",
            make_message() + ',{"seal":1}]',
            make_message(other=float("nan")),
            make_message().replace('"', "'"),
        ],
        "bad_auth_id": [
            make_message(auth_id=value) for value in ("1", 1.5, 2**63, True, None)
        ]
        + ["{}"],
        "bad_approval_status": [
            make_message(approval_status=value) for value in (1, None, ["a"])
        ],
        "bad_event_ts": [
            make_message(event_ts=value)
            for value in (
                "2025-02-30T00:00:00",
                "2025-01-01T24:00:00",
                "2025-01-01 00:00:00",
                "2025-01-01T00:00:00Z",
                5,
            )
        ],
    }
    expected = [
        (message, reason)
        for reason, messages in messages_by_reason.items()
        for message in messages
    ]
    assert_rows_equal(
        parse_events(table(spark, "msg_value string", expected)).select(
            "msg_value", "reason"
        ),
        expected,
    )


def test_kafka_records_are_converted_to_topic_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    kafka_df = table(spark, schema, [(None, "é".encode(), "t", 2, 7, timestamp_at())])
    assert from_kafka(kafka_df).dtypes == table(spark, TOPIC_RECORDS_SCHEMA, []).dtypes
    assert_rows_equal(from_kafka(kafka_df), [(2, 7, "t", timestamp_at(), None, "é")])
