"""Tests for report edge cases: gaps, zero denominators, null groups and ties. Messages and merchants are synthetic."""

import math
from datetime import date
from decimal import Decimal

from tallyglass.operators import (
    behaviour,
    documents,
    insights,
    memory,
    profiles,
    reconcile,
)
from tallyglass.sources.schemas import (
    CARD_AUTHS_SCHEMA,
    CHAT_REQUESTS_SCHEMA,
    EPISODES_SCHEMA,
    MEMORIES_SCHEMA,
)
from tests.support import assert_rows_equal, timestamp_at, write_data_dir


def write_payments_data_dir(directory, columns, rows):
    """Write a data directory of authorizations with the given column values, duplicating the first record."""
    records = [
        {
            "auth_id": i,
            "auth_ts": timestamp_at(),
            "merchant_id": 1,
            **dict(zip(columns.split(), row)),
        }
        for i, row in enumerate(rows)
    ]
    return write_data_dir(
        directory, card_auths=(CARD_AUTHS_SCHEMA, records + records[:1])
    )


def make_scrape_record(request_id, website_url, day, **result):
    return {
        "request_id": request_id,
        "website_url": website_url,
        "scraped_ts": timestamp_at(days=day),
        "status": "completed",
        "result": result,
    }


def test_schema_diff_compares_source_and_target_columns(spark, tmp_path):
    source_schema = "paid int, fee decimal(5,2), day date, old string"
    target_schema = "day string, fee decimal(5,2), paid int, score float"
    input_dir = write_data_dir(
        tmp_path,
        risk_customers=(source_schema, []),
        bureau_customers=(target_schema, []),
    )
    assert_rows_equal(
        reconcile.schema_diff(spark, input_dir),
        [
            ("paid", 1, 3, "int", "int", "comparable", "NUMERIC", "NUMERIC"),
            (
                "fee",
                2,
                2,
                "decimal(5,2)",
                "decimal(5,2)",
                "comparable",
                "CATEGORICAL",
                "CATEGORICAL",
            ),
            ("day", 3, 1, "date", "string", "type_differs", None, "CATEGORICAL"),
            ("old", 4, None, "string", None, "missing_in_trg", None, "CATEGORICAL"),
            ("score", None, 4, None, "float", "missing_in_src", None, "NUMERIC"),
        ],
    )


def test_amount_share_is_null_when_status_total_is_zero(spark, tmp_path):
    rows = [
        ("a", "Yes", Decimal(5)),
        ("a", None, Decimal(-5)),
        (None, "No", Decimal(10)),
        (None, "Yes", None),
    ]
    input_dir = write_payments_data_dir(
        tmp_path, "approval_status cross_border amount", rows
    )
    assert_rows_equal(
        insights.amount_share_breakdown(spark, input_dir),
        [
            ("a", "Yes", 1, Decimal("5.00"), None, 0.5),
            ("a", None, 1, Decimal("-5.00"), None, -0.5),
            (None, "No", 1, Decimal("10.00"), 1.0, 1.0),
            (None, "Yes", 1, Decimal("0.00"), 0.0, 0.0),
        ],
    )


def test_crosstab_keeps_null_methods_and_empty_messages(spark, tmp_path):
    rows = [
        (None, "", "passed"),
        (None, "", "Passed"),
        ("pin", "no", None),
        ("pin", "no", "failed"),
        ("pin", None),
    ]
    input_dir = write_payments_data_dir(
        tmp_path, "verification_method decline_message verification_status", rows
    )
    assert_rows_equal(
        insights.verification_crosstab(spark, input_dir),
        [
            (None, "", 1, 0, 1, 2, 0.5, 0.0),
            ("pin", "no", 0, 1, 1, 2, 0.0, 0.5),
        ],
    )


def test_approval_trend_skips_months_without_payments(spark, tmp_path):
    status_by_day = {-1: "approved", 0: "declined", 31: None, 60: "approved", 160: "x"}
    rows = [(timestamp_at(days=day), status) for day, status in status_by_day.items()]
    input_dir = write_payments_data_dir(tmp_path, "auth_ts approval_status", rows)
    assert_rows_equal(
        insights.approval_trend(spark, input_dir).drop("merchant_id"),
        [
            (date(2024, 12, 1), 1, 1.0, None, 1.0),
            (date(2025, 1, 1), 1, 0.0, -1.0, 0.5),
            (date(2025, 3, 1), 1, 1.0, None, 0.5),
            (date(2025, 6, 1), 1, 0.0, None, 0.0),
        ],
    )


def test_volume_anomalies_zero_fill_missing_days_and_do_not_flag_constant_volume(
    spark, tmp_path
):
    rows = [(None, timestamp_at())] + [
        ("steady", timestamp_at(days=day)) for day in range(16)
    ]
    assert_rows_equal(
        insights.volume_anomalies(
            spark, write_payments_data_dir(tmp_path, "merchant_category auth_ts", rows)
        ),
        [
            (None, date(2025, 1, 1), 1, 3.75, True),
            *[(None, date(2025, 1, day), 0, -0.25, False) for day in range(2, 17)],
            *[("steady", date(2025, 1, day), 1, None, False) for day in range(1, 17)],
        ],
    )


def test_cross_border_declines_rank_missing_rates_last_and_break_ties_by_name(
    spark, tmp_path
):
    rows = [
        ("b", "Yes", "declined"),
        ("b", None, "approved"),
        (None, "Yes", "x"),
        (None, "yes", "approved"),
        ("a", "No", "approved"),
        ("a", "Yes", None),
    ]
    input_dir = write_payments_data_dir(
        tmp_path, "merchant_category cross_border approval_status", rows
    )
    assert_rows_equal(
        insights.cross_border_declines(spark, input_dir),
        [
            ("b", 1, 1, 1.0, 0.0, 1.0, 1),
            (None, 1, 1, 1.0, 0.0, 1.0, 2),
            ("a", 0, 1, None, 0.0, None, 3),
        ],
    )


def test_top_findings_break_ties_by_dimension_and_value_with_nulls_last(
    spark, tmp_path
):
    input_dir = write_payments_data_dir(
        tmp_path,
        "channel approval_status",
        [("web", "approved"), (None, "declined"), ("app", None)],
    )
    assert_rows_equal(
        insights.top_findings(spark, input_dir, k=3).drop("hypothesis"),
        [
            (1, "channel", "web", 1, 1.0, 0.5, 0.5),
            (2, "channel", None, 1, 0.0, 0.5, 0.5),
            (3, "card_network", None, 2, 0.5, 0.5, 0.0),
        ],
    )


def test_frequent_values_count_duplicates_and_break_ties_by_code_point(spark, tmp_path):
    input_dir = write_payments_data_dir(
        tmp_path, "channel", [("z",), ("a",), ("B",), ("",), (None,)]
    )
    assert_rows_equal(
        profiles.frequent_values(spark, input_dir),
        [
            ("channel", 1, "z", 2, 0.4),
            ("channel", 2, "", 1, 0.2),
            ("channel", 3, "B", 1, 0.2),
            ("channel", 4, "a", 1, 0.2),
        ],
    )


def test_lookback_window_includes_lower_bound_and_excludes_current_timestamp(
    spark, tmp_path, either_plan
):
    rows = [
        (7, 1, timestamp_at(), Decimal(10)),
        (7, 1, timestamp_at(), None),
        (7, 2, timestamp_at(hours=24), Decimal(-4)),
        (None, 1, timestamp_at(days=30), Decimal(2)),
        (7, 1, timestamp_at(days=30, microseconds=1), None),
    ]
    input_dir = write_payments_data_dir(
        tmp_path, "cust_xref_id merchant_id auth_ts amount", rows
    )
    assert_rows_equal(
        behaviour.cardholder_behaviour(spark, input_dir),
        [
            (0, 0, 0, None, None, True, 0, None),
            (1, 0, 0, None, None, True, 0, None),
            (2, 2, 2, 10.0, 86400.0, True, 0, None),
            (3, None, None, None, None, None, 2, 10.0),
            (4, 0, 1, -4.0, 29 * 86400 + 1e-6, False, 1, 2.0),
        ],
    )


def test_processor_comparison_requires_at_least_30_payments(
    spark, tmp_path, either_plan
):
    rows = [
        ("poor", ["approved", "declined"][i % 2], Decimal(i % 3 - 1)) for i in range(30)
    ]
    rows += [
        (processor, "approved", None)
        for processor, count in (("b", 30), ("c", 30), ("a", 29))
        for _ in range(count)
    ]
    input_dir = write_payments_data_dir(
        tmp_path, "processor approval_status amount", rows
    )
    result_df = behaviour.approval_opportunities(spark, input_dir)
    assert_rows_equal(
        result_df, [(1, None, None, "poor", 30, 0.5, "b", 1.0, 15.0, 5.0)]
    )


def test_similarity_report_and_placeholder_substitution_in_memory_text(spark, tmp_path):
    memory_rows = [
        (1, "s", "u", "no vector", None, timestamp_at()),
        (2, "s", "u", "see {{episodic_trace}}", [1.0, 0.25], timestamp_at()),
        (3, "s", "u", "too late", [1.0, -0.25], timestamp_at(days=1)),
        (4, "s", "u", "zero", [0.0, 0.0], timestamp_at()),
    ]
    input_dir = write_data_dir(
        tmp_path,
        memories=(MEMORIES_SCHEMA, memory_rows),
        episodes=(
            EPISODES_SCHEMA,
            [
                (1, "s", timestamp_at(), "user", "hi"),
                (2, "s", timestamp_at(days=1), "user", "too late"),
            ],
        ),
        chat_requests=(
            CHAT_REQUESTS_SCHEMA,
            [
                (i, "st"[i], "u", timestamp_at(days=1), None, "q", [1.0, 0.0])
                for i in range(2)
            ],
        ),
    )
    assert_rows_equal(
        memory.memory_similarity_report(spark, input_dir),
        [
            (0, 1, 2, 0.75, 4 / math.sqrt(17), True, 2),
            (0, 2, 3, 0.75, 4 / math.sqrt(17), True, 2),
            (0, 3, 4, 0.0, None, False, 2),
            (0, 4, 1, 0.0, None, False, 2),
        ],
    )
    assert_rows_equal(
        memory.chat_context(spark, input_dir).select("request_id", "context"),
        [
            (
                0,
                "--- SEMANTIC MEMORY ---\nsee user: hi\n\n--- EPISODIC MEMORY ---\nuser: hi",
            ),
            (1, "--- SEMANTIC MEMORY ---\nNone\n\n--- EPISODIC MEMORY ---\nNone"),
        ],
    )


def test_replay_retrieves_only_previously_saved_memories(spark, tmp_path):
    turns = [
        (5, 0, "a", [1.0]),
        (2, 1, " a ", [1.0]),
        (3, 1, "b", [1.125]),
        (4, 1, "c", [1.25]),
        (1, 2, "d", None),
    ]
    rows = [
        (request_id, "s", None, timestamp_at(minutes=minute), None, message, vector)
        for request_id, minute, message, vector in turns
    ]
    assert_rows_equal(
        memory.chat_memory_replay(
            spark, write_data_dir(tmp_path, chat_requests=(CHAT_REQUESTS_SCHEMA, rows))
        ),
        [
            (5, "s", [], True),
            (2, "s", [5], False),
            (3, "s", [5], True),
            (4, "s", [3, 5], True),
            (1, "s", [], True),
        ],
    )


def test_relevance_feedback_retrieves_documents_without_query_terms(spark, tmp_path):
    document_rows = [(1, "a b"), (2, "b c"), (3, "c d"), (4, None)]
    input_dir = write_data_dir(
        tmp_path,
        documents=("doc_id bigint, text string, source string", document_rows),
        benchmark=("item_id bigint, text string", [(9, "A")]),
    )
    assert_rows_equal(
        documents.document_search_feedback(spark, input_dir),
        [
            (9, 1, 1, math.log(8) / 2, ["b", "c"]),
            (9, 2, 2, math.log(2), ["b", "c"]),
            (9, 3, 3, math.log(2) / 2, ["b", "c"]),
        ],
    )
