"""Tests comparing batch question answering with per-question queries. Hand-written questions are synthetic."""

import random
from collections import Counter, defaultdict
from datetime import date
from itertools import product

import duckdb

from tallyglass.operators.questions import (
    CUSTOMER_COLUMNS,
    DATASETS,
    GROUPINGS,
    METRICS,
    PAYMENTS_SETTING,
    _summarize_results,
    question_analysis,
    parse_questions,
    run_analyses,
)
from tallyglass.sources.storage import get_latest_version_path
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    settings,
    table,
    collect_tuples,
    run_and_measure_shuffle,
)


def test_parses_known_phrases_and_flags_invalid_questions(spark):
    def make_date(month, day, year=2025):
        return date(year, month, day)

    valid_cases = {
        "Give me Approval\xa0Rate per processor for gift cards shops last week": (
            "processor",
            "gift_cards",
            None,
            False,
            "approval_rate",
            make_date(5, 5),
            make_date(5, 11),
            None,
        ),
        "churn risk / card tier / cards from DE / this quarter Leave out gold.": (
            "card tier",
            None,
            "de",
            False,
            "churn_rate",
            make_date(4, 1),
            make_date(5, 14),
            "gold",
        ),
        "Table of declines\nrows: hour\nfilter: fuel shops on weekends": (
            "hour",
            "fuel",
            None,
            True,
            "declines",
            None,
            make_date(5, 14),
            None,
        ),
        "retries since November": (
            None,
            None,
            None,
            False,
            "retries",
            make_date(11, 1, 2024),
            make_date(5, 14),
            None,
        ),
        "retries over 14 days": (
            None,
            None,
            None,
            False,
            "retries",
            make_date(5, 1),
            make_date(5, 14),
            None,
        ),
        "retries last month": (
            None,
            None,
            None,
            False,
            "retries",
            make_date(4, 1),
            make_date(4, 30),
            None,
        ),
    }
    error_cases = {
        None: "no_question",
        " ": "no_question",
        "terminal uptime by hour": "unknown_metric",
        "approval rate by mood": "unknown_grouping",
        "approval rate by hour before the outage": "unknown_period",
    }
    rows = [
        (i, timestamp_at(days=133), message)
        for i, message in enumerate([*valid_cases, *error_cases])
    ]
    requests_df = table(
        spark, "request_id bigint, ts timestamp_ntz, message string", rows * 2
    )
    parsed_rows = sorted(collect_tuples(parse_questions(requests_df)))
    assert [row[1] or row[4:] for row in parsed_rows] == [
        *valid_cases.values(),
        *error_cases.values(),
    ]


def test_stored_results_match_per_question_sql(spark, data_dir, tmp_path):
    outcomes = question_analysis(spark, data_dir, str(tmp_path)).collect()
    results = collect_tuples(
        spark.read.parquet(get_latest_version_path(spark, f"{tmp_path}/results"))
    )
    assert Counter(row.status for row in outcomes)["answered"] > len(outcomes) / 2

    connection = duckdb.connect(config={"threads": 1})
    connection.execute(f"""
        CREATE TABLE facts AS
        FROM (SELECT DISTINCT * FROM '{data_dir}/card_auths.parquet')
        LEFT JOIN (
            SELECT DISTINCT ON (cust_xref_id) cust_xref_id, {", ".join(CUSTOMER_COLUMNS)}
            FROM '{data_dir}/risk_customers.parquet'
            ORDER BY {", ".join(f"{name} DESC" for name in ("updated_ts", *CUSTOMER_COLUMNS))}
        ) USING (cust_xref_id);
        CREATE MACRO date_format(time, layout) AS strftime(time, if(layout = 'HH', '%H', '%A'))
    """)
    for row in (row for row in outcomes if row.analysis_id):
        metric = DATASETS[row.dataset][row.metric]
        key_column = "auth_id" if row.dataset == "card_auths" else "cust_xref_id"
        expected = connection.execute(
            f"""
            SELECT name, {"avg" if metric.is_mean else "sum"}(value), count(value)
            FROM (
                SELECT DISTINCT {key_column}, ({GROUPINGS.get(row.grouping, "NULL")})::TEXT AS name,
                       ({metric.value})::DOUBLE AS value
                FROM facts
                WHERE {key_column} IS NOT NULL AND auth_ts::DATE BETWEEN coalesce($1, DATE '0001-01-01') AND $2
                  AND ($3 IS NULL OR lower(trim(merchant_category)) = $3)
                  AND ($4 IS NULL OR lower(trim(issuer_country)) = $4) AND (NOT $5 OR isodow(auth_ts) > 5)
            )
            WHERE coalesce(lower(name) <> $6, true)
            GROUP BY name
        """,
            [
                row.first_day,
                row.last_day,
                row.category,
                row.card_country,
                row.on_weekends,
                row.left_out,
            ],
        ).fetchall()
        assert_rows_equal(
            [result[1:] for result in results if result[0] == row.analysis_id], expected
        )
        assert (row.groups or 0) == len(expected)


def test_analyses_avoid_per_grouping_shuffle_and_deduplicate_customers_across_tiles(
    spark,
):
    rng, facts = random.Random(0), []
    for _ in range(12_000):
        customer = rng.choice([None, rng.randrange(50), *rng.sample(range(3000), 4)])
        portfolio = (
            None if customer is None else str(customer if customer % 4 else "large")
        )
        groups = [
            portfolio,
            *(rng.choice([None, "x", "X", "y"]) for _ in range(len(GROUPINGS) - 1)),
        ]
        facts.append(
            {
                "customer": customer,
                "day": timestamp_at(days=rng.randrange(400)).date(),
                "groups": groups,
                "category": rng.choice([None, "fuel", "toys"]),
                "card_country": "de",
                "mean_amount": rng.choice([None, 1.5, 20.0]),
                "late_payments": (customer or 0) % 3 * 1.0 or None,
            }
        )
    periods = [
        (None, date(2026, 1, 9), None),
        (date(2025, 2, 1), date(2025, 5, 5), "x"),
    ]
    periods += [
        (date(2025, 3, 1), date(2025, 3, 9), None),
        (date(2024, 1, 1), date(2024, 1, 2), None),
    ]
    metrics = [("card_auths", "mean_amount"), ("risk_customers", "late_payments")]
    combinations = product(
        metrics, [None, *GROUPINGS], [None, "fuel"], [False, True], periods
    )
    analyses = [
        (str(i), *metric, *rest, *period)
        for i, (metric, *rest, period) in enumerate(combinations)
    ]

    expected = []
    for (
        analysis_id,
        dataset,
        metric,
        grouping,
        category,
        on_weekends,
        first_day,
        last_day,
        excluded_group,
    ) in analyses:
        values_by_group = defaultdict(dict)
        grouping_index = grouping and list(GROUPINGS).index(grouping)
        for i, fact in enumerate(facts):
            entity_id = i if dataset == "card_auths" else fact["customer"]
            day = fact["day"]
            matches_filters = (first_day or day) <= day <= last_day and category in (
                None,
                fact["category"],
            )
            if (
                matches_filters
                and entity_id is not None
                and day.weekday() >= 5 * on_weekends
            ):
                values_by_group[grouping and fact["groups"][grouping_index]][
                    entity_id
                ] = fact[metric]
        for group, values_by_entity in values_by_group.items():
            values = [value for value in values_by_entity.values() if value is not None]
            value = (
                sum(values) / (len(values) if METRICS[metric].is_mean else 1)
                if values
                else None
            )
            if group is None or group.lower() != excluded_group:
                expected.append((analysis_id, group, value, len(values)))

    base_schema = "customer bigint, day date, category string, card_country string, groups array<string>"
    facts_df = table(
        spark, base_schema + "".join(f", {name} double" for name in METRICS), facts
    )
    analyses_df = table(
        spark,
        (
            "analysis_id string, dataset string, metric string, grouping string, category string, on_weekends boolean, "
            "first_day date, last_day date, left_out string, card_country string"
        ),
        analyses,
    )
    with settings(spark, {PAYMENTS_SETTING: 4000}):
        actual, shuffle_size = run_and_measure_shuffle(
            spark, lambda: run_analyses(analyses_df, facts_df)
        )
    assert_rows_equal(actual, expected)
    assert shuffle_size < 200 * len(facts)


def test_top_group_is_the_maximum_in_spark_sort_order(spark):
    values = [None, float("-inf"), -1.0, 2.0, float("inf"), float("nan")]
    rows = [
        (str(n), group, value)
        for n in range(6)
        for value in values[: n + 1]
        for group in (None, "é", "z")
    ]
    summary_df = _summarize_results(
        table(spark, "analysis_id string, group string, value double", rows)
    )
    expected = [(str(n), 3 * n + 3, values[n], "é") for n in range(6)]
    assert_rows_equal(summary_df.select("analysis_id", "groups", "top.*"), expected)
