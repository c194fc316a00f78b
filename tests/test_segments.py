"""Test segment jobs against a recursive reference implementation of the condition trees."""

import json
import operator
import random
from decimal import Decimal
from itertools import combinations

import pytest

from tallyglass.operators import segments
from tests.support import assert_rows_equal, write_data_dir, read_rows, collect_tuples

REQUESTS_SCHEMA = "request_id bigint, portfolio_id bigint, payload string"
COMPARISON_OPERATORS = {
    "==": operator.eq,
    "=": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}


def leaf(field, op, value):
    return {"field": field, "operator": op, "value": value}


def make_payload(*trees):
    return json.dumps({"segments": [{"conditions": tree} for tree in trees]})


def require_type(expected_type, value):
    if not isinstance(value, expected_type):
        raise TypeError(value)
    return value


def as_double(value):
    return float(value) if type(value) in (int, Decimal) else value


def evaluate_condition(node, row):
    """Evaluate a condition tree without short-circuiting, so a malformed node always raises."""
    if isinstance(node, list):
        return all([evaluate_condition(child, row) for child in node])
    for key, combine in (("all", all), ("any", any)):
        if key in require_type(dict, node):
            return combine(
                [
                    evaluate_condition(child, row)
                    for child in require_type(list, node[key])
                ]
            )
    if "not" in node:
        return not evaluate_condition(node["not"], row)
    field_value = as_double(row.get(require_type(str, node["field"])))
    literal = as_double(node["value"])
    compare = COMPARISON_OPERATORS.get(require_type(str, node["operator"]))
    comparable = (
        type(field_value) is type(literal)
        and type(field_value) in (float, str, bool)
        and field_value == field_value
    )
    return bool(compare and comparable and compare(field_value, literal))


def expected_segment_members(requests, customers):
    """Map each valid segment's (request ID, segment number) to its portfolio ID and member IDs."""
    memberships = {}
    for request in requests:
        portfolio_id = request["portfolio_id"]
        rows = [
            row
            for row in customers
            if portfolio_id is not None and row["portfolio_id"] == portfolio_id
        ]
        try:
            definitions = require_type(list, json.loads(request["payload"])["segments"])
        except (KeyError, TypeError, ValueError):
            continue
        for segment_no, segment in enumerate(definitions, 1):
            try:
                evaluate_condition(segment["conditions"], {})
            except (KeyError, TypeError):
                continue
            member_ids = {
                row["cust_xref_id"]
                for row in rows
                if evaluate_condition(segment["conditions"], row)
            }
            memberships[request["request_id"], segment_no] = (
                portfolio_id,
                member_ids - {None},
            )
    return memberships


def to_member_rows(memberships):
    return [
        (*segment_key, member_id)
        for segment_key, (_, member_ids) in memberships.items()
        for member_id in member_ids
    ]


@pytest.fixture(scope="module")
def expected(data_dir):
    return expected_segment_members(
        read_rows(data_dir, "segment_requests"), read_rows(data_dir, "risk_customers")
    )


def test_membership(spark, data_dir, expected):
    assert_rows_equal(
        segments.segment_membership(spark, data_dir), to_member_rows(expected)
    )


def test_sizes(spark, data_dir, expected):
    customers = {
        (row["portfolio_id"], row["cust_xref_id"])
        for row in read_rows(data_dir, "risk_customers")
    }
    rows = []
    for segment_key, (portfolio_id, member_ids) in expected.items():
        portfolio_size = sum(
            pair[0] == portfolio_id for pair in customers if None not in pair
        )
        rows.append(
            (
                *segment_key,
                len(member_ids),
                portfolio_size,
                len(member_ids) / portfolio_size if portfolio_size else None,
            )
        )
    assert_rows_equal(segments.segment_sizes(spark, data_dir), rows)


def test_overlap(spark, data_dir, expected):
    assert_rows_equal(
        segments.segment_overlap(spark, data_dir),
        [
            (
                *key_a,
                *key_b,
                len(ids_a & ids_b),
                len(ids_a & ids_b) / len(ids_a | ids_b),
            )
            for (key_a, (portfolio_a, ids_a)), (
                key_b,
                (portfolio_b, ids_b),
            ) in combinations(sorted(expected.items()), 2)
            if portfolio_a == portfolio_b and ids_a & ids_b
        ],
    )


def test_approval_rates(spark, data_dir, expected):
    auths = {
        row["auth_id"]: row
        for row in read_rows(data_dir, "card_auths")
        if row["approval_status"] is not None
    }
    rows = []
    for segment_key, (_, member_ids) in expected.items():
        if member_auths := [
            auth for auth in auths.values() if auth["cust_xref_id"] in member_ids
        ]:
            approved = sum(
                auth["approval_status"] == "approved" for auth in member_auths
            )
            rows.append(
                (
                    *segment_key,
                    len(member_auths),
                    sum(auth["is_fraud"] is True for auth in member_auths),
                    approved / len(member_auths),
                )
            )
    assert_rows_equal(segments.segment_approval_rates(spark, data_dir), rows)


def test_random_trees_match_reference_on_edge_case_values(spark, tmp_path, either_plan):
    rng = random.Random(5)
    values_by_column = {
        "n": [None, 0, 3],
        "x": [None, float("nan"), -0.0, 2.5],
        "s": [None, "", "Z", "ﬁ", "𝄞"],
        "b": [None, True, False],
    }

    def make_random_tree(depth):
        if depth == 0:
            return leaf(
                rng.choice("nxsbS"),
                rng.choice([*COMPARISON_OPERATORS, "in"]),
                rng.choice([0, 2.5, "ﬁ", "3", True, None]),
            )
        children = [
            make_random_tree(rng.randrange(depth)) for _ in range(rng.randrange(4))
        ]
        return rng.choice(
            [
                children,
                {"all": children},
                {"any": children, "not": 1},
                {"not": make_random_tree(depth - 1)},
            ]
        )

    malformed = [None, {"any": None}, {"not": 3}, {"any": [[], {"field": "n"}]}]
    requests = [
        {
            "request_id": 1,
            "portfolio_id": 1,
            "payload": make_payload(
                *[make_random_tree(4) for _ in range(300)], *malformed
            ),
        }
    ]
    customers = [
        {
            "cust_xref_id": i % 50 or None,
            "portfolio_id": 1,
            **{
                column: rng.choice(values)
                for column, values in values_by_column.items()
            },
        }
        for i in range(70)
    ]
    customer_table = (
        "cust_xref_id bigint, portfolio_id bigint, n int, x double, s string, b boolean",
        customers,
    )
    input_dir = write_data_dir(
        tmp_path,
        segment_requests=(REQUESTS_SCHEMA, requests),
        risk_customers=customer_table,
    )
    actual_df = segments.segment_membership(spark, input_dir)
    assert_rows_equal(
        actual_df, to_member_rows(expected_segment_members(requests, customers))
    )


def test_malformed_rule_nodes_are_marked_as_errors(spark, tmp_path):
    negation = '{"not": {"field": "a", "operator": "<", "value": [1.50, "é"]}}'
    definition = '{"segments": [{"conditions": [' + negation + ', {"any": 1}]}, 7]}'
    requests = [(1, 1, definition), (2, 1, "{"), (3, 1, None), (4, 1, "[]")]
    assert_rows_equal(
        segments.segment_rule_nodes(
            spark,
            write_data_dir(tmp_path, segment_requests=(REQUESTS_SCHEMA, requests)),
        ),
        [
            (1, 1, "1", None, 0, "all", None, None, None),
            (1, 1, "1.1", "1", 1, "not", None, None, None),
            (1, 1, "1.1.1", "1.1", 2, "leaf", "a", "<", '[1.50,"é"]'),
            (1, 1, "1.2", "1", 1, "error", None, None, None),
            (1, 2, "1", None, 0, "error", None, None, None),
        ],
    )


def test_translation_matches_expected_json_exactly(spark, tmp_path):
    definition = (
        '{"segments": [{"name": "bigSpenders_30d", "conditions": {"not": 1, "any": ['
        '{"field": "spend_amt", "operator": ">=", "value": 1.50},'
        '{"not": {"field": "o\'neil", "operator": "~", "value": null}},'
        '[{"field": "é", "operator": "==", "value": true},'
        '{"field": "x", "operator": "=", "value": {"k": [false]}}]]}},'
        '{"conditions": []}]}'
    )
    expected_json = (
        '{"segments":[{"segmentName":"Bigspenders 30D","rules":{"type":"any","children":['
        '{"field":"Spend Amt","condition":"at least","value":1.50,"description":"Spend Amt at least 1.50"},'
        '{"type":"not","child":{"field":"O\'Neil","condition":"~","value":null,"description":"O\'Neil ~ None"}},'
        '{"type":"all","children":[{"field":"É","condition":"equals","value":true,"description":"É equals True"},'
        '{"field":"X","condition":"is","value":{"k":[false]},"description":"X is {\\"k\\":[false]}"}]}]}},'
        '{"segmentName":"Unnamed Segment","rules":{"type":"all","children":[]}}]}'
    )
    malformed = [
        None,
        "{",
        "[]",
        '{"segments": null}',
        '{"segments": [{}]}',
        '{"segments": [{"name": 1, "conditions": []}]}',
        make_payload(leaf(1, "=", 1)),
        make_payload({"field": "a", "operator": "="}),
    ]
    requests = [
        (request_id, 1, payload)
        for request_id, payload in enumerate([definition, "{}", *malformed])
    ]
    assert_rows_equal(
        segments.segment_translation(
            spark,
            write_data_dir(tmp_path, segment_requests=(REQUESTS_SCHEMA, requests)),
        ),
        [
            (0, True, expected_json),
            (1, True, '{"segments":[]}'),
            *[(i + 2, False, None) for i in range(len(malformed))],
        ],
    )


def test_translations_and_rule_nodes_have_same_tree_structure(spark, data_dir):
    def flatten_tree(rules, path):
        children = rules.get("children", [rules["child"]] if "child" in rules else [])
        descendants = [
            node
            for position, child in enumerate(children, 1)
            for node in flatten_tree(child, f"{path}.{position}")
        ]
        return [(path, rules.get("type", "leaf")), *descendants]

    translations = {
        request_id: json.loads(text)
        for request_id, ok, text in collect_tuples(
            segments.segment_translation(spark, data_dir)
        )
        if ok
    }
    nodes_df = segments.segment_rule_nodes(spark, data_dir).select(
        "request_id", "segment_no", "node_path", "node_type"
    )
    assert len(translations) > 50
    assert_rows_equal(
        [node for node in collect_tuples(nodes_df) if node[0] in translations],
        [
            (request_id, segment_no, *node)
            for request_id, document in translations.items()
            for segment_no, segment in enumerate(document["segments"], 1)
            for node in flatten_tree(segment["rules"], "1")
        ],
    )


def test_handles_trees_deeper_than_recursion_limit(spark, tmp_path):
    tree = '{"not":' * 12001 + json.dumps(leaf("n", ">", 1)) + "}" * 12001
    input_dir = write_data_dir(
        tmp_path,
        segment_requests=(
            REQUESTS_SCHEMA,
            [(1, 1, '{"segments":[{"conditions":' + tree + "}]}")],
        ),
        risk_customers=(
            "cust_xref_id bigint, portfolio_id bigint, n int",
            [(1, 1, 0), (2, 1, 2), (3, 1, None)],
        ),
    )
    assert segments.segment_translation(spark, input_dir).first().ok
    assert segments.segment_rule_nodes(spark, input_dir).count() == 12002
    assert_rows_equal(
        segments.segment_membership(spark, input_dir), [(1, 1, 1), (1, 1, 3)]
    )
