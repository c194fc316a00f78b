"""Tests comparing the JSON reports with a recursive pure-Python reference implementation."""

import json
from collections import defaultdict

import pytest
from pyspark.sql.functions import substring_index

from tallyglass.functions.text import to_compact_json, parse_json
from tallyglass.operators import json_files
from tests.support import (
    assert_rows_equal,
    write_data_dir,
    read_rows,
    collect_tuples,
    write_rows,
)

FILES_SCHEMA = "file_id bigint, dataset string, body string"
# Synthetic edge-case and malformed JSON bodies.
EDGE_CASE_BODIES = [
    None,
    "",
    " ",
    "42",
    "null",
    '"text"',
    "[]",
    "{}",
    "[1] [2]",
    '{"a": 1',
    "[NaN]",
    "{'a': 1}",
    "[01]",
    '{"z": 1, "a": {"x": 1}, "z": [2.0], "": {"": 1, "b": null}}',
    '[{"a.b": 1, "a": {"b": "x"}}, {"é": [[], {}, [1], "late"], "𝄞": 1e400}, 123456789012345678901234567890, -0]',
    '[[1], [2.5], [], {"items": {"type": true}}]',
]


@pytest.fixture(scope="module")
def files(data_dir):
    edge_cases = [
        {"file_id": i, "dataset": f"odd{i % 2}", "body": body}
        for i, body in enumerate(EDGE_CASE_BODIES)
    ]
    return read_rows(data_dir, "json_files") + edge_cases


@pytest.fixture(scope="module")
def folder(files, tmp_path_factory):
    path = tmp_path_factory.mktemp("json")
    write_rows(path / "json_files.parquet", FILES_SCHEMA, files)
    return str(path)


def read(body):
    try:
        root = json.loads(body, parse_constant=int)
    except (TypeError, ValueError):
        return "invalid", None
    return (
        ("ok", root) if isinstance(root, (dict, list)) else ("unsupported_root", None)
    )


def parse_json_roots(files):
    return [
        (file, root) for file in files if (root := read(file["body"])[1]) is not None
    ]


def extract_records(root):
    return list(root.values()) if isinstance(root, dict) else root


def group_records_by_dataset(files):
    records_by_dataset = defaultdict(list)
    for file, root in parse_json_roots(files):
        records_by_dataset[file["dataset"]] += extract_records(root)
    return {
        dataset: records for dataset, records in records_by_dataset.items() if records
    }


def collect_path_types(value, max_items, segments=()):
    if isinstance(value, dict):
        return [
            leaf
            for key in value
            for leaf in collect_path_types(
                value[key], max_items, (*segments, "." + key if segments else key)
            )
        ]
    if value == []:
        return [("".join(segments) + "[]", "empty_list")]
    if isinstance(value, list):
        return [
            leaf
            for item in value[:max_items]
            for leaf in collect_path_types(item, max_items, (*segments, "[]"))
        ]
    return [("".join(segments), type(value).__name__)]


def infer_schema(values):
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        int: "integer",
        float: "number",
        bool: "boolean",
    }
    types = {type_names.get(type(value), "null") for value in values}
    schema = {"type": sorted(types - {"integer"} if "number" in types else types)}
    if objects := [value for value in values if isinstance(value, dict)]:
        keys = sorted(set().union(*objects))
        schema["properties"] = {
            key: infer_schema([obj[key] for obj in objects if key in obj])
            for key in keys
        }
        schema["required"] = [key for key in keys if all(key in obj for obj in objects)]
    if items := [item for value in values if isinstance(value, list) for item in value]:
        schema["items"] = infer_schema(items)
    return schema


def test_records(spark, folder, files):
    expected = [
        (
            file["file_id"],
            position,
            key,
            type(record).__name__,
            len(record) if isinstance(record, (dict, list)) else None,
            repr(record),
        )
        for file, root in parse_json_roots(files)
        for position, (key, record) in enumerate(
            root.items() if isinstance(root, dict) else [(None, item) for item in root],
            1,
        )
    ]
    actual = [
        (*row[:-1], repr(json.loads(row[-1])))
        for row in collect_tuples(json_files.json_records(spark, folder))
    ]
    assert_rows_equal(actual, expected)


def test_path_types(spark, folder, files):
    expected = [
        (file["file_id"], *leaf)
        for file, root in parse_json_roots(files)
        for leaf in dict(collect_path_types(root, 3)).items()
    ]
    assert_rows_equal(json_files.json_path_types(spark, folder), expected)


def test_file_report(spark, folder, files):
    report = {
        row.file_id: row for row in json_files.json_file_report(spark, folder).collect()
    }
    assert len(report) == len(files)
    for file in files:
        row, (status, root) = report[file["file_id"]], read(file["body"])
        if status != "ok":
            assert row[1:] == (status, None, None, None, None, None)
            continue
        paths = sorted(dict(collect_path_types(root, 3)))
        assert row[1:5] == (
            "ok",
            len(root),
            paths,
            any("." in path or "[]" in path for path in paths),
        )
        assert json.loads(row.samples) == extract_records(root)[:3]
        assert [line[:2] for line in row.summary.splitlines()] == [
            "1.",
            "2.",
            "3.",
            "4.",
            "5.",
            "6.",
        ]


def test_key_issues(spark, folder, files, either_plan):
    expected = []
    for dataset, records in group_records_by_dataset(files).items():
        occurrences_by_path = defaultdict(set)
        for i, record in enumerate(records):
            for path, type_name in collect_path_types(record, None):
                occurrences_by_path[path].add((i, type_name))
        for path, occurrences in occurrences_by_path.items():
            count = len({i for i, _ in occurrences})
            types = {type_name for _, type_name in occurrences}
            has_mixed_types = len(types - {"NoneType", "empty_list"}) > 1
            expected.append(
                (
                    dataset,
                    path,
                    count,
                    count / len(records),
                    sorted(types),
                    count < len(records),
                    has_mixed_types,
                )
            )
    assert_rows_equal(json_files.json_key_issues(spark, folder), expected)


def test_merged_schema(spark, folder, files):
    assert_rows_equal(
        json_files.json_merged_schema(spark, folder),
        [
            (
                dataset,
                len(records),
                json.dumps(
                    infer_schema(records),
                    sort_keys=True,
                    ensure_ascii=False,
                    separators=(",", ":"),
                ),
            )
            for dataset, records in group_records_by_dataset(files).items()
        ],
    )


def test_skipped_files_are_quarantined_with_reason(spark, tmp_path):
    input_dir = write_data_dir(
        tmp_path,
        json_files=(FILES_SCHEMA, [(1, "d", "[1"), (2, "d", "7"), (3, "d", "[]")]),
    )
    json_files.json_records(spark, input_dir, input_dir)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "quarantine")),
        [(1, "invalid"), (2, "unsupported_root")],
    )


def test_reports_each_file_in_directory(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name, content in {
        "good": b'[\n {"a": 1},\n {"a": 2}\n]',
        "cut": b"[1,",
        "latin": b'["\xe9"]',
    }.items():
        (input_dir / name).write_bytes(content)
    report_df = json_files.report_json_folder(
        spark, str(input_dir), str(tmp_path / "report")
    )
    assert_rows_equal(
        report_df.select(substring_index("path", "/", -1), "status", "records"),
        [
            ("good", "ok", 2),
            ("cut", "invalid", None),
            ("latin", "invalid", None),
        ],
    )


def test_round_trip_preserves_deep_nesting_and_long_numbers():
    text = '{"a":[' * 10_000 + "1.50," + "9" * 5000 + ",-0,1E5" + "]}" * 10_000
    assert to_compact_json(parse_json(text)) == text
    assert [
        type_name for _, type_name in json_files.iter_leaf_paths(parse_json(text))
    ] == ["float", "int", "int", "float"]


def test_parsing_is_independent_of_nesting_depth():
    def try_round_trip(text):
        try:
            return to_compact_json(parse_json(text))
        except ValueError:
            return None

    # Additional synthetic malformed JSON bodies.
    malformed_bodies = [
        "[1,]",
        "[,1]",
        '{"a"}',
        '{"a":}',
        '{"a":1,}',
        "{1:2}",
        "[1}",
        '{"a":1]',
        "]",
        "1]",
        "[1",
    ]
    prefix, suffix = '{"k":' * 12_000, "}" * 12_000
    for body in [
        *EDGE_CASE_BODIES[1:],
        *malformed_bodies,
        ' [ { } , [ ] , { "a" : null } ] ',
    ]:
        shallow_result = try_round_trip(body)
        assert try_round_trip(f"{prefix}{body}{suffix}\n") == (
            shallow_result and prefix + shallow_result + suffix
        )
    assert try_round_trip(f"{prefix}1{suffix},") is None


def test_reports_handle_20000_nesting_levels(spark, tmp_path):
    input_dir = write_data_dir(
        tmp_path,
        json_files=(FILES_SCHEMA, [(1, "deep", "[" * 20_000 + "1" + "]" * 20_000)]),
    )
    assert_rows_equal(
        json_files.json_path_types(spark, input_dir), [(1, "[]" * 20_000, "int")]
    )
    assert_rows_equal(
        json_files.json_file_report(spark, input_dir).select("status", "records"),
        [("ok", 1)],
    )
    expected_schema = (
        '{"items":' * 19_999 + '{"type":["integer"]}' + ',"type":["array"]}' * 19_999
    )
    assert_rows_equal(
        json_files.json_merged_schema(spark, input_dir), [("deep", 1, expected_schema)]
    )


def test_unpaired_surrogate_is_replaced():
    high, low = "\\" + "ud834", "\\" + "udd1e"
    assert parse_json(f'["{high}{low}", "{low}", "\\{high}"]') == [
        "𝄞",
        "\N{REPLACEMENT CHARACTER}",
        high,
    ]
