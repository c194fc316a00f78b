"""Tests for reading one large JSON array in parallel. All files, including the malformed ones, are synthetic."""

import json
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from tallyglass.sources.json_array import load_json_export, read_json_array
from tests.support import assert_rows_equal

JSON_ITEMS = [
    "null",
    "-0.10E+2",
    '"],[\\",{"',
    '"\\\\"',
    '"\\\\\\"\\\\\\\\"',
    '"é漢𝄞"',
    "[]",
    "{}",
    '""',
    '{"a": [1, {"a": "}"}],\n "a": 2}',
    "[[1,2],[3,[4,5]],6]",
    '"' + "\\\\" * 21 + ',"',
]


def write_json_array(directory, items, seed=0):
    """Write items as a JSON array with random whitespace, and return the file path and expected rows."""
    rng = random.Random(seed)
    content = b" \n["
    expected = []
    for position, item in enumerate(items, 1):
        content += b"," * (position > 1) + rng.choice([b"", b" ", b"\r\n\t"])
        expected.append((position, len(content), item))
        content += item.encode() + rng.choice([b"", b" \n"])
    (directory / "export.json").write_bytes(content + b" ]\n")
    return str(directory / "export.json"), expected


@pytest.mark.parametrize("split_bytes", [1, 2, 7, 1 << 20])
def test_result_is_independent_of_split_boundaries(spark, tmp_path, split_bytes):
    path, expected = write_json_array(tmp_path, JSON_ITEMS * 2, split_bytes)
    assert json.loads((tmp_path / "export.json").read_bytes()) == [
        json.loads(row[2]) for row in expected
    ]
    assert_rows_equal(read_json_array(spark, path, split_bytes=split_bytes), expected)


def test_large_and_deeply_nested_records_load_across_partitions(spark, tmp_path):
    path, expected = write_json_array(
        tmp_path,
        [
            *JSON_ITEMS,
            "[" * 30_000 + "1,2" + "]" * 30_000,
            '"' + "\\\\" * 9_000 + '"',
            *JSON_ITEMS,
        ],
    )
    assert (
        read_json_array(spark, path, split_bytes=999)
        .select(spark_partition_id())
        .distinct()
        .count()
        > 1
    )
    assert_rows_equal(
        load_json_export(spark, path, str(tmp_path / "records"), split_bytes=5_001),
        expected,
    )
    with pytest.raises(FileExistsError):
        load_json_export(spark, path, str(tmp_path / "records"))


def test_empty_array_returns_no_rows(spark, tmp_path):
    assert_rows_equal(
        read_json_array(spark, write_json_array(tmp_path, [])[0], split_bytes=2), []
    )


@pytest.mark.parametrize(
    "content",
    [
        b"",
        b'{"a": 1}',
        b"[1, [2]",
        b'[1, "2]',
        b"[1],[2]",
        b"[1][2]",
        b"[1,]",
        b"[{],[}]",
        b'[NaN, "\xff"]',
    ],
)
def test_malformed_file_raises_and_leaves_no_output(spark, tmp_path, content):
    (tmp_path / "broken.json").write_bytes(content)
    with pytest.raises((ValueError, PySparkException), match="malformed"):
        load_json_export(
            spark,
            str(tmp_path / "broken.json"),
            str(tmp_path / "records"),
            split_bytes=3,
        )
    assert not (tmp_path / "records").exists()
