"""Helpers for normalising whitespace, quoting column names, and parsing and serialising JSON."""

import json
import re
from json.encoder import encode_basestring
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    lit,
    map_entries,
    regexp_replace,
    sort_array,
    to_json,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StructField,
    StructType,
    TimestampType,
)

# Code points with the Unicode White_Space property. Spark's trim() removes only the ASCII space.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Captures only unpaired surrogates, which cannot be encoded as UTF-8.
_SURROGATE_ESCAPE_PATTERN = re.compile(
    r"\\\\|\\ud[89ab]\w\w\\ud[c-f]\w\w|(\\ud[89a-f][0-9a-f]{2})", re.IGNORECASE
)
_JSON_WHITESPACE_PATTERN = re.compile(r"[ \t\n\r]*")
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def quoted(name: str) -> str:
    """Quote a column name with backticks, so that dots in arbitrary names are not parsed as struct field access."""
    return "`" + name.replace("`", "``") + "`"


def normalise_whitespace(text: Column) -> Column:
    """Trim the text and collapse runs of whitespace to single spaces. Return null for blank text."""
    stripped = btrim(text, lit(WHITESPACE))
    return when(stripped != "", regexp_replace(stripped, r"\p{IsWhite_Space}+", " "))


def to_lossless_string(field: StructField) -> Column:
    """Convert a column to string, keeping distinct values distinct, so that columns of any type can share an array."""
    value = col(quoted(field.name))
    match field.dataType:
        case TimestampType():
            return unix_micros(value).cast("string")
        case BinaryType():
            return F.hex(value)
        case MapType():
            return to_json(sort_array(map_entries(value)), _LOSSLESS_JSON_OPTIONS)
        case ArrayType() | StructType():
            return to_json(value, _LOSSLESS_JSON_OPTIONS)
    return value.cast("string")


def parse_json(text: str | None) -> Any:
    """Parse exactly one standard JSON value, or raise ``ValueError``.

    Spark's VARIANT sorts object keys, rejects duplicate keys and rounds long numbers, all of which would affect
    the JSON reports. Numbers are returned as the ``bytes`` of their literals to preserve precision.
    """

    def reject_constant(name: str) -> None:
        raise ValueError(f"{name} is not standard JSON")

    if text is None:
        raise ValueError("there is no text")
    if "\\ud" in text or "\\uD" in text:
        text = _SURROGATE_ESCAPE_PATTERN.sub(
            lambda escape: "\N{REPLACEMENT CHARACTER}" if escape[1] else escape[0], text
        )
    decoder = json.JSONDecoder(
        parse_int=str.encode, parse_float=str.encode, parse_constant=reject_constant
    )
    try:
        return decoder.decode(text)
    except RecursionError:
        return _parse_nested(text, decoder)


def _parse_nested(text: str, decoder: json.JSONDecoder) -> Any:
    """Parse arbitrarily nested JSON with an explicit stack of open containers, using ``decoder`` only for scalars."""
    root: list = []
    stack, pos = [root], 0

    def consume(*tokens: str) -> str:
        """Skip whitespace, then consume and return the next character if it is one of ``tokens``."""
        nonlocal pos
        pos = _JSON_WHITESPACE_PATTERN.match(text, pos).end()
        token = text[pos] if text.startswith(tokens, pos) else ""
        pos += len(token)
        return token

    while True:
        container, key = stack[-1], None
        if isinstance(container, dict):
            consume()
            key, pos = (
                decoder.raw_decode(text, pos)
                if text.startswith('"', pos)
                else (None, pos)
            )
            if key is None or not consume(":"):
                raise ValueError(f"a key is expected at character {pos}")
        if open_bracket := consume("{", "["):
            value = {} if open_bracket == "{" else []
        else:
            value, pos = decoder.raw_decode(text, pos)
        if key is None:
            container.append(value)
        else:
            container[key] = value

        if open_bracket and not consume("}" if open_bracket == "{" else "]"):
            stack.append(value)
            continue
        while len(stack) > 1 and consume("}" if isinstance(stack[-1], dict) else "]"):
            stack.pop()
        if len(stack) == 1 and not consume() and pos == len(text):
            return root[0]
        if len(stack) == 1 or not consume(","):
            raise ValueError(f"unexpected text at character {pos}")


def to_compact_json(value: Any) -> str:
    """Serialise a parsed value as compact JSON, preserving number literals and leaving non-ASCII text unescaped."""
    parts, stack = [], [value]
    while stack:
        item = stack.pop()
        if isinstance(item, bytes):
            parts.append(item.decode())
        elif isinstance(item, str):
            parts.append(encode_basestring(item))
        elif isinstance(item, dict):
            members = [
                token
                for key, member in item.items()
                for token in (b",", key, b":", member)
            ]
            stack += [b"}", *members[:0:-1], b"{"]
        elif isinstance(item, list):
            members = [token for member in item for token in (b",", member)]
            stack += [b"]", *members[:0:-1], b"["]
        else:
            parts.append("null" if item is None else "true" if item else "false")
    return "".join(parts)
