"""Fallback parser that extracts an array from the rare valid JSON documents that exceed Spark's parser limits.

Spark's parser rejects very long strings, keys and numbers, as well as deep nesting. The fallback iterates over tokens
with an explicit stack, so it has no such limits. It preserves each element's raw text and extracts the string and
integer fields from the element's top two object levels.
"""

import json
import re
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from flowlens.functions.documents import parse_json_document

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Thresholds just below Spark's parser limits for key length, nesting depth and digits per number.
LONG_TEXT = 50_000
MANY_BRACKETS = 990
MANY_DIGITS = 300
JSON_CONTAINER_PATTERN = r"(?s)\A[ \t\n\r]*+[\[{].*[\]}][ \t\n\r]*+\z"

# Matches one JSON token: punctuation, a string, a number or a literal.
TOKEN = re.compile(
    r"""[ \t\n\r]*+(
        [\[\]{}:,]
      | "(?:[^"\\\x00-\x1f]++ | \\["\\/bfnrt] | \\u[0-9a-fA-F]{4})*+"
      | -?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)? | true | false | null
    )""",
    re.VERBOSE,
)
INTEGER = re.compile(r"-?[0-9]{1,19}")
FIELD_DEPTH = 2
ELEMENTS = pa.list_(
    pa.struct(
        {
            "json": pa.string(),
            "integer": pa.map_(pa.string(), pa.int64()),
            "string": pa.map_(pa.string(), pa.string()),
        }
    )
)

BodyParser = Callable[[DataFrame], DataFrame]


def parse_with_oversized_fallback(
    df: DataFrame, body_col: str, spark_parser: BodyParser, fallback_parser: BodyParser
) -> DataFrame:
    """Apply `fallback_parser` to rows that Spark may have rejected only for their size, and `spark_parser` to the rest.

    An initial scan checks for such rows, parsing only the candidates. If there are none, no Python UDF runs.
    """
    text = F.col(body_col)
    n_brackets = F.octet_length(text) - F.octet_length(
        F.replace(F.replace(text, F.lit("[")), F.lit("{"))
    )
    is_large = (
        (F.octet_length(text) > LONG_TEXT)
        | (n_brackets > MANY_BRACKETS)
        | text.rlike(f"[0-9]{{{MANY_DIGITS}}}")
    )
    is_candidate = (
        (F.octet_length(text) > MANY_BRACKETS)
        & is_large
        & text.rlike(JSON_CONTAINER_PATTERN)
    )
    needs_fallback = F.when(is_candidate, parse_json_document(text).isNull()).otherwise(
        False
    )
    if df.where(needs_fallback).agg(F.count("*")).first()[0] == 0:
        return spark_parser(df)
    return spark_parser(df.where(~needs_fallback)).unionByName(
        fallback_parser(df.where(needs_fallback))
    )


def split_json_array(body: Column, path: Column) -> Column:
    """Return the array elements at a path such as `$` or `$.a.b`, or null if the JSON is invalid or has no array there.

    Each element stores its raw text in `json`. Use `field_of` to read its fields.
    """

    def split_batch(bodies: pa.Array, paths: pa.Array) -> pa.Array:
        pairs = zip(bodies, paths.to_pylist())
        return pa.array(
            [
                extract_array_elements(text.as_py(), json_path.split(".")[1:])
                for text, json_path in pairs
            ],
            ELEMENTS,
        )

    return F.arrow_udf(split_batch, from_arrow_type(ELEMENTS))(body, path)


def null_elements() -> Column:
    return F.lit(None).cast(from_arrow_type(ELEMENTS))


def field_of(element: Column, kind: str, *keys: str) -> Column:
    """Return an element's `string` or `integer` field at a path of one or two keys, or null if it has another type."""
    return element[kind][json.dumps(keys)]


def extract_array_elements(body: str, path: list[str]) -> list[dict] | None:
    """Compute the `split_json_array` result for a single document. For duplicate object keys, use the last value."""
    elements = None
    fields = {}
    element_start = 0
    array_depth = len(path)
    try:
        for key_path, token, is_start, is_end in _iter_value_tokens(body):
            depth = len(key_path)
            if depth <= array_depth:
                if is_start and key_path == path[:depth]:
                    elements = [] if depth == array_depth and token[1] == "[" else None
            elif depth <= array_depth + 1 + FIELD_DEPTH and key_path[
                : array_depth + 1
            ] == [*path, None]:
                keys = key_path[array_depth + 1 :]
                if is_start and not keys:
                    fields, element_start = {}, token.start(1)
                elif is_start and None not in keys:
                    if len(keys) == 1:
                        fields[keys[0]] = {}
                    fields[keys[0]][json.dumps(keys)] = token[1]
                if is_end and not keys:
                    elements.append(
                        _build_element(body[element_start : token.end()], fields)
                    )
    except ValueError:
        return None
    return elements


def _iter_value_tokens(
    body: str,
) -> Iterator[tuple[list[str | None], re.Match, bool, bool]]:
    """Yield `(key_path, token, is_start, is_end)` for each token that starts or ends a value.

    `None` in the key path marks an array level. Raises `ValueError` unless the entire body is a single JSON value.
    """
    key_path: list[str | None] = []
    pos, expected, can_close = 0, "value", False
    while key_path or expected == "value":
        if not (token := TOKEN.match(body, pos)):
            raise ValueError(f"no JSON at {pos}")
        pos = token.end()
        first_char = body[token.start(1)]
        if can_close and first_char == ("]" if key_path[-1] is None else "}"):
            key_path.pop()
            yield key_path, token, False, True
            expected = ","
        elif expected == "value" and first_char in "[{":
            yield key_path, token, True, False
            key_path.append(None if first_char == "[" else "")
            expected = "value" if first_char == "[" else "key"
        elif expected == "value" and first_char not in "]}:,":
            yield key_path, token, True, True
            expected = ","
        elif expected == "key" and first_char == '"':
            key_path[-1], expected = json.loads(token[1]), ":"
        elif expected == first_char:
            expected = (
                "key" if first_char == "," and key_path[-1] is not None else "value"
            )
        else:
            raise ValueError(f"misplaced {first_char} at {pos}")
        can_close = expected == "," or first_char in "[{"
    if body[pos:].strip(" \t\n\r"):
        raise ValueError(f"text after the value at {pos}")


def _build_element(text: str, fields: dict[str, dict[str, str]]) -> dict:
    """Build an element struct. Unpaired surrogate escapes cannot be encoded as UTF-8 and are replaced with `?`."""
    tokens = [
        entry for field_tokens in fields.values() for entry in field_tokens.items()
    ]
    integers = (
        (name, int(token)) for name, token in tokens if INTEGER.fullmatch(token)
    )
    return {
        "json": text,
        "integer": [
            (name, number) for name, number in integers if -(2**63) <= number < 2**63
        ],
        "string": [
            (name, json.loads(token).encode(errors="replace"))
            for name, token in tokens
            if token[0] == '"'
        ],
    }
