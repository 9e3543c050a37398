"""Translate JSON search requests into DataFrame filtering, sorting and pagination.

Top-level conditions are combined with AND. Example request:

    {"order-by": "lastModificationDate", "order-asc": false, "query-params": [
        {"cond-operator": "OR", "cond-values": [
            {"cond-column": "requestId", "cond-operator": "IN", "cond-values": ["R1", "R2"]},
            {"cond-column": "counter", "cond-operator": "GREATER_THAN", "cond-values": [9]}]}]}

Values become typed literals, never SQL text, so Spark pushes the predicates down to the scans. Predicates use
three-valued logic: a comparison with null is unknown, and only rows for which the request is true are kept.
"""

import json
import operator
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from flowlens.functions.times import EPOCH, as_utc, timestamp_literal
from flowlens.operators.cursors import get_page_after_cursor, get_page_by_number
from flowlens.operators.paging import DEFAULT_PAGE_SIZE, SortKey, sort_keys
from flowlens.operators.projection import resolve_column

Spec = str | Mapping

# Maps each operator to its arity (None if variadic) and predicate builder.
OPERATORS: dict[str, tuple[int | None, Callable[..., Column]]] = {
    "EQUALS": (1, operator.eq),
    "NOT_EQUALS": (1, operator.ne),
    "GREATER_THAN": (1, operator.gt),
    "GREATER_OR_EQUAL": (1, operator.ge),
    "LESS_THAN": (1, operator.lt),
    "LESS_OR_EQUAL": (1, operator.le),
    "BETWEEN": (2, lambda column, lower, upper: column.between(lower, upper)),
    "LIKE": (1, F.like),
    "IS_NULL": (0, F.isnull),
    "IS_NOT_NULL": (0, F.isnotnull),
    "IN": (
        None,
        lambda column, *values: column.isin(*values) if values else F.lit(False),
    ),
    "NOT_IN": (
        None,
        lambda column, *values: ~column.isin(*values) if values else F.lit(True),
    ),
}
LOGICAL_OPERATORS = ("AND", "OR", "NOT")
REQUEST_FIELDS = ("query-params", "order-by", "order-asc")


def condition(column: str, op_name: str, *values: object) -> dict:
    """Build a single-column condition in the request format."""
    return {
        "cond-column": column,
        "cond-operator": op_name,
        "cond-values": list(values),
    }


def group(logical_op: str, *conditions: Mapping) -> dict:
    """Build an `AND`, `OR` or `NOT` condition group in the request format."""
    return {"cond-operator": logical_op, "cond-values": list(conditions)}


def request(
    *conditions: Mapping, order_by: str | None = None, ascending: bool = True
) -> str:
    """Build a complete request as a JSON string."""
    return json.dumps(
        {"order-by": order_by, "order-asc": ascending, "query-params": conditions}
    )


@dataclass(frozen=True)
class Request:
    conditions: Sequence[Mapping] = ()
    order_by: str | None = None
    ascending: bool = True

    @classmethod
    def parse(cls, spec: Spec | None) -> "Request":
        """Parse a request from a JSON string or a mapping. Null fields are treated as missing."""
        document = json.loads(spec) if isinstance(spec, str) else spec or {}
        if not isinstance(document, Mapping):
            raise ValueError(f"a request is a JSON object, not {document!r}")
        fields = {name: value for name, value in document.items() if value is not None}
        unsupported = sorted(set(fields) - set(REQUEST_FIELDS))
        if unsupported:
            raise ValueError(f"unsupported request fields: {', '.join(unsupported)}")
        if not isinstance(fields.get("order-asc", True), bool):
            raise ValueError(f"order-asc is true or false, not {fields['order-asc']!r}")
        return cls(
            _as_list(fields.get("query-params")),
            fields.get("order-by"),
            fields.get("order-asc", True),
        )

    def columns(self, available_columns: Sequence[str]) -> set[str]:
        """Return the subset of `available_columns` that the request filters or sorts by."""
        pending = list(self.conditions)
        names = [self.order_by]
        while pending:
            node = _as_condition(pending.pop())
            if node.get("cond-operator") in LOGICAL_OPERATORS:
                pending += _as_list(node.get("cond-values"))
            else:
                names.append(node.get("cond-column"))
        return {
            resolve_column(available_columns, name)
            for name in names
            if name is not None
        }

    def predicate(self, schema: StructType) -> Column:
        return _build_predicate(group("AND", *self.conditions), schema)

    def keys(
        self, schema: StructType, tiebreak: Sequence[str | SortKey] | None = None
    ) -> list[SortKey]:
        """Return the requested sort key followed by `tiebreak` (default: all atomic columns in schema order)."""
        if tiebreak is None:
            tiebreak = sortable_columns(schema)
        order_by = (
            None
            if self.order_by is None
            else f"`{resolve_column(schema.names, self.order_by)}`"
        )
        return sort_keys(order_by, self.ascending, tiebreak)

    def order(
        self, schema: StructType, tiebreak: Sequence[str | SortKey] | None = None
    ) -> list[Column]:
        return [key.order() for key in self.keys(schema, tiebreak)]


def sortable_columns(schema: StructType) -> list[str]:
    """Return the backtick-quoted names of all columns with an atomic type."""
    return [
        f"`{field.name}`" for field in schema if isinstance(field.dataType, AtomicType)
    ]


def filter_rows(df: DataFrame, spec: Spec | None) -> DataFrame:
    """Return the rows matching a request. Unknown columns or operators and incompatible values raise `ValueError`."""
    return df.filter(Request.parse(spec).predicate(df.schema))


def filter_and_sort(df: DataFrame, spec: Spec | None) -> DataFrame:
    """Return all rows matching a request, sorted if it specifies a sort column."""
    parsed = Request.parse(spec)
    filtered_df = filter_rows(df, spec)
    return (
        filtered_df
        if parsed.order_by is None
        else filtered_df.orderBy(parsed.order(df.schema))
    )


def filtered_query(
    df: DataFrame,
    spec: Spec | None,
    page: int = 0,
    page_size: int = DEFAULT_PAGE_SIZE,
    tiebreak: Sequence[str | SortKey] | None = None,
    after: str | None = None,
) -> DataFrame:
    """Filter, sort and return one page, adding each row's `position` in the page.

    Select the page by number, or pass a cursor as `after` (an empty string for the first page). With cursor
    pagination, each row also includes its own `cursor`.
    """
    parsed = Request.parse(spec)
    filtered_df = filter_rows(df, spec)
    if after is None:
        return get_page_by_number(
            filtered_df, parsed.keys(df.schema, tiebreak), page, page_size
        )
    if page:
        raise ValueError("a page has either a number or a cursor")
    return get_page_after_cursor(
        filtered_df, parsed.keys(df.schema, tiebreak), after, page_size
    )


def match_requests(
    df: DataFrame, specs: Mapping[object, Spec], label_column: str
) -> DataFrame:
    """Evaluate multiple requests in one scan, returning one row per match with the request name in `label_column`."""
    predicates = {
        name: Request.parse(spec).predicate(df.schema) for name, spec in specs.items()
    }
    if not predicates:
        raise ValueError("at least one request is needed")
    matched_names = F.array(
        [F.when(predicate, F.lit(name)) for name, predicate in predicates.items()]
    )
    matched_df = df.filter(_fold(operator.or_, list(predicates.values())))
    return matched_df.select(F.explode(matched_names).alias(label_column), "*").filter(
        F.col(label_column).isNotNull()
    )


def _build_predicate(node: object, schema: StructType) -> Column:
    node = _as_condition(node)
    op_name = node.get("cond-operator")
    values = _as_list(node.get("cond-values"))
    if op_name in LOGICAL_OPERATORS:
        return _combine_predicates(
            op_name, [_build_predicate(child, schema) for child in values]
        )
    if not isinstance(op_name, str) or op_name not in OPERATORS:
        raise ValueError(
            f"unknown operator {op_name!r}; the operators are {', '.join([*OPERATORS, *LOGICAL_OPERATORS])}"
        )
    arity, op_func = OPERATORS[op_name]
    if arity is not None and len(values) != arity:
        raise ValueError(f"{op_name} takes {arity} value(s), not {len(values)}")
    field = schema[resolve_column(schema.names, node.get("cond-column"))]
    literals = [
        _like_pattern(value, field) if op_name == "LIKE" else _to_literal(value, field)
        for value in values
    ]
    return op_func(F.col(f"`{field.name}`"), *literals)


def _combine_predicates(logical_op: str, predicates: list[Column]) -> Column:
    if logical_op == "NOT":
        if len(predicates) != 1:
            raise ValueError(f"NOT takes 1 condition, not {len(predicates)}")
        return ~predicates[0]
    if not predicates:
        return F.lit(logical_op == "AND")
    return _fold(operator.and_ if logical_op == "AND" else operator.or_, predicates)


def _fold(
    combine: Callable[[Column, Column], Column], predicates: list[Column]
) -> Column:
    """Combine predicates as a balanced tree, since chaining thousands of them overflows the JVM stack."""
    mid = len(predicates) // 2
    return (
        combine(_fold(combine, predicates[:mid]), _fold(combine, predicates[mid:]))
        if mid
        else predicates[0]
    )


def _as_condition(node: object) -> Mapping:
    if not isinstance(node, Mapping):
        raise ValueError(f"a condition is a JSON object, not {node!r}")
    return node


def _as_list(values: object) -> list:
    if values is not None and not isinstance(values, (list, tuple)):
        raise ValueError(f"expected a list, not {values!r}")
    return list(values or ())


def _to_literal(value: object, field: StructField) -> Column:
    """Convert a request value to a literal matching the field's type. Timestamps are ISO 8601 or epoch milliseconds."""
    dtype = field.dataType
    is_number = isinstance(value, (int, float)) and not isinstance(value, bool)
    if value is None or (isinstance(dtype, BooleanType) and isinstance(value, bool)):
        return F.lit(value)
    if is_number or isinstance(value, str):
        if isinstance(dtype, StringType):
            return F.lit(str(value))
        if isinstance(dtype, NumericType):
            return F.lit(_parse_number(value))
        if isinstance(dtype, (TimestampNTZType, TimestampType, DateType)):
            ts = EPOCH + timedelta(milliseconds=value) if is_number else as_utc(value)
            return (
                F.lit(ts.replace(tzinfo=timezone.utc))
                if isinstance(dtype, TimestampType)
                else timestamp_literal(ts)
            )
    raise ValueError(
        f"{value!r} cannot be compared with {field.name}, which is {dtype.simpleString()}"
    )


def _parse_number(value: int | float | str) -> int | float:
    """Parse a number, returning an int for 64-bit integer values so that IDs are not compared as doubles."""
    number = (
        int(value)
        if isinstance(value, int) or re.fullmatch(r" *-?[0-9]+ *", str(value))
        else float(value)
    )
    return (
        int(number)
        if -(2**63) <= number < 2**63 and number == int(number)
        else float(number)
    )


def _like_pattern(pattern: object, field: StructField) -> Column:
    """Build a LIKE pattern. Requests may backslash-escape any character; Spark allows only `%`, `_` and backslash."""
    if not isinstance(pattern, str) or not isinstance(field.dataType, StringType):
        raise ValueError(
            f"LIKE matches text with text, not {field.name} with {pattern!r}"
        )

    def unescape(match: re.Match) -> str:
        if not match[1]:
            raise ValueError(f"the pattern {pattern!r} ends in a lone backslash")
        return match[0] if match[1] in "%_\\" else match[1]

    return F.lit(re.sub(r"\\(.?)", unescape, pattern, flags=re.DOTALL))
