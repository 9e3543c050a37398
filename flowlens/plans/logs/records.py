"""Parse log lines `(file, line_no, line)` into records.

A header is a line such as `2023-06-30 12:05:50,089 INFO  [category] (thread) message`. A record is a header
plus its continuation lines in the same file, such as stack frames. File paths start with the server ID.
"""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.evaluation import evaluate_once
from flowlens.functions.text import substring_after, extract_or_null
from flowlens.operators.joins import skew_join
from flowlens.operators.slicing import build_slice_id
from flowlens.storage.tables import WRITTEN_IN_COLUMN

# With (?d), a dot matches every character but the line feed.
HEADER_PATTERN = r"(?d)\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3} [A-Z]+ +\[[^\]]*\] \(.*?\) .*\z"
HEADER_FIELDS = ("ts", "level", "category", "thread")


def extract_server_id() -> Column:
    return F.substring_index("file", "/", 1).alias("server_id")


def _extract_header_fields() -> dict[str, Column]:
    """Extract the fields of a known header line. Splitting on delimiters avoids a regex match per field."""
    line = F.col("line")
    ts = F.concat_ws(".", F.substring(line, 1, 19), F.substring(line, 21, 3)).try_cast(
        "timestamp_ntz"
    )
    thread_and_message = substring_after(line, "] (")
    return {
        "ts": F.when(~line.startswith("0000"), ts),
        "level": F.substring(F.substring_index(line, " ", 3), 25, 2**30),
        "category": substring_after(F.substring_index(line, "]", 1), "["),
        "thread": F.substring_index(thread_and_message, ") ", 1),
        "message": substring_after(thread_and_message, ") "),
    }


def parse_headers(lines: DataFrame, containing: str = "") -> DataFrame:
    """Parse header lines into `server_id`, `ts`, `level`, `category`, `thread` and `message`.

    `ts` is null for invalid timestamps. `containing` is a literal substring that prefilters lines during the
    scan, before any regex runs.
    """
    candidates = (
        lines.filter(F.col("line").contains(containing)) if containing else lines
    )
    header_cols = [expr.alias(name) for name, expr in _extract_header_fields().items()]
    return candidates.filter(F.col("line").rlike(HEADER_PATTERN)).select(
        "file", "line_no", extract_server_id(), *header_cols
    )


def _classify_lines(lines: DataFrame) -> DataFrame:
    """Add `is_header`, the header fields (null on continuation lines) and `text` (header message or raw line)."""
    header_fields = _extract_header_fields()
    is_header = F.col("is_header")
    return lines.withColumn("is_header", F.col("line").rlike(HEADER_PATTERN)).select(
        "file",
        "line_no",
        "is_header",
        *(F.when(is_header, header_fields[name]).alias(name) for name in HEADER_FIELDS),
        F.when(is_header, header_fields["message"])
        .otherwise(F.col("line"))
        .alias("text"),
        "line",
    )


def _aggregate_by_record(
    lines: DataFrame, classified_lines: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregate lines per record. `record_no` is the header's line number, or null before a file's first header.

    Oversized files are sliced at headers to limit skew. No record spans slices, so the window and the aggregation
    share one shuffle.
    """
    slice_id = build_slice_id(
        lines, ["file"], ["line_no"], cut_before=F.col("line").rlike(HEADER_PATTERN)
    )
    partition_keys = ["file"] if slice_id is None else ["file", "_slice"]
    sliced = (
        classified_lines
        if slice_id is None
        else classified_lines.withColumn("_slice", slice_id)
    )
    running_window = (
        Window.partitionBy(partition_keys)
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    numbered = sliced.withColumn(
        "record_no",
        F.max(F.when(F.col("is_header"), F.col("line_no"))).over(running_window),
    )
    return numbered.groupBy(*partition_keys, "record_no").agg(
        *(F.max(name).alias(name) for name in HEADER_FIELDS), *aggregates
    )


def assemble_records(lines: DataFrame) -> DataFrame:
    """Return one row per record with its full `message`. Lines before a file's first header also form a record."""
    ordered_texts = F.sort_array(F.collect_list(F.struct("line_no", "text")))["text"]
    records = _aggregate_by_record(
        lines,
        _classify_lines(lines),
        F.min("line_no").alias("line_no"),
        F.array_join(ordered_texts, "\n").alias("message"),
        F.count("*").alias("line_count"),
    )
    return records.select(
        "file", "line_no", extract_server_id(), *HEADER_FIELDS, "message", "line_count"
    )


def newest_loads(records: DataFrame) -> DataFrame:
    """Keep only the records from each file's latest load. Used as the merge rule for stored record tables."""
    latest_loads = records.groupBy("file").agg(
        F.max(WRITTEN_IN_COLUMN).alias(WRITTEN_IN_COLUMN)
    )
    return skew_join(records, latest_loads, ["file", WRITTEN_IN_COLUMN], "left_semi")


def scan_records(
    lines: DataFrame,
    first: Mapping[str, Column],
    last: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per record with its header fields and values extracted from its lines.

    Each value is an expression over one line's `line`, `text` and `is_header`, aggregated to the `first` or `last`
    non-null result per record. Only these values are shuffled: continuation lines that yield none, such as stack
    frames, are dropped in the scan, and the full record text is never assembled.
    """
    agg_specs = [(name, expr, F.min_by) for name, expr in first.items()]
    agg_specs += [(name, expr, F.max_by) for name, expr in (last or {}).items()]
    extracted = evaluate_once(
        F.struct([expr.alias(name) for name, expr, _ in agg_specs])
    )
    is_relevant = reduce(
        operator.or_,
        [F.col(name).isNotNull() for name, _, _ in agg_specs],
        F.col("is_header"),
    )
    relevant_lines = (
        _classify_lines(lines)
        .withColumn("found", extracted)
        .select("*", "found.*")
        .filter(is_relevant)
    )
    aggregates = [
        agg_fn(name, F.when(F.col(name).isNotNull(), F.col("line_no"))).alias(name)
        for name, _, agg_fn in agg_specs
    ]
    records = _aggregate_by_record(lines, relevant_lines, *aggregates).filter(
        F.col("record_no").isNotNull()
    )
    return records.withColumnRenamed("record_no", "line_no").withColumn(
        "server_id", extract_server_id()
    )


def search(
    lines: DataFrame,
    category: str | None,
    text: str | None,
    fields: Mapping[str, Mapping],
) -> DataFrame:
    """Return records whose category matches the regex `category`, or that have a line matching `text`.

    As with `grep`, patterns are matched line by line. Each entry in `fields` has a `pattern`, an optional `group`
    (default 1) and an optional `type` (default string). It produces a column with the record's first match, or null
    if there is no match or the cast fails.
    """
    field_exprs = {
        name: extract_or_null(F.col("text"), field["pattern"], field.get("group", 1))
        for name, field in fields.items()
    }
    _validate_field_names(fields)
    matches_text = F.lit(False) if text is None else F.col("text").rlike(text)
    matches_category = (
        F.lit(False) if category is None else F.col("category").rlike(category)
    )
    records = scan_records(
        lines,
        {**field_exprs, "_matches": F.when(matches_category | matches_text, True)},
    ).filter("_matches")
    typed_cols = [
        F.col(name).try_cast(field.get("type", "string")).alias(name)
        for name, field in fields.items()
    ]
    return records.select("file", "line_no", "ts", "level", "category", *typed_cols)


def search_records(
    records: DataFrame,
    category: str | None,
    text: str | None,
    fields: Mapping[str, Mapping],
) -> DataFrame:
    """Run the equivalent of `search` on assembled records, without a shuffle."""
    _validate_field_names(fields)
    lines = F.split("message", "\n")

    def extract_first_match(field: Mapping) -> Column:
        matches = F.transform(
            lines,
            lambda line: extract_or_null(line, field["pattern"], field.get("group", 1)),
        )
        return F.get(F.array_compact(matches), 0).try_cast(field.get("type", "string"))

    matches_text = (
        F.lit(False) if text is None else F.exists(lines, lambda line: line.rlike(text))
    )
    matches_category = (
        F.lit(False) if category is None else F.col("category").rlike(category)
    )
    matched_records = records.filter(
        F.col("level").isNotNull() & (matches_category | matches_text)
    )
    typed_cols = [
        extract_first_match(field).alias(name) for name, field in fields.items()
    ]
    return matched_records.select(
        "file", "line_no", "ts", "level", "category", *typed_cols
    )


def _validate_field_names(fields: Mapping[str, Mapping]) -> None:
    if conflicting_names := sorted(
        set(fields)
        & {"file", "line_no", "line", "text", "is_header", "record_no", *HEADER_FIELDS}
    ):
        raise ValueError(
            f"the field names {conflicting_names} belong to the record itself"
        )
