"""Validate and parse JSON lists. A malformed payload affects only its own row."""

import hashlib
import sys
from collections.abc import Mapping

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.documents import (
    extract_json_array,
    json_integer,
    json_string,
    parse_json_document,
)
from flowlens.functions.evaluation import evaluate_once
from flowlens.functions.oversized import (
    field_of,
    null_elements,
    parse_with_oversized_fallback,
    split_json_array,
)

# Pickle `fingerprint` by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MISSING_NAME = "missing_name"
BAD_PAYLOAD = "bad_payload"
FIELD_READERS = {"integer": json_integer, "string": json_string}


def parse_item_lists(
    payloads: DataFrame, body: str = "body", name: str = "name"
) -> DataFrame:
    """Parse each payload and add its array elements, `no_of_items` and `error`.

    Elements go in `items` as variants, or in `oversized` if the list exceeds Spark's parser limits. The name is
    required and the body must be a JSON array. Otherwise, `error` gives the reason and the other new columns are null.
    """
    has_name = F.col(name).isNotNull()

    def parse(df: DataFrame) -> DataFrame:
        items = evaluate_once(
            F.when(has_name, extract_json_array(parse_json_document(F.col(body)), "$"))
        )
        return df.withColumn("items", items).withColumn("oversized", null_elements())

    def parse_oversized(df: DataFrame) -> DataFrame:
        elements = F.when(has_name, split_json_array(F.col(body), F.lit("$")))
        return df.withColumns(
            {"items": F.lit(None).cast("array<variant>"), "oversized": elements}
        )

    item_count = F.coalesce(F.array_size("items"), F.array_size("oversized"))
    error = F.when(~has_name, MISSING_NAME).when(item_count.isNull(), BAD_PAYLOAD)
    return parse_with_oversized_fallback(
        payloads, body, parse, parse_oversized
    ).withColumns({"no_of_items": item_count, "error": error})


def prepare_for_storage(parsed: DataFrame, body: str = "body") -> DataFrame:
    """Serialize the items from `parse_item_lists` as JSON strings, retaining the raw body only for failed rows."""
    json_items = F.transform(
        "items", lambda item: F.coalesce(F.to_json(item), F.lit("null"))
    )
    failed_body = F.when(F.col("error").isNotNull(), F.col(body))
    return parsed.withColumns(
        {"items": F.coalesce(json_items, "oversized.json"), body: failed_body}
    ).drop("oversized")


def item_rows(
    parsed: DataFrame, key: str, fields: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Explode the output of `parse_item_lists` into one row per item, with a zero-based `pos` and a column per field.

    Each spec in `fields` gives a JSON `key` and its `type` (`integer` or `string`). Type mismatches yield null.
    """

    def extract_field(spec: Mapping[str, str]) -> Column:
        value = FIELD_READERS[spec["type"]](
            F.try_variant_get("item.items", f"$['{spec['key']}']", "variant")
        )
        return F.coalesce(
            value, field_of(F.col("item.oversized"), spec["type"], spec["key"])
        )

    zipped = F.arrays_zip(
        *(F.coalesce(name, F.array()).alias(name) for name in ("items", "oversized"))
    )
    items = parsed.select(key, F.posexplode(zipped).alias("pos", "item"))
    return items.select(
        key,
        "pos",
        *(extract_field(spec).alias(column) for column, spec in fields.items()),
    )


def fingerprint(name: str, body: str | None) -> dict[str, object]:
    """Return a payload's size in bytes and SHA-256 checksum for verifying later copies. Used as a work item handler."""
    if not body:
        raise ValueError(f"the payload of {name!r} is empty")
    content = body.encode()
    return {"body_bytes": len(content), "checksum": hashlib.sha256(content).hexdigest()}
