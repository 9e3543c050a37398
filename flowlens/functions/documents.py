"""Strict, typed JSON parsing using Spark's variant type.

`from_json` accepts single quotes and coerces numbers to strings and single objects to arrays. Variants preserve each
value's JSON type, so a field with the wrong type can be detected without losing the other fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_json_document(text: Column) -> Column:
    """Parse the text as a variant, returning null unless the entire text is a single JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an array
    with its own hash as a sentinel, which must parse as the second and last element.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )

    def unwrap_if_valid(elements: Column) -> Column:
        return F.when(
            (F.size(elements) == 2)
            & (F.get(elements, 1).try_cast("string") == sentinel),
            F.get(elements, 0),
        )

    return F.transform(F.array(wrapped.try_cast("array<variant>")), unwrap_if_valid)[0]


def extract_json_array(
    document: Column, path: str, element_type: str = "variant"
) -> Column:
    """Return the array at a JSON path, or null if there is none. Elements that cannot be cast become null."""
    return F.try_variant_get(document, path, f"array<{element_type}>")


def json_string(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def json_integer(value: Column) -> Column:
    """Return the value if it is a JSON integer that fits in 64 bits, otherwise null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.cast("long"))
