"""Export full datasets through mappers and read back the output that clients receive."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.operators import mappers
from flowlens.sources.files import read_lines_in_order
from flowlens.storage.tables import Store


def export_in_order(store: Store, name: str, df: DataFrame, mapper: str) -> DataFrame:
    """Overwrite the export `name` with `df` in the mapper's format and return the written `(position, line)` rows.

    Tasks write in parallel. Reading the files in filename order preserves the order of sorted input.
    """
    store.export(name, mappers.as_lines(mappers.MAPPERS.apply(mapper, df)))
    (folder,) = store.table(name).folders()
    return read_lines_in_order(store.spark, folder)


def with_exported_values(
    lines: DataFrame, source_df: DataFrame, mapper: str
) -> DataFrame:
    """Parse the columns of `source_df` from the exported lines and add them with snake_case names.

    Values omitted by the mapper are null. Timestamps are epoch milliseconds.
    """
    schema = mappers.to_records(source_df).schema
    is_positional = mapper == mappers.POSITIONAL
    json_paths = [
        f"$[{i}]" if is_positional else f"$['{name}']"
        for i, name in enumerate(schema.names)
    ]
    value_cols = [
        F.try_variant_get("parsed", path, "variant")
        .try_cast(field.dataType)
        .alias(_snake_case(field.name))
        for path, field in zip(json_paths, schema)
    ]
    return lines.withColumn("parsed", F.try_parse_json("line")).select(
        "position", *value_cols, "line"
    )


def _snake_case(name: str) -> str:
    snake_name = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name).lower()
    return (
        f"{snake_name}_value"
        if snake_name in ("mapper", "position", "line")
        else snake_name
    )
