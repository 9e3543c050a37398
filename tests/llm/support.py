"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_sample_folder

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "one",
    "ONE",
    "\x00",
    "a b c　 d\x85 e\x1c f",
    "ÉCOLE école İstanbul Kelvin straße 漢字 テキスト 😀😀 é",
    "  leading and trailing  \n\n",
    "x" * 5000,
    "same " * 400,
    "1234 5678 !!! ???",
]

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "score size words original row cut repeats spans n_words kept label bucket component_id n_shingles piece key "
    "place content coverage removed_words"
).split()


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate a random word sequence that is unique to the seed, unless the vocabulary is tiny."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None] | Mapping, num_partitions: int = 3
) -> DataFrame:
    """Build a `(doc_id, text)` DataFrame. Ids are the keys if `texts` is a mapping, otherwise sequential from 0."""
    return make_documents_df_from_rows(
        spark,
        texts.items() if isinstance(texts, Mapping) else enumerate(texts),
        num_partitions,
    )


def make_documents_df_from_rows(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(num_partitions)


def add_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return rows.withColumns(
        {name: F.lit("extra") for name in CLASHING_COLUMNS if name not in rows.columns}
    )


def by_id(rows: DataFrame, key: str = "doc_id") -> dict:
    """Collect the rows into a dict indexed by the `key` column, asserting that it is unique."""
    collected = rows.toArrow().to_pylist()
    rows_by_key = {row[key]: row for row in collected}
    assert len(rows_by_key) == len(collected)
    return rows_by_key


def load_sample_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{get_sample_folder(scale)}/{table}.parquet").to_pylist()


def load_sample_texts(scale: str = "sf0.01") -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in load_sample_rows("documents", scale)}


def write_tables(folder: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


def run_corpus_sql(source: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(source).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()
