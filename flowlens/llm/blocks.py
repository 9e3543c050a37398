"""Helpers for running NumPy code over a corpus in size-bounded blocks and joining the results back to the corpus."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowlens.llm.arrays import from_binaries

Columns = Mapping[str, np.ndarray | pa.Array | list]

# A task's working memory is a small multiple of this size or of its longest text, whichever is larger.
BLOCK_BYTES = 2 * 2**20


def text_or_empty(column: str | Column = "text") -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(
        (F.col(column) if isinstance(column, str) else column).cast("string"), F.lit("")
    )


def select_corpus(docs: DataFrame) -> DataFrame:
    """Select `(doc_id, text)`, dropping rows with a null id and replacing null texts with the empty string."""
    return docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    ).where(F.col("doc_id").isNotNull())


def resolve_id_conflicts(df: DataFrame, text_col: str = "text") -> DataFrame:
    """When different texts share a `doc_id`, set it to null for all but the longest. Ties are broken by hash.

    If there are no duplicate ids, only the id column is scanned and the input is returned without being shuffled.
    """
    if (
        df.dropna(subset="doc_id")
        .groupBy("doc_id")
        .count()
        .where(F.col("count") > 1)
        .isEmpty()
    ):
        return df
    rank = F.struct(
        F.length(text_or_empty(text_col)).alias("length"),
        F.xxhash64(text_or_empty(text_col)).alias("hash"),
    )
    max_ranks = df.groupBy("doc_id").agg(F.max(rank).alias("strongest"))
    resolved = join_findings(df, max_ranks).withColumn(
        "doc_id", F.when(rank == F.col("strongest"), F.col("doc_id"))
    )
    return resolved.select(df.columns)


def select_corpus_without_id_conflicts(docs: DataFrame) -> DataFrame:
    """Like `select_corpus`, but also drop the rows whose id is set to null by `resolve_id_conflicts`."""
    return select_corpus(resolve_id_conflicts(select_corpus(docs)))


def join_findings(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Join a narrow table of findings, with one row per `doc_id`, to the documents.

    Findings grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    """
    return docs.join(findings.hint("shuffle_hash"), "doc_id", how)


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join the documents against `excluded` on `doc_id`, leaving their columns unchanged."""
    excluded_ids = excluded.select("doc_id").hint("shuffle_hash").alias("unwanted")
    return docs.alias("doc").join(
        excluded_ids, F.col("doc.doc_id") == F.col("unwanted.doc_id"), "left_anti"
    )


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive texts totalling at most `block_bytes`. An oversized text gets its own slice."""
    _, offsets = from_binaries(texts)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + block_bytes, side="right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema, reinterpreting uint64 hashes as Spark's signed longs."""

    def to_signed(values: np.ndarray | pa.Array | list) -> np.ndarray | pa.Array | list:
        return (
            values.view(np.int64)
            if isinstance(values, np.ndarray) and values.dtype == np.uint64
            else values
        )

    return pa.record_batch(
        [pa.array(to_signed(columns[field.name]), field.type) for field in schema],
        schema,
    )


def map_blocks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], ddl: str
) -> DataFrame:
    """Apply `func` to each block of rows, producing any number of rows. Blocks are sized by the `text` column."""
    schema = arrow_schema(ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in block_slices(batch["text"]):
                yield to_batch(func(batch[block]), schema)
            release_memory()

    return df.mapInArrow(process_batches, ddl)


def make_text_udf(
    func: Callable[..., Columns], ddl: str, block_bytes: int = BLOCK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns one struct per text. `func` receives a block of texts and any extra columns."""
    schema = arrow_schema(ddl)

    def run(*columns: pa.Array) -> pa.Array:
        blocks = (
            [column[block] for column in columns]
            for block in block_slices(columns[0], block_bytes)
        )
        structs = [to_batch(func(*block), schema).to_struct_array() for block in blocks]
        release_memory()
        return pa.chunked_array(structs, pa.struct(schema)).combine_chunks()

    udf = F.arrow_udf(run, ddl)
    return lambda text_col, *extra_cols: udf(text_or_empty(text_col), *extra_cols)


def release_memory() -> None:
    """Release unused memory to the OS. Spark keeps idle Python workers, which would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` so that all rows with the same key are in one batch."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
