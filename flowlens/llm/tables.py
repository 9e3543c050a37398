"""Read corpus tables and split documents into training and held-out sets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.session import apply_defaults

FOLDS, HELD_OUT_FOLD = 4, 2


def read_corpus_table(
    spark: SparkSession, source_dir: str, table_name: str
) -> DataFrame:
    """Read `<table_name>.parquet` from `source_dir`."""
    return apply_defaults(spark).read.parquet(
        f"{source_dir.rstrip('/')}/{table_name}.parquet"
    )


def is_held_out() -> Column:
    """Return whether `doc_id` falls in the 25% of documents held out from training. Null ids are not held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(HELD_OUT_FOLD)
