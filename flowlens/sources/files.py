"""Readers for folders of raw files: daily server logs and saved JSON payloads."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from flowlens.operators.joins import skew_join
from flowlens.session import apply_defaults
from flowlens.storage.scratch import materialize


def _path_suffix(uri_column: str, num_segments: int) -> Column:
    """Return the last `num_segments` segments of the file path in `uri_column`, URL-decoded."""
    return F.url_decode(
        F.replace(
            F.substring_index(uri_column, "/", -num_segments), F.lit("+"), F.lit("%2B")
        )
    )


def read_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files `<folder>/<server>/<log file>` as `(file, line_no, line)`, with 1-based line numbers.

    Spark splits large files into blocks, so no task has to hold an entire file.
    """
    return _read_numbered_lines(
        spark, folder, Window.partitionBy("file").orderBy("block")
    )


def read_lines_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """Read one job's text output in `folder` as `(position, line)`, with 0-based positions across all files."""
    lines = _read_numbered_lines(
        spark, folder, Window.orderBy(F.length("file"), "file", "block")
    )
    return lines.select((F.col("line_no") - 1).alias("position"), "line")


def _read_numbered_lines(
    spark: SparkSession, folder: str, block_window: WindowSpec
) -> DataFrame:
    """Read and number the lines of each block, offset by the line count of the preceding blocks."""
    apply_defaults(spark)
    lines = materialize(
        spark.read.text(folder, recursiveFileLookup=True).select(
            _path_suffix("_metadata.file_path", 2).alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line"),
        )
    )
    block_stats = lines.groupBy("file", "block").agg(
        F.count("*").alias("lines"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("lines").over(block_window)
    offsets = block_stats.select(
        "file", "block", (last_line_no - F.col("last_serial")).alias("shift")
    )
    return skew_join(lines, offsets, ["file", "block"]).select(
        "file", (F.col("serial") + F.col("shift")).alias("line_no"), "line"
    )


def read_payload_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in `folder` as `(name, body)`, one row per file."""
    apply_defaults(spark)
    text_df = spark.read.text(folder, wholetext=True)
    bodies = text_df.select(
        _path_suffix("_metadata.file_path", 1).alias("name"),
        F.col("value").alias("body"),
    )
    # The scan skips empty files, so take the names from Spark's file listing.
    file_names = _list_input_files(text_df).select(_path_suffix("uri", 1).alias("name"))
    return file_names.join(bodies, "name", "left").fillna({"body": ""})


def _list_input_files(df: DataFrame) -> DataFrame:
    """Return the `uri` of each input file of `df`. The file list stays in the JVM."""
    spark = df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).toDF("uri")
