"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the source table directory. All stages except the
last preserve the input schema, including any extra columns. Empty input produces empty output.
Every stage processes the full text of each document, regardless of length.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.blocks import select_corpus, exclude_documents
from flowlens.llm.decontamination import find_leaks
from flowlens.llm.jaccard import deduplicate_by_class, find_similarity_classes
from flowlens.llm.packing import pack_pieces
from flowlens.llm.quality import filter_by_quality, train_quality_model
from flowlens.llm.repeats import remove_repeats
from flowlens.llm.tables import is_held_out, read_corpus_table
from flowlens.llm.tokens import tokenize_into_pieces
from flowlens.session import apply_defaults
from flowlens.storage.scratch import Workspace, materialize

MIN_REMAINING_PERCENT = 10


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null text is scored as an empty string, and duplicate rows get the same score. If no document has a training
    label, all documents are kept.
    """
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    return filter_by_quality(docs, train_quality_model(docs, labels))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates.

    Duplicate rows collapse to one. Documents with no words and rows with a null id are always kept, as is any text
    that shares its id with a longer text.
    """
    apply_defaults(spark)
    return deduplicate_by_class(docs, find_similarity_classes(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur earlier in the corpus, update `n_chars`, and drop documents that lose every word.

    Null or empty texts, rows with a null id, and texts that share an id with a longer text are left unchanged.
    Duplicate rows have the same passages removed.
    """
    apply_defaults(spark)
    has_removed_words = F.col("removed_words") > 0
    remaining_df = remove_repeats(docs).filter(
        ~has_removed_words | (F.col("removed_words") < F.col("n_words"))
    )
    row = F.col("original").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            F.when(has_removed_words, length).otherwise(F.col("original.n_chars")),
        )
    return remaining_df.select(row.alias("row")).select("row.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, including duplicate rows. Rows with a null text or id are kept.

    Removing repeated passages can push the overlap with an item below the leak threshold, so a document is also
    dropped if it contained the item in the source `documents` table and still contains part of it.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    leaks = find_leaks(docs, benchmark).select("doc_id")
    source_leaks = find_leaks(
        read_corpus_table(spark, sf_dir, "documents"), benchmark
    ).select("doc_id", "item_id")
    missed_leaks = materialize(exclude_documents(source_leaks, leaks))
    candidate_docs = select_corpus(docs).join(missed_leaks, "doc_id", "left_semi")
    partial_leaks = find_leaks(
        candidate_docs, benchmark, min_percent=MIN_REMAINING_PERCENT
    )
    return exclude_documents(
        docs,
        leaks.union(
            partial_leaks.select(missed_leaks.columns)
            .intersect(missed_leaks)
            .select("doc_id")
        ),
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece of each input row, with its token `ids` and its position in a training sequence.

    A null or empty text yields a single piece containing only the end token. Use
    `flowlens.llm.packing.assemble_sequences` to convert the result to one row per sequence.
    """
    return pack_pieces(
        tokenize_into_pieces(docs).withColumn("ids_crc32", F.crc32("ids"))
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in shared storage for the next stage to read."""
    with Workspace() as workspace:
        docs, previous_outputs = read_corpus_table(spark, sf_dir, "documents"), []
        for _, stage in STAGES:
            docs = workspace.store(stage(spark, docs, sf_dir))
            workspace.release(*previous_outputs)
            previous_outputs = [docs]
        return workspace.keep(docs)
