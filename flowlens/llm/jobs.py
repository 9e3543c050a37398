"""Corpus preparation jobs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.archives import (
    locate_records,
    read_records,
    summarize_captures,
    write_packages,
)
from flowlens.llm.blocks import text_or_empty
from flowlens.llm.chat import format_reply_trees, format_turns
from flowlens.llm.compression import apply_quality_rules
from flowlens.llm.decontamination import (
    MIN_COVERAGE_PERCENT,
    MIN_TILE_WORDS,
    find_leaks,
    flag_contaminated,
)
from flowlens.llm.jaccard import find_similarity_classes
from flowlens.llm.language import MAX_TEXTS, identify_languages, train_language_model
from flowlens.llm.licenses import (
    LICENSE_NAME_TEMPLATES,
    TEMPLATES,
    count_words,
    find_license_spans,
    read_templates,
    row_key,
)
from flowlens.llm.merkle import MerkleManifest, TreeShape, build_manifest
from flowlens.llm.negatives import (
    MiningConfig,
    build_angle_index,
    mine_hard_negatives,
    load_or_build_angle_index,
)
from flowlens.llm.overlaps import SimilarityConfig
from flowlens.llm.packing import pack_pieces
from flowlens.llm.quality import (
    MAX_EXAMPLES,
    MIN_GOOD_SCORE,
    quality_score,
    train_quality_model,
)
from flowlens.llm.repeats import SuffixSampling, remove_repeats
from flowlens.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_layout,
    find_shard_moves,
    compute_placement,
    write_shards,
)
from flowlens.llm.tables import is_held_out, read_corpus_table
from flowlens.llm.tokens import SEQUENCE_TOKENS, tokenize_into_pieces
from flowlens.sources.fingerprints import fingerprint
from flowlens.storage.scratch import materialize, create_scratch_folder
from flowlens.storage.tables import Store


def license_scan(
    spark: SparkSession, source: str, license_texts: str | None = None
) -> DataFrame:
    """Report the licenses that each document mentions or quotes, and their positions.

    `n_base`, `first_word`, `last_word` and `base_labels` describe exact mentions of the four most common licenses.
    `labels` and `score` (the highest span score, or 0) cover all templates: the built-in names and notices, and the
    full license texts in the `license_texts` folder.
    """
    docs = read_corpus_table(spark, source, "documents")
    templates = TEMPLATES + (
        read_templates(spark, license_texts) if license_texts else ()
    )

    def when_name_match(column: str) -> Column:
        return F.when(F.col("template") < len(LICENSE_NAME_TEMPLATES), F.col(column))

    def concat_distinct(labels: str | Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(labels)), ",")

    by_document = find_license_spans(docs, templates).groupBy("row_key")
    license_summary = by_document.agg(
        F.count(when_name_match("label")).alias("n_base"),
        F.min(when_name_match("first_word")).alias("first_word"),
        F.max(when_name_match("first_word")).alias("last_word"),
        concat_distinct(when_name_match("label")).alias("base_labels"),
        concat_distinct("label").alias("labels"),
        F.max("score").alias("score"),
    )
    word_counts = docs.select("doc_id", row_key(), count_words("text").alias("n_words"))
    report = word_counts.join(license_summary, "row_key", "left").drop("row_key")
    return report.fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def repeated_passages(
    spark: SparkSession, source: str, min_words: int = 50
) -> DataFrame:
    """Remove passages that occur earlier in the corpus from each document, and report the removed spans."""
    sampling = SuffixSampling(min_words, head_words=max(min_words // 3, 1))
    return remove_repeats(read_corpus_table(spark, source, "documents"), sampling).drop(
        "original"
    )


def benchmark_leaks(
    spark: SparkSession,
    source: str,
    min_tile: int = MIN_TILE_WORDS,
    min_percent: int = MIN_COVERAGE_PERCENT,
) -> DataFrame:
    """Flag documents that contain most of a benchmark item, even if its passages are reordered."""
    docs, benchmark = (
        read_corpus_table(spark, source, table) for table in ("documents", "benchmark")
    )
    return flag_contaminated(docs, find_leaks(docs, benchmark, min_tile, min_percent))


def formatted_conversations(
    spark: SparkSession, source: str, branches: int = 1
) -> DataFrame:
    """Apply the chat template to each conversation and mark the text spans to train on.

    If the table has a `parent_id` column (referencing `message_id`, or `turn` if that is absent), each conversation is
    treated as a reply tree, and its top `branches` branches by `score` are formatted.
    """
    messages = read_corpus_table(spark, source, "conversations")
    if "parent_id" not in messages.columns:
        return format_turns(messages)
    defaults = {"message_id": F.col("turn"), "score": F.lit(0.0)}
    missing_columns = {
        name: column
        for name, column in defaults.items()
        if name not in messages.columns
    }
    return format_reply_trees(messages.withColumns(missing_columns), branches=branches)


def quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Compute quality metrics for each document, and reject those that are too short, repetitive or incompressible."""
    return apply_quality_rules(read_corpus_table(spark, source, "documents"))


def packing_plan(
    spark: SparkSession,
    source: str,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Pack tokenized document pieces into training sequences, replacing each piece's token ids with a checksum."""
    pieces = tokenize_into_pieces(
        read_corpus_table(spark, source, "documents"), tokenizer_file, capacity
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def archived_pages(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Archive all pages in ZIP-packaged WARC files, read them back, and report how each page was captured."""
    packages = write_packages(
        read_corpus_table(spark, source, "pages"),
        folder or create_scratch_folder(spark),
    )
    return summarize_captures(read_records(locate_records(packages)))


def near_duplicate_classes(
    spark: SparkSession, source: str, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Cluster near-duplicate documents into connected components by the Jaccard similarity of their shingles."""
    return find_similarity_classes(
        read_corpus_table(spark, source, "documents"),
        SimilarityConfig(shingle_words, percent),
    )


def quality_scores(
    spark: SparkSession, source: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Train a quality classifier on the labels that are not held out, and score every document."""
    docs, labels = (
        read_corpus_table(spark, source, table) for table in ("documents", "labels")
    )
    model = train_quality_model(docs, labels.filter(~is_held_out()), max_examples)
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), quality_score(model).alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= MIN_GOOD_SCORE).cast("int")
    )


def document_languages(
    spark: SparkSession, source: str, max_texts: int = MAX_TEXTS
) -> DataFrame:
    """Train a language identifier on the documents that are not held out, and label every document and its spans."""
    docs = read_corpus_table(spark, source, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out()), max_texts)
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), *predictions.columns[1:]
    )


def shard_plan(spark: SparkSession, source: str, n_shards: int = 16) -> DataFrame:
    """Assign each document a shard and a slot, and report which shard it would get if one more shard were added.

    `law` is always `key`: placement depends only on the id and the shard count. `size` is the text's length in UTF-8
    bytes plus one for a separator, and the text is replaced by a checksum. Null text is treated as empty.
    """
    docs = read_corpus_table(spark, source, "documents")
    text = text_or_empty()
    size = F.octet_length(text).cast("long") + 1
    doc_stats = materialize(
        docs.select("doc_id", size.alias("size"), F.crc32(text).alias("text_crc32"))
    )
    assigned = assign_shards(
        doc_stats, build_uniform_layout(n_shards), shuffle_by=doc_stats.columns
    )
    scale_out_shard = compute_placement(
        F.col("document.doc_id"), build_uniform_layout(n_shards + 1)
    )["shard"].alias("grown_shard")
    return assigned.select(
        "document.*",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        scale_out_shard,
        "region",
        "rack",
    )


def sharded_corpus(
    spark: SparkSession,
    source: str,
    folder: str | None = None,
    layout: Sequence[Mapping] | int = 16,
    key: str = "doc_id",
) -> DataFrame:
    """Write all documents as shards in a new folder, and return the document count of each non-empty shard.

    `layout` is either a number of equally weighted shards or a list of shard specs, each with `region`, `rack` and
    `number`, and optionally `weight` or `vacant`.
    """
    assigned = assign_shards(
        read_corpus_table(spark, source, "documents"), _parse_layout(layout), key
    )
    folder = folder or f"{create_scratch_folder(spark)}/shards"
    write_shards(assigned, folder)
    written = spark.read.schema(assigned.schema).parquet(folder)
    return written.groupBy("region", "rack", "shard").agg(
        F.count("*").alias("n_documents")
    )


def shard_moves(
    spark: SparkSession,
    source: str,
    layout: Sequence[Mapping] | int = 16,
    new_layout: Sequence[Mapping] | int = 17,
    key: str = "doc_id",
) -> DataFrame:
    """List the documents that must move when shards are added, removed or reweighted, and how far each one moves."""
    docs = read_corpus_table(spark, source, "documents")
    return find_shard_moves(docs, _parse_layout(layout), _parse_layout(new_layout), key)


def corpus_manifest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    arity: int = 3,
    stride: int = 4,
) -> DataFrame:
    """Write a Merkle manifest of all documents, and return each document's inclusion proof."""
    docs = read_corpus_table(spark, source, "documents")
    return build_manifest(docs, Store(spark, output), TreeShape(arity, stride)).proofs()


def document_proofs(
    spark: SparkSession, source: str, output: str, root: str | None = None
) -> DataFrame:
    """Return inclusion proofs from the manifest in `output` for the source documents, which may be a small subset.

    Ids missing from the manifest are omitted. If a published `root` is given, a manifest with a different root is
    rejected.
    """
    return _load_verified_manifest(spark, output, root).proofs(
        read_corpus_table(spark, source, "documents")
    )


def manifest_violations(
    spark: SparkSession, source: str, output: str, root: str | None = None
) -> DataFrame:
    """List the documents that were changed, removed or added since the manifest in `output` was written.

    If a published `root` is given, a manifest with a different root is rejected, so rebuilding it cannot hide changes.
    """
    results = _load_verified_manifest(spark, output, root).verify(
        read_corpus_table(spark, source, "documents")
    )
    violation = (
        F.when(F.col("leaf").isNull(), "added")
        .when(F.col("folded_root").isNull(), "removed")
        .otherwise("changed")
    )
    return results.filter(~F.col("verified")).select("doc_id", violation.alias("fault"))


def hard_negatives(
    spark: SparkSession,
    source: str,
    anchor_step: int = 50,
    positives: int = MiningConfig.positives,
    negatives: int = MiningConfig.negatives,
    min_percent: int = MiningConfig.min_percent,
    max_percent: int = MiningConfig.max_percent,
    index_folder: str | None = None,
) -> DataFrame:
    """Pair each embedding whose id is a multiple of `anchor_step` with its top positives and their hard negatives.

    If `index_folder` is set, the index is persisted there and reused until the embedding files change.
    """
    config = MiningConfig(positives, negatives, min_percent, max_percent)
    embeddings = read_corpus_table(spark, source, "embeddings")
    if index_folder:
        index = load_or_build_angle_index(
            embeddings,
            Store(spark, index_folder),
            fingerprint(spark, source, ["embeddings"]),
        )
    else:
        index = build_angle_index(embeddings)
    return mine_hard_negatives(index, F.col("vec_id") % anchor_step == 0, config)


def _parse_layout(layout: Sequence[Mapping] | int) -> list[Shard]:
    return (
        build_uniform_layout(layout)
        if isinstance(layout, int)
        else [Shard(**shard) for shard in layout]
    )


def _load_verified_manifest(
    spark: SparkSession, output: str, root: str | None
) -> MerkleManifest:
    manifest = MerkleManifest(Store(spark, output))
    if root is not None and root.lower() != manifest.root:
        raise ValueError(
            f"the manifest in {output} has the root {manifest.root}, not {root}"
        )
    return manifest
