"""Exact Jaccard similarity join of documents on their word shingles.

Identical shingle sets are deduplicated before the join, and `overlaps` indexes the distinct sets into posting lists of
candidates. To build similarity classes (connected components), each list's members are verified against its most
central set. Lists that remain skewed are retried with other centres while that keeps shrinking them. Finally, all
remaining cross-class pairs are verified. The cost is therefore linear in the size of a near-duplicate cluster, and no
match is missed.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.blocks import (
    join_findings,
    select_corpus_without_id_conflicts,
    resolve_id_conflicts,
)
from flowlens.llm.overlaps import (
    SUBSET_SIZE,
    SimilarityConfig,
    count_classes_in_skewed_lists,
    build_posting_entries,
    pairs_across_classes,
    pairs_with_centres,
    filter_unresolved_entries,
    with_sketches,
)
from flowlens.llm.shingles import find_shared_shingles, summarize_sets
from flowlens.operators.components import connected_components
from flowlens.operators.joins import skew_join
from flowlens.storage.scratch import Workspace

PRUNING_RATIO_THRESHOLD = 0.9


def find_similarity_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per `doc_id` with `n_shingles` and `component_id`, the lowest id in its connected component.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle size forms a
    single shingle. A null text, or one without words, has an empty set and matches nothing. Rows with a null id are
    dropped, and duplicate rows count once. If different texts share an id, all but the longest are treated as having
    a null id. Other columns are ignored, and an empty input gives an empty result.
    Long texts are compared on all their shingles, without truncation.
    """
    with Workspace() as workspace:
        members, sets, entries = _prepare_sets(docs, similarity, workspace)
        labelled = _with_class(
            members, _cluster_sets(sets, entries, similarity, workspace)
        )
        return workspace.keep(
            workspace.store(
                labelled.selectExpr(
                    "doc_id", "size AS n_shingles", "class AS component_id"
                )
            )
        )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets `(one, other, overlap, jaccard)` and the `(doc_id, set_id)` mapping.

    A set's id is the lowest `doc_id` with that set, and `one < other`. The output is quadratic in the size of a
    near-duplicate cluster, so prefer `find_similarity_classes` for a full corpus. Both handle edge cases the same way.
    """
    with Workspace() as workspace:
        members, sets, entries = _prepare_sets(docs, similarity, workspace)
        postings = workspace.store(
            with_sketches(filter_unresolved_entries(entries, similarity), sets)
        )
        pairs = workspace.keep(
            workspace.store(
                _verify(pairs_across_classes(postings, similarity), sets, similarity)
            )
        )
        return pairs, workspace.keep(members).select("doc_id", "set_id")


def count_links(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Count the other documents each one matches, as `(doc_id, n_links)`, from the output of `find_similar_pairs`.

    Duplicates are counted per set and never expanded into document pairs.
    """
    doc_counts = members.groupBy("set_id").agg(F.count("*").alias("copies"))
    directed_edges = pairs.selectExpr(
        "stack(2, one, other, other, one) AS (own, set_id)"
    )
    cross_set = skew_join(directed_edges, doc_counts, "set_id").select("own", "copies")
    same_set = doc_counts.select("set_id", F.col("copies") - 1)
    totals = (
        cross_set.union(same_set)
        .groupBy(F.col("own").alias("set_id"))
        .agg(F.sum("copies").alias("n_links"))
    )
    return skew_join(members, totals, "set_id").select("doc_id", "n_links")


def deduplicate_by_class(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Keep one row for each class representative, plus the rows that were not compared because they lack an id.

    The schema of `docs` is preserved.
    """
    rows = resolve_id_conflicts(
        docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long")),
        "row.text",
    )
    representatives = classes.filter(F.col("doc_id") == F.col("component_id")).select(
        "doc_id"
    )
    deduplicated = join_findings(rows, representatives, "left_semi").dropDuplicates(
        ["doc_id"]
    )
    return deduplicated.unionByName(rows.filter(F.col("doc_id").isNull())).select(
        "row.*"
    )


def _prepare_sets(
    docs: DataFrame, similarity: SimilarityConfig, workspace: Workspace
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the document-to-set mapping, the distinct sets that could match, and their posting list entries."""
    corpus = select_corpus_without_id_conflicts(docs)
    summaries = workspace.store(summarize_sets(corpus, similarity.shingle_words))
    members = workspace.store(_assign_set_ids(summaries))
    total_shingles = summaries.agg(F.sum("size")).first()[0] or 0
    shared_shingles = workspace.store(
        find_shared_shingles(corpus, similarity.shingle_words, total_shingles)
    )
    linkable_sets = workspace.store(
        _find_linkable_sets(shared_shingles, members, similarity)
    )
    sets = workspace.store(_sort_shingles_by_frequency(linkable_sets, similarity))
    workspace.release(summaries, shared_shingles, linkable_sets)
    return members, sets, workspace.store(build_posting_entries(sets, similarity))


def _assign_set_ids(summaries: DataFrame) -> DataFrame:
    content_key = F.struct("size", "digest_a", "digest_b")
    documents = summaries.groupBy("doc_id").agg(F.max(content_key).alias("content"))
    set_ids = (
        documents.filter(F.col("content.size") > 0)
        .groupBy("content")
        .agg(F.min("doc_id").alias("set_id"))
    )
    with_set_ids = skew_join(documents, set_ids, "content", "left")
    return with_set_ids.select(
        "doc_id", "content.size", F.coalesce("set_id", "doc_id").alias("set_id")
    )


def _find_linkable_sets(
    shared_shingles: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return `(set_id, size, shingles)` for distinct sets with enough shared shingles to reach the minimum overlap."""
    sets = join_findings(
        shared_shingles, members.filter(F.col("doc_id") == F.col("set_id")), "inner"
    ).drop("doc_id")
    return sets.filter(F.size("shingles") >= similarity.least_overlap(F.col("size")))


def _sort_shingles_by_frequency(
    sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Sort each set's shingles by ascending frequency, and add its `prefix`, `scan_cost` and `centrality`.

    Shingles unique to one set would sort first, so dropping them shortens its prefix.
    """
    postings = sets.select("set_id", "size", F.explode("shingles").alias("shingle"))
    frequencies = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    by_set = skew_join(postings, frequencies, "shingle").groupBy("set_id", "size")
    ranked = by_set.agg(
        F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("ranked"),
        (F.sum("holders") / F.col("size")).cast("float").alias("centrality"),
    )
    slack = F.size("ranked") - similarity.least_overlap(F.col("size"))
    with_prefix = ranked.filter(slack >= 0).withColumn(
        "prefix", F.least(slack + SUBSET_SIZE, F.size("ranked"))
    )
    # Verifying against the centre resolves most of a long posting list, so the scan cost is sublinear in its length.
    scan_cost = F.aggregate(
        F.slice("ranked.holders", 1, "prefix"),
        F.lit(0.0),
        lambda cost, n: cost + 1 + F.log2(n),
    )
    shingles = F.col("ranked.shingle").alias("shingles")
    return with_prefix.select(
        "set_id", "size", "prefix", "centrality", scan_cost.alias("scan_cost"), shingles
    )


def _cluster_sets(
    sets: DataFrame,
    entries: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return `(set, class)` for each set that is connected to a set with a lower id."""

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        return workspace.store(_verify(pairs, sets, similarity).select("one", "other"))

    def merge_classes(classes: DataFrame, pairs: DataFrame) -> DataFrame:
        return connected_components(classes.union(verify_pairs(pairs)))

    def prune_resolved(postings: DataFrame, classes: DataFrame) -> DataFrame:
        return workspace.store(
            filter_unresolved_entries(_with_class(postings, classes), similarity)
        )

    # Each set matches at most one centre, whose id serves as a provisional class label until classes are merged.
    classes = verify_pairs(pairs_with_centres(entries, similarity))
    entries = workspace.store(with_sketches(prune_resolved(entries, classes), sets))
    previous_count = math.inf
    while (
        0
        < (skewed_count := count_classes_in_skewed_lists(entries))
        < PRUNING_RATIO_THRESHOLD * previous_count
    ):
        classes = merge_classes(
            classes, pairs_with_centres(entries, similarity, seed=skewed_count)
        )
        entries = prune_resolved(entries, classes)
        previous_count = skewed_count
    pairs = workspace.store(pairs_across_classes(entries, similarity))
    if pairs.count() > sets.count():
        # One edge merges two classes, so verify one candidate per set first, then only the remaining cross-class pairs.
        classes = merge_classes(
            classes, pairs.groupBy("other").agg(F.min("one").alias("one"))
        )
        pairs = _filter_cross_class_pairs(pairs, classes)
    return merge_classes(classes, pairs)


def _filter_cross_class_pairs(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    for side in ("one", "other"):
        pairs = skew_join(pairs, classes.toDF(side, f"{side}_class"), side, "left")
    return pairs.filter(
        F.coalesce("one_class", "one") != F.coalesce("other_class", "other")
    ).select("one", "other")


def _with_class(df: DataFrame, classes: DataFrame) -> DataFrame:
    joined = skew_join(
        df.drop("class"), classes.toDF("set_id", "class"), "set_id", "left"
    )
    return joined.withColumn("class", F.coalesce("class", "set_id"))


def _verify(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs that meet the threshold, with their `overlap` and `jaccard` similarity."""
    for side in ("one", "other"):
        side_sets = sets.select("set_id", "size", "shingles").toDF(
            side, f"{side}_size", f"{side}_shingles"
        )
        pairs = skew_join(pairs, side_sets, side)
    with_overlap = pairs.withColumn(
        "overlap",
        F.size(F.array_intersect("one_shingles", "other_shingles")).cast("long"),
    )
    overlap = F.col("overlap")
    size = F.col("one_size")
    other_size = F.col("other_size")
    jaccard = (overlap / (size + other_size - overlap)).alias("jaccard")
    return with_overlap.filter(similarity.links(overlap, size, other_size)).select(
        "one", "other", "overlap", jaccard
    )
