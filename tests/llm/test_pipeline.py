import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from flowlens.llm.tables import read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    add_clashing_columns,
    generate_text,
    make_documents_df_from_rows,
    load_sample_rows,
    write_tables,
)
from tests.support import get_sample_folder, collect_tuples

LABELS = "doc_id long, quality int"
BENCHMARK = "item_id long, text string"


def run_stages(spark, source: str, output_folder) -> list:
    """Return the input documents followed by each stage's output after a Parquet round trip."""
    results = [read_corpus_table(spark, source, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, results[-1], source).write.parquet(str(output_folder / name))
        results.append(spark.read.parquet(str(output_folder / name)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    return results


def test_every_stage_transforms_sample_corpus(spark, tmp_path):
    source = get_sample_folder("sf0.01")
    *stage_dfs, packed_df = run_stages(spark, source, tmp_path)
    raw, high_quality, deduplicated, trimmed, decontaminated = map(by_id, stage_dfs)
    assert (
        raw.keys()
        > high_quality.keys()
        > deduplicated.keys()
        >= trimmed.keys()
        > decontaminated.keys()
    )
    assert (
        np.mean(
            [
                (row["doc_id"] in high_quality) == row["quality"]
                for row in load_sample_rows("labels")
            ]
        )
        > 0.98
    )
    assert len({row["text"] for row in deduplicated.values()}) == len(deduplicated)
    assert any(
        row["text"] != deduplicated[doc_id]["text"] for doc_id, row in trimmed.items()
    )
    assert all(row["n_chars"] == len(row["text"]) for row in trimmed.values())
    assert not [
        row
        for item in load_sample_rows("benchmark")
        for row in decontaminated.values()
        if item["text"] in row["text"]
    ]
    assert by_id(packed_df.filter("piece = 0")).keys() == decontaminated.keys()
    assert collect_tuples(corpus_pipeline.run(spark, source)) == collect_tuples(
        packed_df
    )


def test_removes_duplicates_and_benchmark_leaks_and_keeps_edge_case_rows(
    spark, tmp_path
):
    original = generate_text(1, 300)
    passage = generate_text(2, 60)
    question = generate_text(3, 20)
    rows = [
        (1, original),
        (1, original),
        (2, original.upper()),
        (3, f"{original} and more"),
        (4, f"{generate_text(4, 100)} {passage}"),
        (5, f"{passage} {generate_text(5, 100)}"),
        (6, passage),
        (7, f"{generate_text(7, 100)} {question}"),
        (None, "no id"),
        *enumerate([*EDGE_CASE_TEXTS[:4], generate_text(8, 100_000)], start=100),
    ]
    docs_df = make_documents_df_from_rows(spark, rows).withColumns(
        {"lang": F.lit(None).cast("string"), "n_chars": F.lit(-1)}
    )
    labels_df = spark.createDataFrame([], LABELS)
    benchmark_df = spark.createDataFrame([(0, question)], BENCHMARK)
    source = write_tables(
        tmp_path,
        documents=add_clashing_columns(docs_df),
        labels=labels_df,
        benchmark=benchmark_df,
    )
    *_, decontaminated_df, packed_df = run_stages(spark, source, tmp_path)
    remaining_text = f" {generate_text(5, 100)}"
    expected = [
        (None, "no id", -1),
        (1, original, -1),
        (*rows[4], -1),
        (5, remaining_text, len(remaining_text)),
    ]
    assert collect_tuples(
        decontaminated_df, "doc_id", "text", "n_chars"
    ) == expected + [(*row, -1) for row in rows[-5:]]
    assert collect_tuples(decontaminated_df.select("original", "row").distinct()) == [
        ("extra", "extra")
    ]
    assert collect_tuples(
        packed_df.filter("piece = 0 OR doc_id IS DISTINCT FROM 104"), "doc_id"
    ) == collect_tuples(decontaminated_df, "doc_id")


def test_passage_removal_does_not_mask_benchmark_leak(spark, tmp_path):
    question = generate_text(1, 100)
    prefix = " ".join(question.split()[:55])
    texts = [
        f"{generate_text(2, 200)} {prefix}",
        f"{generate_text(3, 200)} {question}",
        f"{generate_text(4, 200)} {question}",
    ]
    docs_df = make_documents_df_from_rows(spark, enumerate(texts))
    benchmark_df = spark.createDataFrame([(0, question)], BENCHMARK)
    source = write_tables(tmp_path, documents=docs_df, benchmark=benchmark_df)
    corpus_pipeline.cut_repeated_passages(spark, docs_df, source).write.parquet(
        str(tmp_path / "cut")
    )
    decontaminated_df = corpus_pipeline.drop_benchmark_leaks(
        spark, spark.read.parquet(str(tmp_path / "cut")), source
    )
    assert collect_tuples(decontaminated_df) == [
        (0, texts[0]),
        (2, f"{generate_text(4, 200)} "),
    ]


def test_trained_quality_filter_handles_edge_case_rows(spark):
    source = get_sample_folder("sf0.001")
    high_quality_id = next(
        row["doc_id"] for row in load_sample_rows("labels", "sf0.001") if row["quality"]
    )
    sample_df = read_corpus_table(spark, source, "documents").select("doc_id", "text")
    duplicates_df = sample_df.filter(F.col("doc_id") == high_quality_id).selectExpr(
        "explode(array(NULL, -1L, -1L))", "text"
    )
    edge_cases_df = make_documents_df_from_rows(
        spark, enumerate([*EDGE_CASE_TEXTS, "very long " * 300_000], start=10**6)
    )
    docs_df = add_clashing_columns(sample_df.union(duplicates_df).union(edge_cases_df))
    filtered_df = corpus_pipeline.drop_low_quality(spark, docs_df, source)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_tuples(filtered_df, "doc_id")[:3] == [(None,), (-1,), (-1,)]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    sample_folder = get_sample_folder("sf0.001")
    tables = {
        name: read_corpus_table(spark, sample_folder, name)
        for name in ("documents", "labels", "benchmark")
    }
    source = write_tables(
        tmp_path, **{**tables, "documents": tables["documents"].limit(0)}
    )
    assert corpus_pipeline.run(spark, source).collect() == []
