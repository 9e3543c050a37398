import base64
import random
from collections import Counter

import pytest
import zstandard

from flowlens.llm.compression import CompressionBands, apply_quality_rules
from flowlens.llm.jobs import quality_rules
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    add_clashing_columns,
    make_documents_df,
    generate_text,
    make_documents_df_from_rows,
    load_sample_rows,
    load_sample_texts,
    split_words,
)
from tests.support import get_sample_folder, collect_tuples


def reference_metrics(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
        "ratio": (
            len(zstandard.compress(text.encode(), 3)) / len(text.encode())
            if text
            else None
        ),
    }


def test_metrics_match_reference(spark):
    lines = "a\n \n \na\r\na\n\n\na #<>\na #<>"
    texts = [
        *EDGE_CASE_TEXTS,
        lines,
        generate_text(1, 300, vocabulary=2),
        generate_text(2, 400_000),
        *load_sample_texts().values(),
    ]
    actual = by_id(
        apply_quality_rules(add_clashing_columns(make_documents_df(spark, texts)))
    )
    for doc_id, text in enumerate(texts):
        expected = reference_metrics(text)
        assert {name: actual[doc_id][name] for name in expected} == expected
        assert not (actual[doc_id]["base_failed"] and actual[doc_id]["kept"])


def test_compression_bands_reject_texts_that_pass_word_rules(spark):
    # Synthetic low-quality texts: a numbered list, encoded noise, and both combined so their ratios average out.
    numbered_list = "\n".join(
        f"this is the entry with number {number}" for number in range(300)
    )
    noise = base64.encodebytes(random.Random(0).randbytes(9000)).decode()
    texts = [
        generate_text(1, 19),
        "again and again " * 9,
        numbered_list,
        noise,
        f"{numbered_list}\n{noise}",
        generate_text(1, 2000),
    ]
    assert collect_tuples(
        apply_quality_rules(make_documents_df(spark, texts)),
        "doc_id",
        "base_failed",
        "kept",
        "reason",
    ) == [
        (0, True, False, "too_short"),
        (1, True, False, "repeated_words"),
        (2, False, False, "repetitive"),
        (3, False, False, "incompressible"),
        (4, False, False, "bad_chunks"),
        (5, False, True, None),
    ]


def test_band_limits_are_interpolated_by_length():
    bands = CompressionBands(limits=((100, 0.5, 1.0), (10_000, 0.1, 0.6)))
    assert [bands.band(length) for length in (0, 1000, 10**6)] == [
        (0.5, 1.0),
        pytest.approx((0.3, 0.8)),
        (0.1, 0.6),
    ]


def test_high_quality_sample_documents_pass_compression_bands(spark):
    results = by_id(quality_rules(spark, get_sample_folder("sf0.1")))
    high_quality_rows = [
        results[row["doc_id"]]
        for row in load_sample_rows("labels", "sf0.1")
        if row["quality"] == 1
    ]
    assert all(row["kept"] for row in high_quality_rows if not row["base_failed"])


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs_df = make_documents_df_from_rows(spark, [(1, "a b"), (1, "a b"), (None, "c")])
    assert collect_tuples(apply_quality_rules(docs_df), "doc_id", "n_words") == [
        (None, 1),
        (1, 2),
        (1, 2),
    ]
    assert apply_quality_rules(make_documents_df(spark, [])).collect() == []
