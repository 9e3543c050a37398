import random
import re

import pytest

from flowlens.llm.jobs import license_scan
from flowlens.llm.licenses import (
    CONTEXT_WORDS,
    TEMPLATES,
    FULL_LICENSE_TEMPLATES,
    Template,
    find_license_spans,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    by_id,
    add_clashing_columns,
    make_documents_df,
    generate_text,
    make_documents_df_from_rows,
    load_sample_texts,
    write_tables,
)
from tests.support import get_final_plan, collect_tuples

LICENSE_LABELS = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
LICENSE_MENTIONS = [
    "MIT License",
    "cc by cc by CC-BY cc cc by by",
    "mit\nLICENSE; the Apache_License, and mit licenses",
    "gnu general public gnu general public license gnu general license public",
    "GNU Lesser General Public License",
    "émit license, mit licenseé, mİt license",
    "mit",
    generate_text(1, 30_000) + " mit license",
]


def reference_license_matches(text: str | None) -> dict:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    labels_by_phrase = {
        tuple(phrase.split()): label for phrase, label in LICENSE_LABELS.items()
    }
    matches = [
        (start, labels_by_phrase[ngram])
        for size in (2, 4)
        for start in range(len(words) - size + 1)
        if (ngram := tuple(words[start : start + size])) in labels_by_phrase
    ]
    return {
        "n_words": len(words),
        "n_base": len(matches),
        "first_word": min(matches)[0] if matches else None,
        "last_word": max(matches)[0] if matches else None,
        "base_labels": ",".join(sorted({label for _, label in matches})),
    }


def test_scan_matches_reference_search(spark, tmp_path):
    texts = [*LICENSE_MENTIONS, *EDGE_CASE_TEXTS, *load_sample_texts().values()]
    results = by_id(
        license_scan(
            spark,
            write_tables(
                tmp_path,
                documents=add_clashing_columns(make_documents_df(spark, texts)),
            ),
        )
    )
    for doc_id, text in enumerate(texts):
        row, expected = results[doc_id], reference_license_matches(text)
        assert {name: row[name] for name in expected} == expected
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert row["score"] == (1.0 if row["labels"] else 0.0)
    assert results[4]["labels"] == "lgpl"


def test_detects_notice_with_insertions_deletions_and_substitutions(spark):
    words = next(template for template in TEMPLATES if template.label == "bsd").words
    edited = [*words[:5], "quite", *words[5:10], *words[11:15], "assuming", *words[16:]]
    texts = [
        f"{generate_text(1, 40)} {' '.join(words)} {generate_text(2, 9)}",
        f"{generate_text(3, 7)} {' '.join(edited)} {generate_text(4, 9)}",
        " ".join(words[:9]),
        f"{' '.join(words[:11])} {generate_text(5, 40)} {' '.join(words[11:])}",
        " ".join(words[14:] + words[7:14] + words[:7]),
        " ".join(words * 2),
    ]
    spans = collect_tuples(
        find_license_spans(make_documents_df(spark, texts)),
        "doc_id",
        "label",
        "first_word",
        "n_words",
        "score",
    )
    assert spans == [
        (0, "bsd", 40, 21, 1.0),
        (1, "bsd", 7, 21, 19 / 21),
        (5, "bsd", 0, 21, 1.0),
        (5, "bsd", 21, 21, 1.0),
    ]


def test_detects_full_license_without_opening_words(spark, tmp_path):
    texts = [
        f"{generate_text(1, 40)} {' '.join(template.words[15:])} {generate_text(2, 40)}"
        for template in FULL_LICENSE_TEMPLATES
    ]
    results_df = license_scan(
        spark, write_tables(tmp_path, documents=make_documents_df(spark, texts))
    )
    assert collect_tuples(results_df, "doc_id", "labels", "score") == [
        (doc_id, template.label, (len(template.words) - 15) / len(template.words))
        for doc_id, template in enumerate(FULL_LICENSE_TEMPLATES)
    ]


def test_handles_custom_templates_duplicate_rows_and_null_ids(spark):
    docs_df = make_documents_df_from_rows(
        spark,
        [(1, "Beerware, beerware"), (1, "Beerware, beerware"), (None, "beerware")],
    )
    spans_df = find_license_spans(docs_df, [Template("beer", "BEERWARE")])
    assert collect_tuples(spans_df, "doc_id", "first_word") == [
        (None, 0),
        (1, 0),
        (1, 1),
    ]
    with pytest.raises(ValueError, match="each with a word"):
        find_license_spans(docs_df, [Template("none", "...")])


def test_rows_with_duplicate_ids_are_scanned_independently(spark, tmp_path):
    docs_df = make_documents_df_from_rows(
        spark,
        [(1, "hello"), (1, "under the MIT License"), (None, "MIT License"), (None, "")],
    )
    results = collect_tuples(
        license_scan(spark, write_tables(tmp_path, documents=docs_df)),
        "doc_id",
        "n_words",
        "first_word",
    )
    assert results == [(None, 0, None), (None, 2, 0), (1, 1, None), (1, 4, 2)]


def test_returns_one_span_per_occurrence_of_long_repetitive_license(spark):
    license_text = generate_text(1, 600, vocabulary=12)
    spans_df = find_license_spans(
        make_documents_df(spark, [f"{license_text} {license_text} and {license_text}"]),
        [Template("long", license_text)],
    )
    assert collect_tuples(spans_df, "first_word", "n_words", "score") == [
        (start, 600, 1.0) for start in (0, 600, 1201)
    ]


def test_scores_randomly_edited_notices_by_word_overlap(spark):
    def extract_trigrams(words: list[str]) -> list[tuple]:
        return list(zip(words, words[1:], words[2:]))

    rng = random.Random(0)
    notice = [f"term{number}" for number in range(60)]
    texts = []
    expected = []
    for doc_id in range(300):
        edited = list(notice)
        for _ in range(rng.randrange(20)):
            index = rng.randrange(3, len(edited) - 3)
            edited[index : index + 1] = rng.choice(
                [[], ["other"], ["other", edited[index]]]
            )
        texts.append(
            f"{generate_text(doc_id, 9)} {' '.join(edited)} {generate_text(-doc_id, 9)}"
        )
        match_positions = [
            index
            for index, trigram in enumerate(extract_trigrams(edited))
            if trigram in extract_trigrams(notice)
        ]
        nearby_words = {
            word
            for index in match_positions
            for word in edited[
                max(index - CONTEXT_WORDS, 0) : index + 3 + CONTEXT_WORDS
            ]
        }
        if (
            score := len(nearby_words & set(notice)) / max(len(edited), len(notice))
        ) >= 0.8:
            expected.append((doc_id, 9, len(edited), score))
    spans_df = find_license_spans(
        make_documents_df(spark, texts), [Template("edited", " ".join(notice))]
    )
    assert (
        collect_tuples(spans_df, "doc_id", "first_word", "n_words", "score") == expected
    )
    assert 100 < len(expected) < 280


def test_empty_input_returns_no_licenses(spark, tmp_path):
    assert (
        license_scan(
            spark, write_tables(tmp_path, documents=make_documents_df(spark, []))
        ).collect()
        == []
    )


def test_only_matches_are_shuffled(spark, tmp_path):
    source = write_tables(
        tmp_path, documents=make_documents_df(spark, LICENSE_MENTIONS[:3])
    )
    plan = get_final_plan(
        find_license_spans(spark.read.parquet(f"{source}/documents.parquet"))
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")


def test_loads_full_license_templates_from_directory(spark, tmp_path, monkeypatch):
    # The license text is synthetic.
    license_text = generate_text(1, 900)
    license_dir = tmp_path / "licenses"
    license_dir.mkdir()
    (license_dir / "House-1.0.txt").write_text(license_text)
    (license_dir / "blank.txt").write_text("---\n")
    texts = [
        f"MIT License. {license_text}",
        license_text[len(license_text) // 10 :],
        license_text[len(license_text) // 2 :],
        None,
    ]
    source = write_tables(tmp_path, documents=make_documents_df(spark, texts))
    results = collect_tuples(
        license_scan(spark, source, str(license_dir)), "doc_id", "base_labels", "labels"
    )
    assert results == [
        (0, "mit", "house-1.0,mit"),
        (1, "", "house-1.0"),
        (2, "", ""),
        (3, "", ""),
    ]
    monkeypatch.setattr("flowlens.llm.licenses.MAX_TEMPLATE_BYTES", 100)
    with pytest.raises(ValueError, match="scan in several calls"):
        license_scan(spark, source, str(license_dir))
