from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flowlens.llm.crf import FEATURE_SLOTS, ChainModel, WordFeatures, forward_backward
from flowlens.llm.jobs import document_languages
from flowlens.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from flowlens.llm.tables import is_held_out, read_corpus_table
from flowlens.llm.words import LETTERS, Words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    add_clashing_columns,
    make_documents_df,
    make_documents_df_from_rows,
    load_sample_rows,
    write_tables,
)
from tests.support import get_sample_folder, collect_tuples


@pytest.fixture(scope="module")
def corpus(spark):
    return read_corpus_table(spark, get_sample_folder("sf0.01"), "documents")


@pytest.fixture(scope="module")
def model(corpus):
    return train_language_model(corpus.filter(~is_held_out()))


@pytest.fixture(scope="module")
def unseen_words(corpus) -> dict[str, list[str]]:
    """Return words from each language's held-out document with the largest vocabulary."""
    words_by_lang = {}
    for lang, text in corpus.filter(is_held_out()).select("lang", "text").collect():
        alpha_words = [word for word in text.split() if word.isalpha()]
        words_by_lang[lang] = max(
            words_by_lang.get(lang, []), alpha_words, key=lambda words: len(set(words))
        )
    return {lang: words[100:] for lang, words in words_by_lang.items()}


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    bounds = np.array([0, 2, 7, 8, 12])
    emissions = rng.uniform(0.01, 1, (12, 3))
    transitions = rng.uniform(0.01, 2, (3, 3))
    marginals = np.zeros_like(emissions)
    transition_counts = np.zeros_like(transitions)
    for start, end in zip(bounds, bounds[1:]):
        paths = np.array(list(product(range(3), repeat=end - start)))
        positions = np.arange(start, end)
        weights = emissions[positions, paths].prod(axis=1) * transitions[
            paths[:, :-1], paths[:, 1:]
        ].prod(axis=1)
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(emissions, transitions, bounds)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def reference_marginals(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Compute the marginals of one sequence by running forward-backward word by word."""
    forward = emissions.astype(float)
    backward = np.ones(emissions.shape)
    for t in range(1, len(emissions)):
        forward[t] *= forward[t - 1] @ transitions / forward[t - 1].sum()
        backward[-t - 1] = (
            transitions @ (backward[-t] * emissions[-t]) / backward[-t].sum()
        )
    return forward * backward / (forward * backward).sum(axis=1, keepdims=True)


@pytest.mark.parametrize("switching", [0.5, 1e-6])
def test_forward_backward_preserves_long_range_dependencies(switching):
    emissions = np.random.default_rng(0).uniform(0.95, 1, (1257, 3))
    bounds = np.array([0, 1000, 1128, 1257])
    transitions = np.eye(3) + switching * np.arange(1, 10).reshape(3, 3)
    expected = np.vstack(
        [
            reference_marginals(sequence, transitions)
            for sequence in np.split(emissions, bounds[1:-1])
        ]
    )
    assert np.allclose(
        forward_backward(emissions, transitions, bounds)[0], expected, rtol=1e-9
    )


def test_scores_match_full_text_reference(corpus, model):
    docs_df = corpus.filter("length(text) BETWEEN 2000 AND 9000")
    predictions = by_id(identify_languages(docs_df, model))
    for doc_id, text in docs_df.select("doc_id", "text").collect():
        words = Words(pa.array([text.lower()]), LETTERS, by_script=True)
        features = WordFeatures(words, np.arange(len(words.start)))
        emissions = np.exp(features.scores(model.field.weights))[features.kind_of]
        emissions[0] *= np.exp(model.field.opening)
        mean_marginals = reference_marginals(
            emissions, np.exp(model.field.transitions)
        ).mean(axis=0)
        assert predictions[doc_id]["score"] == pytest.approx(
            mean_marginals.max(), abs=1e-4
        )


def test_tokenizes_unsegmented_scripts_by_character_and_trains_on_ends_of_long_texts(
    spark,
):
    # The Han text is synthetic: runs of consecutive code points separated by full stops.
    han_text = "。".join(
        "".join(chr(0x4E00 + offset) for offset in range(start, start + 20))
        for start in range(0, 1200, 20)
    )
    rows = [
        (han_text, "zh"),
        ("the quick fox " * 300 + "zebra " * 99, "en"),
        ("le renard vif " * 300 + "quoi " * 99, "fr"),
    ]
    trained_model = train_language_model(
        spark.createDataFrame(rows, "text string, lang string")
    )
    predictions_df = identify_languages(
        make_documents_df(
            spark, [f"{han_text} the quick fox the fox", "zebra", "quoi"]
        ),
        trained_model,
    )
    assert collect_tuples(predictions_df, "doc_id", "lang_pred", "n_words") == [
        (0, "zh", 1205),
        (1, "en", 1),
        (2, "fr", 1),
    ]


def test_tie_resolves_to_first_language(spark):
    zero_weight_model = LanguageModel(
        ("aa", "bb"),
        ChainModel(np.zeros((2, FEATURE_SLOTS)), np.zeros((2, 2)), np.zeros(2)),
    )
    assert collect_tuples(
        identify_languages(make_documents_df(spark, ["any words"]), zero_weight_model),
        "lang_pred",
        "score",
    ) == [("aa", 0.5)]


def test_held_out_accuracy_per_language(spark):
    predictions = by_id(document_languages(spark, get_sample_folder("sf0.1")))
    rows = load_sample_rows("documents", "sf0.1")
    assert len(predictions) == len(rows) and all(
        0 <= row["score"] <= 1 for row in predictions.values()
    )
    for lang in {row["lang"] for row in rows}:
        lang_predictions = [
            predictions[row["doc_id"]] for row in rows if row["lang"] == lang
        ]
        assert (
            np.mean(
                [
                    row["lang_pred"] == lang
                    for row in lang_predictions
                    if row["held_out"]
                ]
            )
            > 0.98
        )


def test_detects_language_spans_in_multilingual_text(spark, model, unseen_words):
    segments = [("en", 90), ("de", 25), ("fr", 40), ("es", 12), ("en", 30)]
    text = " ".join(
        word for lang, length in segments for word in unseen_words[lang][:length]
    )
    (row,) = identify_languages(make_documents_df(spark, [text]), model).collect()
    assert (row.lang_pred, row.n_words, row.score) == (
        "en",
        197,
        pytest.approx(120 / 197, abs=0.03),
    )
    assert [(span.lang, span.n_words) for span in row.spans] == [
        (lang, pytest.approx(n, abs=2)) for lang, n in segments
    ]
    for span in row.spans:
        assert (
            len(text.encode()[span.first_byte : span.first_byte + span.n_bytes].split())
            == span.n_words
        )
    assert (
        np.diag(model.field.transitions) == model.field.transitions.max(axis=1)
    ).all()


def test_classifies_long_text_without_truncation(spark, model, unseen_words):
    text = " ".join(unseen_words["en"][:200] * 100 + unseen_words["fr"][:200] * 1500)
    assert collect_tuples(
        identify_languages(make_documents_df(spark, [text]), model),
        "lang_pred",
        "n_words",
    ) == [("fr", 320_000)]


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [*enumerate([*EDGE_CASE_TEXTS, "😀 — ½"]), (None, "the"), (3, "one")]
    predictions = collect_tuples(
        identify_languages(
            add_clashing_columns(make_documents_df_from_rows(spark, rows)), model
        ),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert len(predictions) == len(rows)
    for doc_id, lang, score in predictions:
        if any(map(str.isalpha, dict(rows)[doc_id] or "")):
            assert lang in model.languages and 0 < score <= 1
        else:
            assert (lang, score) == ("und", 0)


def test_predictions_do_not_depend_on_held_out_labels(spark, tmp_path):
    source = get_sample_folder("sf0.001")
    docs_df = read_corpus_table(spark, source, "documents")
    masked_df = docs_df.select(
        "doc_id",
        "text",
        F.when(is_held_out(), "xx").otherwise(F.col("lang")).alias("lang"),
    )
    masked_source = write_tables(
        tmp_path, documents=add_clashing_columns(masked_df.orderBy("text"))
    )
    assert collect_tuples(document_languages(spark, masked_source)) == collect_tuples(
        document_languages(spark, source)
    )


def test_handles_minimal_or_empty_training_data(spark):
    rows = [(1, "word", None), (2, None, "en"), (3, "mot", "fr")]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    monolingual_model = train_language_model(docs_df)
    empty_model = train_language_model(docs_df.filter("doc_id < 3"))
    assert collect_tuples(
        identify_languages(docs_df, monolingual_model), "doc_id", "lang_pred"
    ) == [(1, "fr"), (2, "und"), (3, "fr")]
    assert (
        collect_tuples(identify_languages(docs_df, empty_model), "lang_pred", "score")
        == [("und", 0.0)] * 3
    )
    assert (
        identify_languages(
            docs_df.limit(0), train_language_model(docs_df.limit(0))
        ).collect()
        == []
    )
