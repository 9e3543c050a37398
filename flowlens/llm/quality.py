"""An interpretable quality classifier: an additive model of lookup tables over text features.

Features are extracted on the executors. The model is trained on a bounded sample of labelled documents, and
scoring is a single scan with no shuffle. Scores depend only on the text.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.additive import AdditiveModel, BoostingConfig, fit_additive_model
from flowlens.llm.blocks import select_corpus, make_text_udf
from flowlens.llm.compression import (
    compressed_sizes,
    count_repeated_lines,
    count_repeated_words,
)
from flowlens.llm.words import NOT_NEWLINE, Words, byte_class
from flowlens.storage.scratch import materialize

MAX_EXAMPLES = 40_000
MIN_GOOD_SCORE = 0.7

BYTE_RATIO_FEATURES = {
    "upper_case": byte_class(rb"[A-Z]"),
    "digits": byte_class(rb"[0-9]"),
    "symbols": byte_class(rb"[#$%&*+/<=>@\\^_`{|}~\[\]]"),
    "exclamations": byte_class(rb"[!?]"),
    "punctuation": byte_class(rb"[.,:;]"),
    "non_ascii": byte_class(rb"[\x80-\xFF]"),
}
FEATURES = (
    *BYTE_RATIO_FEATURES,
    "log_words",
    "log_word_bytes",
    "log_line_words",
    "short_words",
    "long_words",
    "stuttered_words",
    "reused_words",
    "repeated_phrases",
    "repeated_lines",
    "compression_ratio",
)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    config: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit a model to `labels.quality` on at most `max_examples` documents, sampled by a hash of their id.

    Feature indices in the model's terms follow `FEATURES`. Labels other than 0 and 1, labels of unknown documents
    and rows with a null id are ignored. Rows are deduplicated, and conflicting labels resolve to the lower one. Null
    text is treated as empty. With no labels, the model scores every text 0.5. Other columns are ignored.
    """
    corpus = select_corpus(docs)
    valid_labels = labels.select("doc_id", F.col("quality").cast("int")).filter(
        F.col("quality").isin(0, 1)
    )
    matched_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
        .join(corpus, "doc_id", "left_semi")
    )
    sample = _sample_by_hash(materialize(matched_labels), max_examples)
    features_udf = make_text_udf(
        measure_texts, ", ".join(f"{feature} double" for feature in FEATURES)
    )
    with_features = corpus.join(F.broadcast(sample), "doc_id").select(
        "doc_id", "label", features_udf("text").alias("features")
    )
    deduplicated = with_features.groupBy("doc_id", "label").agg(
        F.min("features").alias("features")
    )
    examples = (
        deduplicated.select("doc_id", "label", "features.*").toArrow().sort_by("doc_id")
    )
    feature_matrix = np.column_stack(
        [examples[feature].to_numpy() for feature in FEATURES]
    )
    return fit_additive_model(feature_matrix, examples["label"].to_numpy(), config)


def quality_score(model: AdditiveModel, text: str | Column = "text") -> Column:
    """Return the probability that a text is of good quality. Null text is scored as empty.

    Very long texts are scored in full, each in its own block.
    """

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        features = measure_texts(texts)
        return {
            "score": model.probability(
                np.column_stack([features[feature] for feature in FEATURES])
            )
        }

    return make_text_udf(score_batch, "score double")(text)["score"]


def filter_by_quality(
    docs: DataFrame, model: AdditiveModel, min_score: float = MIN_GOOD_SCORE
) -> DataFrame:
    """Return the rows that score at least `min_score`, unchanged. A model trained on no labels keeps every row."""
    return docs.filter(quality_score(model) >= min_score) if model.examples else docs


def _sample_by_hash(df: DataFrame, sample_size: int) -> DataFrame:
    """Return the `sample_size` rows with the lowest `doc_id` hashes.

    A pre-filter limits the sort to a small multiple of `sample_size`, regardless of the input size.
    """
    normalized_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 1) / 2.0**63
    return (
        df.filter(normalized_hash * df.count() < 2 * sample_size + 100)
        .orderBy(normalized_hash, "doc_id")
        .limit(sample_size)
    )


def measure_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute all `FEATURES` for a block of texts. Proportions are 0 for empty text."""
    words = Words(texts)
    lines = Words(texts, NOT_NEWLINE)
    n_bytes, n_words, n_lines = (
        np.maximum(n, 1)
        for n in (np.diff(words.byte_bounds), words.counts, lines.counts)
    )
    word_lengths = words.end - words.start
    bigram_starts = words.window_starts(2)
    compressed_bytes = compressed_sizes(
        words.data, words.byte_bounds[:-1], words.byte_bounds[1:], level=1
    )
    return {
        **{
            name: words.count_bytes(table) / n_bytes
            for name, table in BYTE_RATIO_FEATURES.items()
        },
        "log_words": np.log1p(words.counts),
        "log_word_bytes": np.log1p(
            np.bincount(words.owner, word_lengths, len(texts)) / n_words
        ),
        "log_line_words": np.log1p(words.counts / n_lines),
        "short_words": words.per_text((word_lengths >= 2) & (word_lengths <= 3))
        / n_words,
        "long_words": words.per_text(word_lengths > 20) / n_words,
        "stuttered_words": words.per_text(
            bigram_starts[
                words.hashes[bigram_starts] == words.hashes[bigram_starts + 1]
            ]
        )
        / n_words,
        "reused_words": words.per_text(words.repeated_windows(1, with_first=False))
        / n_words,
        "repeated_phrases": count_repeated_words(words, 4) / n_words,
        "repeated_lines": count_repeated_lines(words, lines) / n_lines,
        "compression_ratio": np.minimum(compressed_bytes / n_bytes, 1.0),
    }
