"""Word-level language identification with support for code-switched text.

A conditional random field (CRF) labels each word. Corpora only have document-level labels, so training sequences are
synthesized by concatenating word spans from documents in different languages. Inference is a single scan with no
shuffle and depends only on the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.arrays import (
    counts_to_bounds,
    concat_ranges,
    run_bounds,
    to_lists,
    to_structs,
)
from flowlens.llm.blocks import BLOCK_BYTES, Columns, make_text_udf, text_or_empty
from flowlens.llm.crf import ChainModel, Chains, WordFeatures, fit_chain_model
from flowlens.llm.words import LETTERS, Words

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MAX_TEXTS = 4_000
SAMPLE_BYTES = 8 * 2**20
TOLERANCE = 0.001
RUNS_PER_STEP = 256
MEAN_RUN_WORDS = 24
RUNS_PER_CHAIN = 8
RANDOM_DRAW_RANGE = 2**40

PREDICTION_SCHEMA = """
    lang_pred string, score double, n_words long,
    spans array<struct<lang: string, first_word: long, n_words: long, first_byte: long, n_bytes: long>>
"""


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    field: ChainModel | None


def train_language_model(
    docs: DataFrame,
    max_texts: int = MAX_TEXTS,
    sample_bytes: int = SAMPLE_BYTES,
    tolerance: float = TOLERANCE,
) -> LanguageModel:
    """Train a model that predicts `docs.lang` from `docs.text`.

    The CRF is fitted on a sample of at most `max_texts` full texts, and sampling stops once `sample_bytes` is reached.
    The sample is selected by text hash and roughly balanced across languages. Training stops when the improvement is
    at most `tolerance`. Language priors are computed from all rows, not just the sample.

    Rows with a null language or no letters are ignored, as are other columns. Duplicate rows are sampled at most
    once. If no rows remain, the model predicts `und` (undetermined) for every text.
    """
    labelled = docs.select(F.col("lang").cast("string"), text_or_empty().alias("text"))
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    counts = dict(labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(
            f"the documents are labelled with over {MAX_LANGUAGES} languages"
        )
    if not counts:
        return LanguageModel((), None)
    languages = tuple(sorted(counts))
    sample = _sample_texts(labelled, counts, max_texts, sample_bytes)
    words = _tokenize_words(sample["text"].combine_chunks())
    labels = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()[words.owner]
    crf = fit_chain_model(
        words, labels, len(languages), _generate_code_switched_chains(words), tolerance
    )
    priors = np.array([counts[language] for language in languages]) / sum(
        counts.values()
    )
    return LanguageModel(languages, replace(crf, opening=np.log(priors)))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score`, `n_words` and `spans` for each row of `docs`.

    Words are runs of letters, or single letters in scripts without spaces. Each text is decoded as one sequence,
    regardless of length. `lang_pred` is the language with the highest expected fraction of words, and `score` is that
    fraction. Ties are broken alphabetically. `spans` lists the runs of words with the same most likely language.

    A text that is null or has no letters is labelled `und`, with score 0 and no words. Duplicate rows and rows with a
    null id are processed normally. Other columns are ignored, and an empty input gives an empty result.
    """
    # Memory per word grows with the number of languages, so scale the block size down accordingly.
    block_bytes = BLOCK_BYTES * 8 // max(len(model.languages), 8)
    predict_udf = make_text_udf(
        partial(_predict, model), PREDICTION_SCHEMA, block_bytes
    )
    return docs.select("doc_id", predict_udf("text").alias("prediction")).select(
        "doc_id", "prediction.*"
    )


def _sample_texts(
    labelled: DataFrame, counts: dict[str, int], max_texts: int, sample_bytes: int
) -> pa.Table:
    """Draw a deterministic sample of texts, stratified by language.

    `rank` approximates a text's position in a random ordering within its language. The rank cutoff is computed from
    text sizes alone, before any text is collected.
    """
    lang_count = F.create_map(
        *(F.lit(value) for pair in counts.items() for value in pair)
    )[F.col("lang")]
    ranked = labelled.withColumn(
        "rank",
        F.pmod(F.xxhash64("text"), F.lit(RANDOM_DRAW_RANGE))
        / RANDOM_DRAW_RANGE
        * lang_count,
    )
    sizes = ranked.select("rank", F.octet_length("text").alias("size")).filter(
        F.col("rank") < max_texts
    )
    candidates = sizes.distinct().orderBy("rank").limit(max_texts).toArrow()
    selected_ranks = candidates["rank"].to_numpy()[
        counts_to_bounds(candidates["size"].to_numpy())[:-1] < sample_bytes
    ]
    sample = (
        ranked.filter(F.col("rank") <= float(selected_ranks.max(initial=0)))
        .distinct()
        .toArrow()
    )
    return sample.sort_by(
        [(column, "ascending") for column in ("rank", "lang", "text")]
    )


def _tokenize_words(texts: pa.Array) -> Words:
    return Words(pc.utf8_lower(texts), LETTERS, by_script=True)


def _generate_code_switched_chains(words: Words) -> Iterator[Chains]:
    """Yield batches of synthetic code-switched sequences indefinitely by concatenating random spans of random texts."""
    rng = np.random.default_rng(0)
    nonempty_indices = np.flatnonzero(words.counts)
    while len(nonempty_indices):
        text_idx = rng.choice(nonempty_indices, RUNS_PER_STEP)
        starts = rng.integers(words.bounds[text_idx], words.bounds[text_idx + 1])
        lengths = np.minimum(
            rng.geometric(1 / MEAN_RUN_WORDS, RUNS_PER_STEP),
            words.bounds[text_idx + 1] - starts,
        )
        yield Chains(
            concat_ranges(starts, lengths), counts_to_bounds(lengths)[::RUNS_PER_CHAIN]
        )


def _predict(model: LanguageModel, texts: pa.Array) -> Columns:
    if model.field is None:
        zeros = np.zeros(len(texts), dtype=np.int64)
        return {
            "lang_pred": [UNDETERMINED] * len(texts),
            "score": zeros,
            "n_words": zeros,
            "spans": [[]] * len(texts),
        }
    words = _tokenize_words(
        pc.if_else(pc.match_substring_regex(texts, r"\pL"), texts, "")
    )
    marginals, _ = model.field.marginals(
        WordFeatures(words, np.arange(len(words.start))), np.unique(words.bounds)
    )
    expected_counts = np.column_stack(
        [np.bincount(words.owner, column, len(texts)) for column in marginals.T]
    )
    lang_codes = pa.array([*model.languages, UNDETERMINED])
    return {
        "lang_pred": lang_codes.take(
            np.where(
                words.counts > 0, expected_counts.argmax(axis=1), len(model.languages)
            )
        ),
        "score": np.minimum(
            expected_counts.max(axis=1) / np.maximum(words.counts, 1), 1.0
        ).round(4),
        "n_words": words.counts,
        "spans": _build_language_spans(words, marginals.argmax(axis=1), lang_codes),
    }


def _build_language_spans(
    words: Words, labels: np.ndarray, lang_codes: pa.Array
) -> pa.ListArray:
    bounds = run_bounds(words.owner, labels)
    first, last = bounds[:-1], bounds[1:] - 1
    spans = to_structs(
        lang=lang_codes.take(labels[first]),
        first_word=first - words.bounds[words.owner[first]],
        n_words=np.diff(bounds),
        first_byte=words.start[first] - words.byte_bounds[words.owner[first]],
        n_bytes=words.end[last] - words.start[first],
    )
    return to_lists(spans, np.searchsorted(first, words.bounds))
