"""License detection using n-gram matching and diagonal voting.

Each word n-gram in a document is hashed and joined to the matching n-grams in the templates. Each hit votes for a
diagonal: the word offset in the document at which the template would start. An insertion or deletion shifts later
votes to an adjacent diagonal, so nearby diagonals are merged into a band. Each peak in a band that has enough votes
is then verified by aligning its words with the template.

The templates are broadcast and each hit includes its context words, so the full text is never shuffled.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import partial
from posixpath import basename

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.llm.arrays import counts_to_bounds, to_binaries, to_lists
from flowlens.llm.blocks import (
    Columns,
    arrow_schema,
    map_blocks,
    make_text_udf,
    text_or_empty,
)
from flowlens.llm.license_texts import BSD_3_CLAUSE, ISC, MIT, ZLIB
from flowlens.llm.words import Words, byte_class, byte_class_mask

WORD_BYTES = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
GRAM_WORDS = 3
CONTEXT_WORDS = 6
MAX_TEMPLATE_WORDS = 1_000_000
MAX_TEMPLATE_BYTES = 2**24

CANDIDATE_KEY = ["doc_id", "row_key", "template", "drift", "min_votes"]
SPANS_SCHEMA = "doc_id long, row_key long, template int, label string, first_word long, n_words long, votes long, score double"


@dataclass(frozen=True)
class Template:
    """Text that identifies a license. A span matches if it scores at least `min_score`; 1 means word for word."""

    label: str
    text: str
    min_score: float = 0.8

    @property
    def words(self) -> list[str]:
        return _tokenize_words(pa.array([self.text]))[0].as_py()


# Names of the most common licenses.
LICENSE_NAME_TEMPLATES = (
    Template("gpl", "GNU General Public License", 1.0),
    Template("apache", "Apache License", 1.0),
    Template("cc-by", "CC BY", 1.0),
    Template("mit", "MIT License", 1.0),
)

# Additional license names and distinctive sentences from standard license notices.
LICENSE_NOTICE_TEMPLATES = (
    Template("agpl", "GNU Affero General Public License", 1.0),
    Template("lgpl", "GNU Lesser General Public License", 1.0),
    Template("gfdl", "GNU Free Documentation License", 1.0),
    Template("mpl", "Mozilla Public License", 1.0),
    Template("epl", "Eclipse Public License", 1.0),
    Template("cc-by", "Creative Commons Attribution", 1.0),
    Template("cc-by-nc", "CC BY-NC", 1.0),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial", 1.0),
    Template("cc-by-nd", "CC BY-ND", 1.0),
    Template("cc-by-sa", "CC BY-SA", 1.0),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike", 1.0),
    Template("cc0", "CC0 1.0 Universal", 1.0),
    Template("all-rights-reserved", "All rights reserved", 1.0),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

# Full-text templates cover an entire quoted license and match even if its distinctive sentence was reworded.
FULL_LICENSE_TEMPLATES = (
    Template("mit", MIT),
    Template("bsd", BSD_3_CLAUSE),
    Template("isc", ISC),
    Template("zlib", ZLIB),
)

TEMPLATES = LICENSE_NAME_TEMPLATES + LICENSE_NOTICE_TEMPLATES + FULL_LICENSE_TEMPLATES


def read_templates(spark: SparkSession, directory: str) -> tuple[Template, ...]:
    """Load one template per license file in a directory, labelled with the lowercase file name without `.txt`.

    Files with no words are skipped. A directory larger than `MAX_TEMPLATE_BYTES` is rejected before any file is read.
    """
    files = spark.read.format("binaryFile").load(directory)
    if (files.agg(F.sum("length")).first()[0] or 0) > MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"{directory} holds over {MAX_TEMPLATE_BYTES} bytes of license texts; scan in several calls"
        )
    templates = (
        Template(
            basename(path).lower().removesuffix(".txt"),
            content.decode(errors="replace"),
        )
        for path, content in sorted(files.select("path", "content").collect())
    )
    return tuple(template for template in templates if template.words)


def find_license_spans(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return one row for each document span that matches a template.

    The columns are `doc_id`, `template` (index into `templates`), `label`, `first_word` (0-based), `n_words`,
    `votes` and `score`: the number of aligned words divided by the template or span length, whichever is greater.
    Words are runs of digits, ASCII letters (case-insensitive) and non-ASCII characters. Spans of different templates
    may overlap. A word is aligned only if it is within `CONTEXT_WORDS` of an n-gram shared with the template.

    Each span also has a `row_key`, which distinguishes texts with duplicate or null ids. Null and empty texts produce
    no spans, and long texts are not truncated. Duplicate rows count once. Other columns are ignored.
    """
    if not templates or not all(
        template.words and 0 < template.min_score <= 1 for template in templates
    ):
        raise ValueError(
            "give at least one template, each with a word and a minimum score above 0 and at most 1"
        )
    if sum(len(template.words) for template in templates) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"templates of over {MAX_TEMPLATE_WORDS} words cannot be broadcast; scan in several calls"
        )
    ngram_sizes = sorted(
        {min(GRAM_WORDS, len(template.words)) for template in templates}
    )
    template_ngrams = F.broadcast(
        _build_template_ngrams(docs.sparkSession, templates, ngram_sizes)
    )
    hits = _build_document_ngrams(docs, ngram_sizes).join(template_ngrams, "gram")
    bands = _merge_nearby_diagonals(_count_diagonal_votes(hits))
    return bands.mapInArrow(
        partial(_verify, tuple(templates), arrow_schema(SPANS_SCHEMA)), SPANS_SCHEMA
    )


def row_key() -> Column:
    """Return a hash of the document's id and text."""
    return F.xxhash64(F.col("doc_id").cast("long"), text_or_empty()).alias("row_key")


def count_words(text: str | Column) -> Column:
    """Count words using the same tokenization as span matching."""
    return make_text_udf(
        lambda texts: {"count": Words(texts, WORD_BYTES).counts}, "count long"
    )(text)["count"]


def _tokenize_words(texts: pa.Array) -> pa.ListArray:
    words = Words(pc.ascii_lower(texts), WORD_BYTES)
    tokens = to_binaries(
        words.data[byte_class_mask(words.data, WORD_BYTES)],
        counts_to_bounds(words.end - words.start),
    )
    return to_lists(tokens.view(pa.string()), words.bounds)


def _explode_ngrams(tokenized: DataFrame, ngram_sizes: Sequence[int]) -> DataFrame:
    """Explode `words` into one row per n-gram of each given size, adding `place`, `size` and `gram`."""
    exploded = tokenized.select("*", F.posexplode_outer("words").alias("place", "word"))
    next_words = [
        F.get("words", F.col("place") + offset) for offset in range(1, max(ngram_sizes))
    ]
    stack_args = [
        arg
        for size in ngram_sizes
        for arg in (F.lit(size), F.xxhash64("word", *next_words[: size - 1]))
    ]
    ngrams = exploded.select(
        "*", F.stack(F.lit(len(ngram_sizes)), *stack_args).alias("size", "gram")
    )
    return ngrams.filter(F.col("place") + F.col("size") <= F.size("words"))


def _build_document_ngrams(docs: DataFrame, ngram_sizes: Sequence[int]) -> DataFrame:
    def tokenize_block(block: pa.RecordBatch) -> Columns:
        return {
            "doc_id": block["doc_id"],
            "row_key": block["row_key"],
            "words": _tokenize_words(block["text"]),
        }

    corpus = docs.select(
        F.col("doc_id").cast("long"), row_key(), text_or_empty().alias("text")
    )
    tokenized = map_blocks(
        corpus, tokenize_block, "doc_id long, row_key long, words array<string>"
    )
    return _explode_ngrams(tokenized, ngram_sizes).select(
        "doc_id", "row_key", "words", "place", "gram"
    )


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[Template], ngram_sizes: Sequence[int]
) -> DataFrame:
    rows = []
    for index, template in enumerate(templates):
        n_words = len(template.words)
        size = min(GRAM_WORDS, n_words)
        max_edits = int(n_words / template.min_score + 1e-9) - n_words
        # Each edit affects at most `size` of the template's n-grams.
        min_votes = max(1, n_words - size + 1 - size * max_edits)
        rows.append(
            dict(
                template=index,
                words=template.words,
                own_size=size,
                drift=max_edits,
                min_votes=min_votes,
            )
        )
    ngrams = _explode_ngrams(
        spark.createDataFrame(pa.Table.from_pylist(rows)), ngram_sizes
    )
    ngrams = ngrams.filter(F.col("size") == F.col("own_size"))
    return ngrams.select(
        "gram", "template", F.col("place").alias("template_place"), "drift", "min_votes"
    )


def _count_diagonal_votes(hits: DataFrame) -> DataFrame:
    """Collect the distinct hits (votes) on each diagonal. A diagonal has at most one hit per template word."""
    context_start = F.greatest(F.col("place") - CONTEXT_WORDS, F.lit(0))
    context = F.slice("words", context_start + 1, GRAM_WORDS + 2 * CONTEXT_WORDS)
    diagonal = (F.col("place") - F.col("template_place")).alias("diagonal")
    hit = F.struct(
        "place", diagonal, context_start.alias("first"), context.alias("context")
    )
    projected = hits.select(*CANDIDATE_KEY, diagonal, hit.alias("hit"))
    by_diagonal = projected.repartition("row_key").groupBy(*CANDIDATE_KEY, "diagonal")
    return by_diagonal.agg(F.collect_set("hit").alias("hits"))


def _merge_nearby_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge diagonals at most `drift` (the template's edit limit) apart into bands, keeping those with enough votes."""
    window = Window.partitionBy("row_key", "template").orderBy("diagonal")
    is_new_band = F.col("diagonal") - F.lag("diagonal").over(window) > F.col("drift")
    with_band_ids = diagonals.withColumn("apart", is_new_band).withColumn(
        "band", F.count_if("apart").over(window)
    )
    bands = with_band_ids.groupBy(*CANDIDATE_KEY, "band").agg(
        F.sum(F.size("hits")).alias("votes"),
        F.flatten(F.collect_list("hits")).alias("hits"),
    )
    return bands.filter(F.col("votes") >= F.col("min_votes")).select(
        *CANDIDATE_KEY, "hits"
    )


def _verify(
    templates: Sequence[Template], schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    matchers = [
        SequenceMatcher(b=template.words, autojunk=False) for template in templates
    ]
    for batch in batches:
        spans = []
        for row in batch.to_struct_array():
            band = row.as_py()
            template = templates[band["template"]]
            band_spans = _find_spans_in_band(
                band, matchers[band["template"]], template.min_score
            )
            spans += [{**band, **span, "label": template.label} for span in band_spans]
        yield pa.RecordBatch.from_pylist(spans, schema)


def _find_spans_in_band(
    band: dict, matcher: SequenceMatcher, min_score: float
) -> Iterator[dict]:
    """Yield spans by aligning each diagonal and its neighbours, most votes first, skipping hits already matched."""
    by_diagonal = defaultdict(list)
    matched_positions = set()
    drift = band["drift"]
    for hit in band["hits"]:
        by_diagonal[hit["diagonal"]].append(hit)
    diagonals = sorted(by_diagonal)
    for peak in sorted(diagonals, key=lambda diagonal: -len(by_diagonal[diagonal])):
        if all(hit["place"] in matched_positions for hit in by_diagonal[peak]):
            continue
        neighbours = diagonals[
            bisect_left(diagonals, peak - drift) : bisect_right(diagonals, peak + drift)
        ]
        hits = [
            hit
            for diagonal in neighbours
            for hit in by_diagonal[diagonal]
            if hit["place"] not in matched_positions
        ]
        if (
            len(hits) >= band["min_votes"]
            and (span := _align(matcher, hits))["score"] >= min_score
        ):
            positions = range(span["first_word"], span["first_word"] + span["n_words"])
            if not matched_positions.issuperset(positions):
                matched_positions.update(positions)
                yield {**span, "votes": len(hits)}


def _align(matcher: SequenceMatcher, hits: list[dict]) -> dict:
    """Align the context words of a band's hits with the template in `matcher`."""
    words_by_position = {
        position: word
        for hit in hits
        for position, word in enumerate(hit["context"], hit["first"])
    }
    first_hit = min(hit["place"] for hit in hits)
    last_hit = max(hit["place"] for hit in hits)
    # Extend the span beyond its hits by at most the number of unmatched template n-grams.
    end = last_hit + min(GRAM_WORDS, len(matcher.b))
    margin = min(
        CONTEXT_WORDS,
        max(len(matcher.b) - min(GRAM_WORDS, len(matcher.b)) + 1 - len(hits), 0),
    )
    matcher.set_seq1(
        [
            words_by_position.get(position)
            for position in range(first_hit - margin, end + margin)
        ]
    )
    blocks = matcher.get_matching_blocks()[:-1]
    if not blocks:
        return {"score": 0.0}
    span_length = blocks[-1].a + blocks[-1].size - blocks[0].a
    score = sum(block.size for block in blocks) / max(span_length, len(matcher.b))
    return {
        "first_word": first_hit - margin + blocks[0].a,
        "n_words": span_length,
        "score": score,
    }
