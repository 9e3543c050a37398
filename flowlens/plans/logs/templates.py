"""Learning the templates behind log messages, such as `Getting task <*> of container <*>`.

A message's shape is its words with the obvious values masked: quoted text and words with digits. Masking
shrinks billions of messages to few shapes. Then a word is found to be a value if, with the rest of the shape
and the category the same, several different words occur in its place. That is a grouping by a hash of "the
shape without this word", so shapes are never compared in pairs. A record's root cause is part of its
template, so a new cause below a familiar message stands out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.operators.joins import skew_join
from flowlens.plans.logs.failures import extract_exception_class
from flowlens.plans.logs.records import scan_records

WILDCARD = "<*>"
QUOTED = r"(?<![\w'])'[^']*(?:'|\z)"
# Matches a word containing a digit, excluding the name in `name=value` and trailing punctuation.
WORD_WITH_DIGIT = r"(?<![^\s=])(?=[^\s=]*[0-9])[^\s=]*[^\s=:,;]"
SHAPE_KEY = ["category", "shape", "root_cause"]


def extract_record_shapes(lines: DataFrame) -> DataFrame:
    """Return each record with its message `shape` and `root_cause` (the class in its last `Caused by`, or '')."""
    masked_text = F.trim(
        F.regexp_replace("text", f"{QUOTED}|{WORD_WITH_DIGIT}", WILDCARD)
    )
    is_header = F.col("is_header")
    cause = F.when(~is_header, extract_exception_class())
    records = scan_records(
        lines,
        first={"shape": F.when(is_header, masked_text)},
        last={"root_cause": cause},
    )
    return records.fillna({"root_cause": ""})


def count_shapes(records: DataFrame) -> DataFrame:
    return records.groupBy(SHAPE_KEY).agg(
        F.count("*").alias("records"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def learn_templates(shapes: DataFrame, min_variants: int) -> DataFrame:
    """Add `template` and `template_id` to the output of `count_shapes`."""
    masked_shapes = _mask_varying_words(shapes, min_variants)
    shape_templates = masked_shapes.select(
        *shapes.columns, F.array_join("words", " ").alias("template")
    )
    return shape_templates.withColumn(
        "template_id", F.xxhash64("category", "template", "root_cause")
    )


def _mask_varying_words(shapes: DataFrame, min_variants: int) -> DataFrame:
    """Tokenize each shape into `words`, with a wildcard at every variable position.

    A position is variable if it has at least `min_variants` distinct words, or both a word and a masked value.
    The shape must contain at least two other fixed words, or unrelated short messages would merge.
    """
    tokenized = shapes.withColumns(
        {"shape_id": F.xxhash64(*SHAPE_KEY), "words": F.split("shape", r"\s+")}
    )
    word_hashes = F.transform("words", _positional_hash)
    shape_hash = F.aggregate(
        word_hashes, F.xxhash64("category"), lambda acc, word: acc.bitwiseXOR(word)
    )
    fixed_word_count = F.size(F.array_remove("words", WILDCARD))
    is_masked = F.col("word") == WILDCARD
    candidate_words = (
        tokenized.select(
            "shape_id",
            "words",
            shape_hash.alias("whole"),
            fixed_word_count.alias("fixed_words"),
        )
        .select(
            "shape_id",
            "whole",
            "fixed_words",
            F.posexplode("words").alias("place", "word"),
        )
        .filter(F.col("fixed_words") - (~is_masked).cast("int") >= 2)
        .withColumn(
            "rest",
            F.col("whole").bitwiseXOR(_positional_hash(F.col("word"), F.col("place"))),
        )
    )
    variant_threshold = F.when(F.bool_or(is_masked), 2).otherwise(min_variants)
    variable_positions = (
        candidate_words.groupBy("rest", "place")
        .agg((F.count_distinct("word") >= variant_threshold).alias("varies"))
        .filter("varies")
    )
    variable_words = skew_join(
        candidate_words, variable_positions, ["rest", "place"], "left_semi"
    )
    positions_by_shape = variable_words.groupBy("shape_id").agg(
        F.collect_list("place").alias("slots")
    )

    masked_words = F.transform(
        "words",
        lambda word, place: F.when(
            F.array_contains("slots", place), WILDCARD
        ).otherwise(word),
    )
    return tokenized.join(positions_by_shape, "shape_id", "left").select(
        *shapes.columns, masked_words.alias("words")
    )


def summarize(
    shape_templates: DataFrame, rare_share: float, new_hours: int
) -> DataFrame:
    """Return one row per template with its record count and `is_new` and `is_rare` flags.

    A template is new if it first appeared in the last `new_hours` of the logs, and rare if it accounts for less
    than `rare_share` of all records.
    """
    if not 0 < rare_share < 1:
        raise ValueError(
            f"the share of a rare template must lie between 0 and 1, not {rare_share}"
        )
    total_records, last_ts = shape_templates.agg(
        F.sum("records"), F.max("last_ts").cast("string")
    ).first()
    cutoff_ts = F.timestamp_add(
        "HOUR", F.lit(-new_hours), F.lit(last_ts).cast("timestamp_ntz")
    )
    return shape_templates.groupBy(
        "template_id", "category", "template", "root_cause"
    ).agg(
        F.sum("records").alias("template_records"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.coalesce(F.min("first_ts") > cutoff_ts, F.lit(False)).alias("is_new"),
        (F.sum("records") < rare_share * (total_records or 0)).alias("is_rare"),
    )


def assign(
    records: DataFrame, shape_templates: DataFrame, templates: DataFrame
) -> DataFrame:
    """Join each record from `extract_record_shapes` to its template. Unseen shapes get null template columns."""
    template_stats = templates.select(
        "template_id", "template", "template_records", "is_new", "is_rare"
    )
    template_lookup = skew_join(
        shape_templates.select(*SHAPE_KEY, "template_id"), template_stats, "template_id"
    )
    return skew_join(records, template_lookup, SHAPE_KEY, "left").select(
        "file",
        "line_no",
        "ts",
        "level",
        "category",
        "root_cause",
        *template_stats.columns,
    )


def _positional_hash(word: Column, place: Column) -> Column:
    return F.xxhash64(place, word)
