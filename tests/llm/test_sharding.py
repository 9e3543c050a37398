"""Test weighted hash tree placement against a pure Python reference, and rebalancing after layout changes."""

import json
import math
import zlib
from collections import Counter
from dataclasses import asdict, replace

import pytest
import xxhash
from pyspark.sql import functions as F

from flowlens.llm.__main__ import main
from flowlens.llm.jobs import shard_moves, shard_plan, sharded_corpus
from flowlens.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_layout,
    compute_placement,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    make_documents_df_from_rows,
    load_sample_texts,
    write_tables,
)
from tests.support import get_final_plan, get_sample_folder, collect_tuples

N_KEYS = 30_000
UNEVEN_LAYOUT = [
    Shard("east", "a", 0, 1),
    Shard("east", "a", 1, 3),
    Shard("east", "b", 2, 2),
    Shard("east", "c", 3, 2),
    Shard("north", "a", 4, 0.5),
    Shard("north", "a", 5, 1.5),
    Shard("west", "a", 6, 4),
    Shard("west", "b", 7, 2),
]


def compute_shard_assignments(spark, *layouts: list[Shard]) -> list[list[int]]:
    columns = [
        compute_placement(F.col("id"), layout)["shard"].alias(str(index))
        for index, layout in enumerate(layouts)
    ]
    return [
        column.to_pylist()
        for column in spark.range(N_KEYS).select(columns).toArrow().columns
    ]


def assert_shares_follow_weights(assignments: list[int], layout: list[Shard]) -> None:
    counts = Counter(assignments)
    total_weight = sum(shard.weight for shard in layout if not shard.vacant)
    for shard in layout:
        expected = 0 if shard.vacant else len(assignments) * shard.weight / total_weight
        assert abs(counts[shard.number] - expected) <= 4 * math.sqrt(expected)


def assert_slots_are_contiguous(shard_slots: list[tuple]) -> None:
    sizes = Counter(shard for shard, _ in shard_slots)
    assert sorted(shard_slots) == [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]


def test_placement_matches_python_reference(spark):
    def compute_expected_shard(key: int) -> int:
        seed = xxhash.xxh64_intdigest(
            xxhash.xxh64_intdigest(str(key).encode(), 42).to_bytes(8, "little"), 42
        )
        path = ()
        for depth in range(1, 4):
            weights = Counter()
            for shard in UNEVEN_LAYOUT:
                if (child := (shard.region, shard.rack, shard.number)[:depth])[
                    :-1
                ] == path:
                    weights[child] += shard.weight
            hashes = {
                child: xxhash.xxh64_intdigest(json.dumps(child).encode(), seed) >> 12
                for child in weights
            }
            path = min(
                weights,
                key=lambda child: -math.log((hashes[child] + 0.5) / 2**52)
                / weights[child],
            )
        return path[-1]

    actual, reordered = compute_shard_assignments(
        spark, UNEVEN_LAYOUT, UNEVEN_LAYOUT[::-1]
    )
    assert actual == reordered == [compute_expected_shard(key) for key in range(N_KEYS)]
    assert_shares_follow_weights(actual, UNEVEN_LAYOUT)


def test_reweighting_moves_no_keys_between_or_within_other_subtrees(spark):
    reweighted_layout = [
        replace(shard, weight=5) if shard.number == 0 else shard
        for shard in UNEVEN_LAYOUT
    ]
    before, after = compute_shard_assignments(spark, UNEVEN_LAYOUT, reweighted_layout)
    moves = {
        (UNEVEN_LAYOUT[old], UNEVEN_LAYOUT[new])
        for old, new in zip(before, after)
        if old != new
    }
    for old, new in moves:
        assert new.region == "east"
        assert old.region != "east" or new.rack == "a"
        assert (old.region, old.rack) != ("east", "a") or new.number == 0
    assert_shares_follow_weights(after, reweighted_layout)


def test_adding_shard_moves_keys_only_to_new_shard(spark):
    layouts = [build_uniform_layout(count) for count in range(1, 19)]
    placements = compute_shard_assignments(spark, *layouts)
    for added_shard, (before, after) in enumerate(
        zip(placements, placements[1:]), start=1
    ):
        assert {new for old, new in zip(before, after) if old != new} == {added_shard}
        assert_shares_follow_weights(after, layouts[added_shard])


def test_vacating_shards_moves_only_their_documents(spark):
    vacated_layout = [
        replace(shard, vacant=shard.number in (1, 4, 5)) for shard in UNEVEN_LAYOUT
    ]
    before, after = compute_shard_assignments(spark, UNEVEN_LAYOUT, vacated_layout)
    assert {old for old, new in zip(before, after) if old != new} == {1, 4, 5}
    assert_shares_follow_weights(after, vacated_layout)


def test_shard_plan_covers_sample_regardless_of_partitioning(spark, configure):
    plan_df = shard_plan(spark, get_sample_folder("sf0.01"))
    texts = load_sample_texts()
    rows = by_id(plan_df)
    assert {key: (row["size"], row["text_crc32"]) for key, row in rows.items()} == {
        key: (len(text.encode()) + 1, zlib.crc32(text.encode()))
        for key, text in texts.items()
    }
    assert {row["shard"] for row in rows.values()} == set(range(16))
    assert {
        row["grown_shard"]
        for row in rows.values()
        if row["grown_shard"] != row["shard"]
    } == {16}
    assert_slots_are_contiguous([(row["shard"], row["slot"]) for row in rows.values()])
    assert not any(
        keyword in get_final_plan(plan_df)
        for keyword in ("Python", "Arrow", "Pandas", "RDD", "SinglePartition")
    )
    configure({"spark.sql.shuffle.partitions": "37"})
    assert by_id(shard_plan(spark, get_sample_folder("sf0.01"))) == rows


def test_assigns_slots_to_edge_case_rows_and_preserves_columns(spark, configure):
    configure({"spark.sql.shuffle.partitions": "16"})
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((None, text) for text in EDGE_CASE_TEXTS),
        *[(7, "again")] * 5,
        (99, "long " * 10**6),
    ]
    clashing_columns = {
        name: F.lit("extra")
        for name in ("shard", "slot", "place", "range", "draw", "document", "a.b")
    }
    docs_df = make_documents_df_from_rows(spark, rows).withColumns(clashing_columns)
    assigned_df = assign_shards(docs_df, build_uniform_layout(3))
    assert collect_tuples(assigned_df, "document.*") == collect_tuples(docs_df)
    assert_slots_are_contiguous(collect_tuples(assigned_df, "shard", "slot"))
    assert (
        len(set(collect_tuples(assigned_df.where("document.doc_id IS NULL"), "shard")))
        == 1
    )
    assert assign_shards(docs_df.limit(0), build_uniform_layout(3)).count() == 0


def test_written_shards_colocate_duplicates_and_round_trip(spark, tmp_path):
    docs_df = make_documents_df(spark, [f"text {index % 20}" for index in range(200)])
    assigned_df = assign_shards(docs_df, UNEVEN_LAYOUT, key="text")
    write_shards(assigned_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_tuples(stored_df, *assigned_df.columns) == collect_tuples(
        assigned_df
    )
    assert len(set(collect_tuples(stored_df, "document.text", "shard"))) == 20


def test_shard_moves_match_diff_between_written_layouts(spark, tmp_path):
    def write_and_read_placements(layout: list[dict], name: str) -> list[tuple]:
        folder = str(tmp_path / name)
        main(
            [
                "sharded_corpus",
                "--source",
                source,
                "--folder",
                folder,
                "--layout",
                json.dumps(layout),
                "--show",
                "0",
            ]
        )
        return collect_tuples(
            spark.read.parquet(folder), "document.doc_id", "region", "rack", "shard"
        )

    rows = [*enumerate(EDGE_CASE_TEXTS * 20), (None, None), (7, "again"), (7, "again")]
    source = write_tables(
        tmp_path,
        documents=make_documents_df_from_rows(spark, rows).withColumn(
            "old", F.lit("extra")
        ),
    )
    old_layout = [asdict(shard) for shard in UNEVEN_LAYOUT]
    new_layout = [{**old_layout[0], "weight": 6}, *old_layout[1:]]
    expected = [
        (
            *before,
            *after[1:],
            next(
                level
                for level, a, b in zip(
                    ("region", "rack", "shard"), before[1:], after[1:]
                )
                if a != b
            ),
        )
        for before, after in zip(
            write_and_read_placements(old_layout, "old"),
            write_and_read_placements(new_layout, "new"),
            strict=True,
        )
        if before != after
    ]
    moves_df = shard_moves(spark, source, old_layout, new_layout)
    assert Counter(
        (row.doc_id, *row.old, *row.new, row.crosses) for row in moves_df.collect()
    ) == Counter(expected)
    assert {move[-1] for move in expected} == {"region", "rack", "shard"}
    assert "Exchange" not in get_final_plan(moves_df)


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_sharded_corpus_returns_row_count_per_shard(spark, tmp_path, texts):
    counts_df = sharded_corpus(
        spark,
        write_tables(tmp_path, documents=make_documents_df(spark, texts)),
        layout=1,
    )
    assert (
        collect_tuples(counts_df)
        == [("region-0", "rack-0", 0, len(texts))][: len(texts)]
    )


@pytest.mark.parametrize(
    "layout",
    [[], UNEVEN_LAYOUT * 2, [Shard("a", "a", 0, 0)], [Shard("a", "a", 0, vacant=True)]],
)
def test_rejects_invalid_layouts(spark, layout):
    with pytest.raises(ValueError):
        compute_placement(F.col("doc_id"), layout)
