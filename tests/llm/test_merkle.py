"""Test the Merkle manifest against full reference trees built in memory."""

from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.jobs import corpus_manifest, document_proofs, manifest_violations
from flowlens.llm.merkle import (
    DOCUMENT_FIELDS,
    MerkleManifest,
    TreeShape,
    build_manifest,
)
from tests.llm.support import EDGE_CASE_TEXTS, load_sample_rows, write_tables
from tests.support import get_sample_folder, collect_tuples

SCHEMA = pa.schema(
    zip(
        DOCUMENT_FIELDS, [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
    )
)


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(row: dict) -> str:
    values = (row.get(name) for name in DOCUMENT_FIELDS)
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_reference_tree(nodes: list[str], arity: int) -> tuple[str, list[list[tuple]]]:
    """Return the Merkle root of the given leaves and each leaf's proof steps."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    sibling_groups = [
        nodes[start : start + arity] for start in range(0, len(nodes), arity)
    ]
    root, parent_proofs = build_reference_tree(
        [digest(*siblings) for siblings in sibling_groups], arity
    )
    return root, [
        [("".join(siblings[:index]), "".join(siblings[index + 1 :])), *steps]
        for siblings, steps in zip(sibling_groups, parent_proofs)
        for index in range(len(siblings))
    ]


def expected_proofs(rows: list[dict], arity: int = 3) -> list[tuple]:
    """Return the expected `(doc_id, leaf, subroot, root, proof)` for each row."""
    sources = sorted(
        {row.get("source") for row in rows},
        key=lambda name: (name is not None, (name or "").encode()),
    )
    source_leaves = [
        sorted(
            (row["doc_id"] is not None, row["doc_id"], compute_leaf_hash(row))
            for row in rows
            if row.get("source") == source
        )
        for source in sources
    ]
    subtrees = [
        build_reference_tree([leaf for *_, leaf in leaves], arity)
        for leaves in source_leaves
    ]
    root, subroot_proofs = build_reference_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    proofs = [
        (doc_id, leaf, subroot, root, leaf_proof + subroot_proof)
        for leaves, (subroot, leaf_proofs), subroot_proof in zip(
            source_leaves, subtrees, subroot_proofs
        )
        for (_, doc_id, leaf), leaf_proof in zip(leaves, leaf_proofs)
    ]
    return sorted(proofs, key=repr)


def collect_proofs(proofs_df: DataFrame) -> list[tuple]:
    return sorted(
        (
            (*row[:4], [tuple(step) for step in row.proof])
            for row in proofs_df.collect()
        ),
        key=repr,
    )


def make_corpus_df(spark, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMA)).repartition(3)


def make_source_rows(*sizes: int) -> list[dict]:
    sources = [
        f"source {index}" for index, size in enumerate(sizes) for _ in range(size)
    ]
    return [
        {"doc_id": 37 * index % 1009 - 500, "source": source, "text": f"a\n{index}"}
        for index, source in enumerate(sources)
    ]


def test_sample_manifest_matches_reference(spark):
    assert collect_proofs(
        corpus_manifest(spark, get_sample_folder("sf0.01"))
    ) == expected_proofs(load_sample_rows("documents"))


@pytest.mark.parametrize(
    ("sizes", "arity", "stride"),
    [
        ((1,), 3, 4),
        ((28,), 3, 1),
        ((1, 2, 3, 4, 9, 10, 27, 28, 81, 82), 3, 2),
        ((65, 1, 8, 9), 2, 3),
    ],
)
def test_proofs_match_reference_across_tree_heights(spark, store, sizes, arity, stride):
    rows = make_source_rows(*sizes)
    manifest = build_manifest(
        make_corpus_df(spark, rows), store, TreeShape(arity, stride)
    )
    assert collect_proofs(manifest.proofs()) == expected_proofs(rows, arity)


def test_stores_only_strided_levels_and_rebuilds_requested_proofs(spark, store):
    rows = make_source_rows(500, 4)
    build_manifest(make_corpus_df(spark, rows), store, TreeShape(stride=3))
    reopened = MerkleManifest(store)
    assert collect_tuples(
        reopened.nodes.filter("tree = 0").groupBy("level").count()
    ) == [(0, 500), (3, 19), (6, 1)]
    ids = [rows[index]["doc_id"] for index in (0, 0, 250, 503)]
    requested_df = make_corpus_df(
        spark, [{"doc_id": doc_id} for doc_id in (*ids, None, 10**9)]
    )
    assert collect_proofs(reopened.proofs(requested_df)) == [
        proof for proof in expected_proofs(rows) if proof[0] in ids
    ]


def test_edge_case_rows_produce_valid_proofs(spark, store):
    sources = [None, "", "-", "é", "￿", "😀", "Z"]
    rows = [
        {"doc_id": doc_id, "source": sources[doc_id % 7], "text": text}
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        {"doc_id": None, "text": "a"},
        {"doc_id": None, "text": "b"},
        {"doc_id": 0, "text": "long " * 10**6},
    ]
    rows += [{"doc_id": 7, "lang": "en", "n_chars": -5}] * 40
    clashing_columns = {
        name: F.lit("extra")
        for name in ("digest", "group", "tree", "level", "leaf", "root", "key", "shown")
    }
    docs_df = make_corpus_df(spark, rows).withColumns(clashing_columns)
    verified_df = build_manifest(docs_df, store).verify(docs_df)
    assert collect_proofs(verified_df) == expected_proofs(rows)
    assert set(collect_tuples(verified_df, "verified")) == {(True,)}


def test_detects_changed_removed_and_added_documents(spark, store, tmp_path):
    rows = make_source_rows(30, 5)
    corpus_manifest(
        spark,
        write_tables(tmp_path, documents=make_corpus_df(spark, rows)),
        store.folder,
    )
    # Simulate changes made after the manifest was built.
    modified_rows = [
        {**rows[0], "text": "forged"},
        {**rows[1], "source": "source 1"},
        {**rows[2], "lang": ""},
        *rows[4:],
    ]
    source = write_tables(
        tmp_path, documents=make_corpus_df(spark, [*modified_rows, {"doc_id": 9999}])
    )
    expected_violations = [
        *((row["doc_id"], "changed") for row in rows[:3]),
        (rows[3]["doc_id"], "removed"),
        (9999, "added"),
    ]
    assert collect_tuples(manifest_violations(spark, source, store.folder)) == sorted(
        expected_violations
    )


def test_subset_proofs_require_published_root(spark, store, tmp_path):
    rows = make_source_rows(5, 2)
    root = build_manifest(make_corpus_df(spark, rows), store).root
    subset_source = write_tables(
        tmp_path, documents=make_corpus_df(spark, [rows[3], {"doc_id": 9999}])
    )
    expected = [
        proof for proof in expected_proofs(rows) if proof[0] == rows[3]["doc_id"]
    ]
    assert (
        collect_proofs(
            document_proofs(spark, subset_source, store.folder, root.upper())
        )
        == expected
    )
    for job in (document_proofs, manifest_violations):
        with pytest.raises(ValueError, match=root):
            job(spark, subset_source, store.folder, digest("another corpus"))


def test_empty_manifest_verifies_no_documents(spark, store):
    manifest = build_manifest(make_corpus_df(spark, []), store)
    assert manifest.root is None
    assert collect_tuples(
        manifest.verify(make_corpus_df(spark, [{"doc_id": 1}])), "doc_id", "verified"
    ) == [(1, False)]


@pytest.mark.parametrize(("arity", "stride"), [(1, 4), (3, 0), (3, 20)])
def test_rejects_invalid_tree_shapes(arity, stride):
    with pytest.raises(ValueError):
        TreeShape(arity, stride)
