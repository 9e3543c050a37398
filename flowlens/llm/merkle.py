"""Merkle manifest for a corpus: a single root hash covering all documents, with a short inclusion proof for each.

Each source has a tree over its documents, whose root is the source's *subroot*. A top-level tree over the subroots
gives the *root*. Digests are lowercase hex SHA-256, and a parent is the hash of its children's concatenated digests.

Only every `stride`-th level is stored. Between two stored levels, a tree is split into aligned subtrees of at most
`arity ** stride` nodes, each processed as one row. To generate proofs, a subtree's internal nodes are recomputed from
its stored nodes, used to look up siblings, and then discarded. Proofs are built top-down and joined to subtrees
rather than documents, so per-document proofs are never shuffled.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.operators.joins import flag_matches, skew_join
from flowlens.operators.paging import number_rows
from flowlens.storage.scratch import Workspace, materialize
from flowlens.storage.tables import Store

MANIFEST_TABLE = "merkle_nodes"
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
MAX_SUBTREE_NODES = 4096
# Per-source trees are numbered from 0 in subroot order.
TOP_TREE = -1


@dataclass(frozen=True)
class TreeShape:
    """Tree layout: up to `arity` children per parent, every `stride`-th level stored, and `fields` hashed per leaf."""

    arity: int = 3
    stride: int = 4
    fields: Sequence[str] = DOCUMENT_FIELDS

    def __post_init__(self) -> None:
        if (
            self.arity < 2
            or self.stride < 1
            or self.arity**self.stride > MAX_SUBTREE_NODES
        ):
            raise ValueError(
                f"a subtree of arity ** stride nodes must hold from 2 to {MAX_SUBTREE_NODES}"
            )

    def height(self, n_leaves: Column) -> Column:
        """Return the number of levels above the leaves in a tree with `n_leaves` leaves."""
        capacities = [
            self.arity**level for level in range(63) if self.arity**level < 2**63
        ]
        return F.size(F.filter(F.lit(capacities), lambda capacity: capacity < n_leaves))


def leaf_digest(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """Hash a row's fields, encoding each as `<UTF-8 byte length>:<value>`, or as `-` if it is null."""
    values = (F.col(name).cast("string") for name in fields)
    length_prefixed = (
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    )
    return F.sha2(
        F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)), 256
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root digest from a leaf and its inclusion proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Hash all sibling digests in a proof, ordered from leaf to root and from left to right."""
    return _combine_digests(
        F.transform(proof, lambda step: F.concat(step["left"], step["right"]))
    )


def build_manifest(
    docs: DataFrame, store: Store, shape: TreeShape = TreeShape()
) -> "MerkleManifest":
    """Build a Merkle manifest from a single scan of `docs`, overwriting the one in `store`.

    Each source's leaves are sorted by `doc_id`. Consecutive groups of `arity` nodes (the last may be smaller) are
    hashed into parents until one node remains. Subroots are sorted bytewise by `source`. Both orderings use range
    partitioning, so neither a very large source nor a very large number of sources ends up in a single task.

    Null sources and ids sort first. Null and empty fields hash differently, and long texts are not truncated.
    Rows with the same id are ordered by digest, and each duplicate row gets its own leaf. Columns not in
    `shape.fields` are ignored. Empty input produces a manifest with no root.
    """
    # The prefix distinguishes a null source from an empty one and makes null sort first.
    source_key = F.coalesce(
        F.concat(F.lit("+"), F.col("source").cast("string")), F.lit("")
    ).alias("group")
    hashed = docs.select(
        source_key,
        F.col("doc_id").cast("long"),
        leaf_digest(shape.fields).alias("digest"),
    )
    with Workspace() as work:
        # A unique tiebreaker lets range partitioning split duplicate rows across partitions.
        hashed = work.store(
            hashed.withColumn("serial", F.monotonically_increasing_id())
        )
        ordered = number_rows(
            hashed, [F.asc_nulls_first(name) for name in hashed.columns]
        )
        sizes = ordered.groupBy("group").agg(
            F.min("row_no").alias("first"), F.count("*").alias("n_leaves")
        )
        sources = number_rows(
            sizes.withColumn("height", shape.height(F.col("n_leaves"))),
            [F.asc("group")],
            "tree",
        )
        sources = work.store(sources)
        max_height, top_height = sources.agg(
            F.max("height"), shape.height(F.count("*"))
        ).first()

        position = (F.col("row_no") - F.col("first")).alias("place")
        leaves = skew_join(ordered, sources, "group").select(
            "tree", position, "height", "digest", "doc_id"
        )
        source_trees = _build_tree_levels(work, leaves, max_height or 0, shape)
        subroots = _filter_root_nodes(source_trees).select(
            F.lit(TOP_TREE).cast("long").alias("tree"),
            F.col("tree").alias("place"),
            F.lit(top_height).alias("height"),
            "digest",
        )
        top_tree = _build_tree_levels(work, subroots, top_height, shape)
        root = _filter_root_nodes(top_tree).agg(F.max("digest")).first()[0]
        metadata = {
            "shape": asdict(shape),
            "root": root,
            "tallest": max_height or 0,
            "top_height": top_height,
        }
        nodes = source_trees.unionByName(top_tree, allowMissingColumns=True)
        store.table(MANIFEST_TABLE, partition_by=["level"]).replace(
            nodes, notes=metadata
        )
    return MerkleManifest(store)


class MerkleManifest:
    """A manifest written by `build_manifest`. `root` is the root digest, and `nodes` holds the stored levels."""

    def __init__(self, store: Store):
        table = store.table(MANIFEST_TABLE)
        table_manifest = table.manifest()
        self.nodes = table.read(table_manifest.version)
        self.root: str | None = table_manifest.notes["root"]
        self.shape = TreeShape(**table_manifest.notes["shape"])
        self._tallest = table_manifest.notes["tallest"]
        self._top_height = table_manifest.notes["top_height"]

    def proofs(self, requested_docs: DataFrame | None = None) -> DataFrame:
        """Return `doc_id`, `leaf`, `subroot`, `root` and `proof` for all leaves, or for the ids in `requested_docs`.

        A proof has one step per level from leaf to root, holding the concatenated `left` and `right` sibling
        digests. In the per-source trees, only subtrees above the requested leaves are recomputed.
        """
        if requested_docs is None:
            return self._prove(self._leaves(), ["doc_id"])
        leaves = flag_matches(
            self._leaves(),
            requested_docs.select("doc_id").distinct(),
            "doc_id",
            "wanted",
        )
        return (
            self._prove(leaves, ["doc_id", "wanted"], leaves.filter("wanted"))
            .filter("wanted")
            .drop("wanted")
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Return each leaf's proof, the root recomputed from its document in `docs` (`folded_root`), and `verified`.

        A leaf is checked against a row identical to the original if one exists, otherwise against the row with the
        same id and the lowest digest. If its id is missing from `docs`, `folded_root` is null. An id missing from the
        manifest produces one row with null proof columns. Id matching is null-safe, and duplicate rows count once.
        """
        join_key = F.struct("doc_id").alias("key")
        hashed = materialize(
            docs.select(
                F.col("doc_id").cast("long"),
                leaf_digest(self.shape.fields).alias("digest"),
            )
        )
        digests_by_id = (
            hashed.groupBy("doc_id")
            .agg(F.min("digest").alias("shown"))
            .select(join_key, "shown")
        )
        leaves = self._leaves().select("*", join_key)
        flagged = flag_matches(
            leaves, hashed.select("digest").distinct(), "digest", "same"
        )
        joined = skew_join(flagged, digests_by_id, "key", "left")
        candidates = joined.withColumn(
            "shown", F.when(F.col("same"), F.col("digest")).otherwise(F.col("shown"))
        )
        proofs = self._prove(candidates, ["doc_id", "shown"])
        recomputed = proofs.withColumn(
            "folded_root", compute_root_from_proof(F.col("shown"), F.col("proof"))
        ).drop("shown")
        unmatched_ids = digests_by_id.join(
            leaves.select("key").distinct(), "key", "left_anti"
        ).select("key.doc_id")
        is_verified = F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
        return recomputed.unionByName(
            unmatched_ids, allowMissingColumns=True
        ).withColumn("verified", is_verified)

    def _leaves(self) -> DataFrame:
        return self.nodes.filter((F.col("level") == 0) & (F.col("tree") > TOP_TREE))

    def _prove(
        self,
        leaves: DataFrame,
        extra_cols: Sequence[str],
        target_leaves: DataFrame | None = None,
    ) -> DataFrame:
        top_tree = self.nodes.filter(F.col("tree") == TOP_TREE)
        source_trees = self.nodes.filter(F.col("tree") > TOP_TREE)
        empty_proof = F.array().cast("array<struct<left: string, right: string>>")
        root_proof = _filter_root_nodes(top_tree).select(
            "tree", F.col("digest").alias("top"), empty_proof.alias("proof")
        )
        subroots = self._descend(
            top_tree, top_tree.filter("level = 0"), self._top_height, root_proof
        )
        subroot_proofs = subroots.select(
            F.col("place").alias("tree"), F.col("digest").alias("top"), "proof"
        )
        proofs = self._descend(
            source_trees,
            leaves,
            self._tallest,
            subroot_proofs,
            extra_cols,
            target_leaves,
        )
        root = F.lit(self.root).cast("string").alias("root")
        return proofs.select(
            *extra_cols,
            F.col("digest").alias("leaf"),
            F.col("top").alias("subroot"),
            root,
            "proof",
        )

    def _descend(
        self,
        nodes: DataFrame,
        leaves: DataFrame,
        max_height: int,
        root_proofs: DataFrame,
        extra_cols: Sequence[str] = (),
        target_leaves: DataFrame | None = None,
    ) -> DataFrame:
        """Extend each tree's `(top, proof)` down to its leaves, one stored level at a time."""
        arity = self.shape.arity
        stride = self.shape.stride
        roots = parents = root_proofs.withColumn("parent", F.lit(-1).cast("long"))
        for level in reversed(range(0, max(max_height, 1), stride)):
            level_nodes = (
                nodes.filter((F.col("level") == level) & (F.col("height") > level))
                if level
                else leaves
            )
            level_nodes = level_nodes.withColumn(
                "subtree", _integer_divide("place", arity**stride)
            )
            if target_leaves is not None:
                subtree_keys = target_leaves.select(
                    "tree",
                    _integer_divide("place", arity ** (level + stride)).alias(
                        "subtree"
                    ),
                )
                level_nodes = level_nodes.join(
                    subtree_keys.distinct(), ["tree", "subtree"], "left_semi"
                )
            is_root_subtree = F.col("height") <= level + stride
            subtrees = _group_subtrees(level_nodes, () if level else extra_cols)
            with_parent = subtrees.withColumn(
                "parent", F.when(is_root_subtree, -1).otherwise(F.col("subtree"))
            )
            members = _apply_to_subtree_levels(
                level, self.shape, lambda levels: _with_proof_steps(levels, arity)
            )
            # Force a sort-merge join: `parents` grows with the corpus, so it must not be broadcast.
            joined = with_parent.join(parents.hint("merge"), ["tree", "parent"])
            exploded = joined.select("tree", "top", "proof", F.inline(members))
            proofs = exploded.select(
                "tree", "top", "member.*", F.concat("steps", "proof").alias("proof")
            )
            parents = roots.unionByName(
                proofs.select("tree", "top", "proof", F.col("place").alias("parent"))
            )
        return proofs


def _build_tree_levels(
    work: Workspace, leaves: DataFrame, max_height: int, shape: TreeShape
) -> DataFrame:
    """Build the stored levels of each tree. A root is assigned to the first stored level at or above its height."""
    levels = [work.store(leaves.withColumn("level", F.lit(0)))]
    for level in range(0, max_height, shape.stride):
        children = levels[-1].filter(F.col("height") > level)
        subtrees = _group_subtrees(
            children.withColumn(
                "subtree", _integer_divide("place", shape.arity**shape.stride)
            )
        )
        subtree_root = _apply_to_subtree_levels(
            level, shape, lambda digest_levels: F.element_at(digest_levels, -1)[0]
        )
        parents = subtrees.select(
            "tree",
            F.col("subtree").alias("place"),
            "height",
            subtree_root.alias("digest"),
        )
        levels.append(
            work.store(parents.withColumn("level", F.lit(level + shape.stride)))
        )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), levels)


def _filter_root_nodes(nodes: DataFrame) -> DataFrame:
    return nodes.filter(F.col("level") >= F.col("height"))


def _group_subtrees(nodes: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    members = F.sort_array(F.collect_list(F.struct("place", "digest", *extra_cols)))
    return nodes.groupBy("tree", "subtree", "height").agg(members.alias("members"))


def _apply_to_subtree_levels(
    level: int, shape: TreeShape, func: Callable[[Column], Column]
) -> Column:
    """Compute a subtree's digests level by level, from its `members` up to its root, and apply `func` to the result."""

    def add_parents(levels: Column, _: Column) -> Column:
        nodes = F.element_at(levels, -1)
        starts = F.sequence(F.lit(1), F.size(nodes), F.lit(shape.arity))
        parents = F.transform(
            starts, lambda start: _combine_digests(F.slice(nodes, start, shape.arity))
        )
        return F.concat(levels, F.array(parents))

    iterations = F.array_repeat(
        F.lit(0), F.least(F.col("height") - level, F.lit(shape.stride))
    )
    return F.aggregate(iterations, F.array(F.col("members.digest")), add_parents, func)


def _with_proof_steps(levels: Column, arity: int) -> Column:
    """Pair each `member` of a subtree with its proof `steps` up to the subtree's root."""

    def build_step(nodes: Column, index: Column) -> Column:
        offset = index % arity
        left = F.slice(nodes, index - offset + 1, offset)
        right = F.slice(nodes, index + 2, arity - 1 - offset)
        return F.struct(
            F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right")
        )

    def build_member_proof(member: Column, index: Column) -> Column:
        non_root_levels = F.slice(levels, 1, F.size(levels) - 1)
        steps = F.transform(
            non_root_levels,
            lambda nodes, level: build_step(
                nodes, (index / F.pow(arity, level)).cast("int")
            ),
        )
        return F.struct(member.alias("member"), steps.alias("steps"))

    return F.transform("members", build_member_proof)


def _combine_digests(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def _integer_divide(column: str, divisor: int) -> Column:
    return F.call_function("div", F.col(column), F.lit(divisor))
