"""Merkle manifests: one root hash per dataset and an inclusion proof for each row.

Each group of rows, such as a language, has its own tree, and the groups' subroots are the leaves of
a top-level tree. Each tree is partitioned into *superblocks*: complete subtrees of bounded size,
whose roots are the nodes of the next *tier*. In the bottom-up pass, a task reduces a superblock to
its root. In the top-down pass, a superblock's nodes are cogrouped with the outer proof path they
all share; the task recomputes the subtree, concatenates the inner and outer proofs and folds them
into a root. Leaves are therefore never shuffled with their proofs, and no task holds more than one
superblock, regardless of group size.

A proof is a list of steps from leaf to root. Each step is the hash input at that level, with `*` as
a placeholder for the node being proven: `*9f86...` for a left child, and just `*` for an only child.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikewise.llm.tables import checkpoint_and_clean_shuffle
from strikewise.operators.ordered import add_running_totals_by_range
from strikewise.runtime import union_all

SELF_MARKER = "*"
DIGEST_CHARS = 64
# `position` is a node's index among the `width` nodes of its `tree` in that tier. Above the leaf
# tier, each node is the root of superblock `block_below` in tree `tree_below`.
SUPERBLOCK_KEY = ("tree", "superblock")
PROOF_SCHEMA = "proof array<string>, subroot string, folded_root string"


@dataclass(frozen=True)
class MerkleTree:
    """Tree settings: the `fields` hashed into a leaf, the `group` column and the `id` sort key.

    Every `fan_out` consecutive nodes share a parent, as do any remaining at the end of a level.
    `superblock_nodes` limits the size of a superblock; it does not affect any digest.
    """

    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "lang"
    id: str = "doc_id"
    fan_out: int = 2
    superblock_nodes: int = 2048

    def __post_init__(self):
        if not 2 <= self.fan_out <= self.superblock_nodes:
            raise ValueError(
                f"A superblock must hold a parent's two or more children: {self}"
            )

    def height(self) -> int:
        """Return the number of hashing levels in a full superblock."""
        return max(h for h in range(1, 64) if self.fan_out**h <= self.superblock_nodes)

    def span(self) -> int:
        """Return the number of input nodes in a full superblock."""
        return self.fan_out ** self.height()

    def leaf(self, **overrides: Column) -> Column:
        """Return a row's leaf digest, optionally overriding some field values.

        A field is encoded as `-` if null, and otherwise as `<UTF-8 byte length>:<text>`.
        """
        texts = (
            overrides.get(name, F.col(name)).cast("string") for name in self.fields
        )
        length_prefixed = (
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
            for text in texts
        )
        return F.sha2(
            F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)), 256
        )


def build_manifest(
    docs: DataFrame,
    tree: MerkleTree = MerkleTree(),
    leaf_to_verify: Column | None = None,
) -> DataFrame:
    """Return each row's id, `leaf`, `proof`, `subroot` and `root`, with digests in lowercase hex.

    Each proof is also verified against `leaf_to_verify`, which defaults to the row's own leaf.
    `folded_root` is the recomputed root, and `verified` indicates whether it equals `root`.

    Leaves are sorted by id (nulls first), then by digest; duplicate rows each get a leaf. Groups
    are sorted bytewise as strings, with nulls in a separate group that sorts first. The root of a
    single-leaf tree is that leaf. Null and empty fields hash differently, and texts are never
    truncated. Other columns are ignored, and empty input produces empty output.
    """
    tree_key = F.coalesce(
        F.concat(F.lit("+"), F.col(tree.group).cast("string")), F.lit("")
    )
    leaves = docs.select(
        tree_key.alias("tree"),
        F.col(tree.id).alias("id"),
        tree.leaf().alias("node"),
        (tree.leaf() if leaf_to_verify is None else leaf_to_verify).alias("presented"),
    )
    # Cast ids to string: pandas would lose precision on large ids in a column containing nulls.
    indexed_leaves = _with_positions(leaves, ["id", "node"]).withColumn(
        "id", F.col("id").cast("string")
    )
    group_tiers, subroots = _build_tiers(indexed_leaves, tree)
    top_tree_leaves = subroots.selectExpr(
        "'' AS tree", "tree_below", "block_below", "node", "node AS own_subroot"
    )
    top_tree_tiers, root_node = _build_tiers(
        _with_positions(top_tree_leaves, ["tree_below"]), tree
    )
    root = root_node.agg(F.max("node")).first()[0]

    leaf_tier, *upper_tiers = *group_tiers, *top_tree_tiers
    proofs = root_node.selectExpr(
        "*", "CAST(array() AS array<string>) AS proof", "string(NULL) subroot"
    )
    for nodes in reversed(upper_tiers):
        proofs = _propagate_proofs(nodes, proofs, ["tree_below", "block_below"], tree)
    return _propagate_proofs(leaf_tier, proofs, ["id", "node"], tree).select(
        F.col("id").cast(docs.schema[tree.id].dataType).alias(tree.id),
        F.col("node").alias("leaf"),
        *("proof", "subroot"),
        F.lit(root).cast("string").alias("root"),
        "folded_root",
        F.col("folded_root").eqNullSafe(root).alias("verified"),
    )


def audit_copy(
    docs: DataFrame,
    manifest: DataFrame,
    root: str | None,
    tree: MerkleTree = MerkleTree(),
) -> DataFrame:
    """Report differences between a copy of a dataset and its stored manifest, trusting only `root`.

    Returns the id and a `finding`: `altered`, `missing` or `added` for rows, and `forged` for a
    manifest entry that is duplicated or whose proof does not verify against the root. Rows with the
    same id, including null, are compared as a multiset. Rows removed from both the copy and the
    manifest have no known id, so each gap revealed by the other proofs is reported as `withheld`,
    with a null id, and represents one or more rows. The result is empty only for an intact copy.
    """

    def hash_parent(node: Column, step: Column) -> Column:
        # Reject steps without the placeholder, which would otherwise verify for any leaf.
        children = F.when(
            step.contains(SELF_MARKER), F.replace(step, F.lit(SELF_MARKER), node)
        )
        return F.sha2(children, 256)

    computed_root = F.aggregate("proof", F.col("leaf"), hash_parent)
    is_forged = (~computed_root.eqNullSafe(root)).alias("is_forged")
    checked_entries = manifest.select(
        F.col(tree.id).alias("id"), "leaf", "proof", is_forged
    )
    entries = checkpoint_and_clean_shuffle(_proofs_to_addresses(checked_entries))
    inconsistencies = checkpoint_and_clean_shuffle(
        _find_inconsistent_addresses(entries, root)
    )
    expected = entries.select("id", "leaf", F.lit(-1).alias("surplus"), "is_forged")
    actual = docs.select(tree.id, tree.leaf(), F.lit(1), F.lit(False))
    duplicates = inconsistencies.where("is_doubled").selectExpr(
        "id", "string(NULL)", "0", "true"
    )
    by_leaf = expected.union(actual).union(duplicates).groupBy("id", "leaf")
    totals = by_leaf.agg(
        F.sum("surplus").alias("surplus"), F.max("is_forged").alias("is_forged")
    )
    has_added = F.max("surplus") > 0
    has_missing = F.min("surplus") < 0
    finding = (
        F.when(F.max("is_forged"), "forged")
        .when(has_added & has_missing, "altered")
        .when(has_added, "added")
        .otherwise("missing")
    )
    row_findings = totals.where("is_forged OR surplus != 0").groupBy("id").agg(finding)
    gaps = inconsistencies.where("is_vacant").select("id", F.lit("withheld"))
    return row_findings.union(gaps).toDF(tree.id, "finding")


def concat_sibling_digests(proof: Column) -> Column:
    """Concatenate a proof's sibling digests, level by level and from left to right."""
    return F.replace(F.array_join(proof, ""), F.lit(SELF_MARKER))


def _proofs_to_addresses(entries: DataFrame) -> DataFrame:
    """Replace each `proof` with its leaf's `address` and the addresses it references (`vouches_for`).

    An address lists the sibling index at each level of the leaf's path, omitting leading zeros. At
    the omitted levels, the proof contains the right sibling subtrees and so references their first
    leaves. Every leaf except the very first is therefore referenced exactly once.
    """
    sibling_indices = f"transform(proof, step -> int(instr(step, '{SELF_MARKER}') DIV {DIGEST_CHARS}))"
    is_nonzero = "transform(array_append(places, 1), place -> place > 0)"
    right_indices = (
        f"array_remove(sequence(0, int(length(step) DIV {DIGEST_CHARS})), 0)"
    )
    parent_path = "slice(places, level + 2, size(places))"
    right_addresses = (
        f"transform({right_indices}, place -> array_prepend({parent_path}, place))"
    )
    referenced = f"flatten(transform(slice(proof, 1, as_first), (step, level) -> {right_addresses}))"
    return (
        entries.withColumn("places", F.expr(sibling_indices))
        .withColumn("as_first", F.expr(f"int(array_position({is_nonzero}, true)) - 1"))
        .withColumn("address", F.expr("slice(places, as_first + 1, size(places))"))
        .withColumn("vouches_for", F.expr(referenced))
        .drop("proof", "places", "as_first")
    )


def _find_inconsistent_addresses(entries: DataFrame, root: str | None) -> DataFrame:
    """Find addresses that are referenced but missing (`is_vacant`) or duplicated (`is_doubled`).

    A forged entry's references are ignored. It still occupies its address, as it is reported anyway.
    """
    claimed = entries.selectExpr(
        "address", "is_forged", "if(is_forged, NULL, id) AS id"
    )
    referenced = entries.where("NOT is_forged").selectExpr(
        "explode(vouches_for) AS address"
    )
    # A root implies that the first leaf exists. Only an empty dataset has no root.
    first_address = entries.sparkSession.range(int(root is not None)).selectExpr(
        "array() AS address"
    )
    by_address = union_all([claimed, referenced, first_address]).groupBy("address")
    return by_address.agg(
        F.expr("count(is_forged) = 0 AS is_vacant"),
        F.expr("count_if(NOT is_forged) > 1 AS is_doubled"),
        F.max("id").alias("id"),
    ).where("is_vacant OR is_doubled")


def _with_positions(nodes: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add `position` and `width` without moving all of a tree's nodes to a single task."""
    # Identical nodes can be in any order; a unique tiebreaker lets a range boundary fall among them.
    with_tiebreaker = checkpoint_and_clean_shuffle(
        nodes.withColumn("copy_no", F.monotonically_increasing_id())
    )
    with_counts = add_running_totals_by_range(
        with_tiebreaker, ["tree"], [*order_by, "copy_no"], {"n": F.lit(1)}
    )
    return with_counts.selectExpr(
        *nodes.columns, "n_before AS position", "n_total AS width"
    )


def _build_tiers(
    nodes: DataFrame, tree: MerkleTree
) -> tuple[list[DataFrame], DataFrame]:
    """Build checkpointed tiers bottom-up; return the tiers below the roots and each tree's root."""

    def reduce_superblock(block: pd.DataFrame) -> pd.DataFrame:
        ordered = block.sort_values("position")
        return (
            ordered[[*SUPERBLOCK_KEY, "width"]]
            .head(1)
            .assign(node=_build_levels(ordered, tree)[-1])
        )

    def checkpoint_tier(tier: DataFrame) -> DataFrame:
        return checkpoint_and_clean_shuffle(
            tier.withColumn("superblock", F.expr(f"position DIV {tree.span()}"))
        )

    tiers = [checkpoint_tier(nodes)]
    max_width = tiers[0].agg(F.max("width")).first()[0] or 1
    while max_width > 1 or len(tiers) == 1:
        blocks = (
            tiers[-1]
            .select(*SUPERBLOCK_KEY, "position", "width", "node")
            .groupBy(*SUPERBLOCK_KEY)
        )
        block_roots = blocks.applyInPandas(
            reduce_superblock, "tree string, superblock long, width long, node string"
        )
        parent_tier = block_roots.selectExpr(
            *("tree", "tree AS tree_below", "superblock AS block_below", "node"),
            *("superblock AS position", f"(width - 1) DIV {tree.span()} + 1 AS width"),
        )
        tiers.append(checkpoint_tier(parent_tier))
        max_width = (max_width - 1) // tree.span() + 1
    return tiers[:-1], tiers[-1]


def _propagate_proofs(
    nodes: DataFrame, parent_proofs: DataFrame, keep_cols: list[str], tree: MerkleTree
) -> DataFrame:
    """Return a tier's `keep_cols` and each node's proof, given the proofs of the superblock roots."""

    def build_block_proofs(block: pd.DataFrame, parent: pd.DataFrame) -> pd.DataFrame:
        ordered = block.sort_values("position")
        proofs = _build_proofs(
            _build_levels(ordered, tree), list(parent.proof[0]), tree.fan_out
        )
        return ordered[keep_cols].assign(
            proof=proofs,
            subroot=ordered.get("own_subroot", parent.subroot[0]),
            folded_root=list(
                map(_fold, ordered.get("presented", ordered.node), proofs)
            ),
        )

    paths = parent_proofs.selectExpr(
        "tree_below tree", "block_below superblock", "proof", "subroot"
    )
    cogrouped = nodes.groupBy(*SUPERBLOCK_KEY).cogroup(paths.groupBy(*SUPERBLOCK_KEY))
    return cogrouped.applyInPandas(
        build_block_proofs, f"{nodes.select(keep_cols).schema.toDDL()}, {PROOF_SCHEMA}"
    )


def _build_levels(block: pd.DataFrame, tree: MerkleTree) -> list[list[str]]:
    """Return the digests at each level of a superblock, from its input nodes up to its root."""
    levels = [block.node.tolist()]
    width = int(block.width.iloc[0])
    # A single node is rehashed as long as its level has other nodes, even in other superblocks.
    while width > 1 and len(levels) <= tree.height():
        levels.append(
            [_digest("".join(siblings)) for siblings in _runs(levels[-1], tree.fan_out)]
        )
        width = (width - 1) // tree.fan_out + 1
    return levels


def _build_proofs(
    levels: list[list[str]], outer_path: list[str], fan_out: int
) -> list[list[str]]:
    """Build the proof for each bottom-level node: its own step, followed by its parent's proof."""
    proofs = [outer_path]
    for level in reversed(levels[:-1]):
        proofs = [
            [
                "".join([*siblings[:index], SELF_MARKER, *siblings[index + 1 :]]),
                *parent_proof,
            ]
            for siblings, parent_proof in zip(
                _runs(level, fan_out), proofs, strict=True
            )
            for index in range(len(siblings))
        ]
    return proofs


def _fold(node: str | None, proof: list[str]) -> str | None:
    for step in proof if node is not None else ():
        node = _digest(step.replace(SELF_MARKER, node))
    return node


def _runs(nodes: list[str], chunk_size: int) -> list[list[str]]:
    return [
        nodes[start : start + chunk_size] for start in range(0, len(nodes), chunk_size)
    ]


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()
