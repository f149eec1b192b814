"""Tests for the Merkle manifest against an in-memory reference tree, using synthetic documents."""

import hashlib
import random
from functools import partial

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strikewise.llm.manifest import MerkleTree, audit_copy, build_manifest
from tests.llm.corpora import EDGE_CASE_TEXTS, table
from tests.support import assert_same_rows, collect_rows, run_concurrently

DOCUMENTS_SCHEMA = (
    "doc_id bigint, source string, lang string, n_chars bigint, text string"
)
FIELDS = MerkleTree().fields


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row: dict) -> str:
    values = (row[name] for name in FIELDS)
    return digest(
        "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def reference_merkle_tree(
    nodes: list[str], fan_out: int
) -> tuple[str, list[list[str]]]:
    """Return the Merkle root and an inclusion proof for each input node."""
    proofs, stride = [[] for _ in nodes], 1
    while len(nodes) > 1:
        for leaf_index, proof in enumerate(proofs):
            node_index = leaf_index // stride
            sibling_indices = range(len(nodes))[node_index - node_index % fan_out :][
                :fan_out
            ]
            proof.append(
                "".join("*" if i == node_index else nodes[i] for i in sibling_indices)
            )
        nodes = [
            digest("".join(nodes[i : i + fan_out]))
            for i in range(0, len(nodes), fan_out)
        ]
        stride *= fan_out
    return nodes[0], proofs


def reference_manifest(rows: list[dict], fan_out: int = 2, present=dict) -> list[dict]:
    def sort_key(row):
        return row["doc_id"] is not None, row["doc_id"], leaf_of(row)

    langs = sorted(
        {row["lang"] for row in rows}, key=lambda x: (x is not None, (x or "").encode())
    )
    groups = [
        sorted((row for row in rows if row["lang"] == lang), key=sort_key)
        for lang in langs
    ]
    subtrees = [
        reference_merkle_tree(list(map(leaf_of, group)), fan_out) for group in groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    entries = []
    for group, (subroot, proofs), subroot_proof in zip(
        groups, subtrees, subroot_proofs
    ):
        for row, proof in zip(group, proofs):
            node_hash = leaf_of(present(row))
            for step in proof + subroot_proof:
                node_hash = digest(step.replace("*", node_hash))
            entry = {
                "doc_id": row["doc_id"],
                "leaf": leaf_of(row),
                "proof": proof + subroot_proof,
            }
            roots = {"subroot": subroot, "root": root, "folded_root": node_hash}
            entries.append(entry | roots | {"verified": node_hash == root})
    return entries


def create_documents_df(spark, rows):
    conflicting_columns = (
        f"'extra' AS {name}" for name in ("tree", "node", "position", "leaf", "id")
    )
    return table(spark, rows, DOCUMENTS_SCHEMA).selectExpr("*", *conflicting_columns)


def as_dicts(rows):
    return [dict(zip(FIELDS, row)) for row in rows]


@pytest.mark.parametrize(("fan_out", "superblock_nodes"), [(2, 4), (3, 10), (2, 2048)])
def test_manifest_is_independent_of_superblock_size(spark, fan_out, superblock_nodes):
    rng = random.Random(fan_out)
    docs_per_lang = {
        None: 17,
        "": 1,
        "en": 65,
        "é": 16,
        "Z": 2,
        "😀": 5,
        "￿": 4,
        "de": 9,
        "fr": 10,
    }
    rows = [
        (rng.randrange(-(2**62), 2**62), rng.choice([None, "", "web"]), lang, i, text)
        for lang, n_docs in docs_per_lang.items()
        for i, text in zip(range(n_docs), rng.choices(EDGE_CASE_TEXTS, k=n_docs))
    ]
    rows += [
        (None, None, "it", None, "long " * 200_000),
        *[(5, "web", "it", 1, "same")] * 70,
    ]
    tree = MerkleTree(fan_out=fan_out, superblock_nodes=superblock_nodes)
    leaf_to_verify = tree.leaf(source=F.nullif("source", F.lit("")))
    expected = reference_manifest(
        as_dicts(rows),
        fan_out,
        present=lambda row: row | {"source": row["source"] or None},
    )
    assert_same_rows(
        collect_rows(
            build_manifest(create_documents_df(spark, rows), tree, leaf_to_verify)
        ),
        expected,
    )
    assert {row["verified"] for row in expected} == {True, False}


def test_single_leaf_is_root_and_empty_input_gives_empty_manifest(spark):
    rows = [(1, "web", "en", 3, "tea")]
    (entry,) = collect_rows(build_manifest(create_documents_df(spark, rows)))
    assert entry["proof"] == [] and entry["root"] == digest("1:13:web2:en1:33:tea")
    assert [entry] == reference_manifest(as_dicts(rows))
    assert build_manifest(create_documents_df(spark, [])).isEmpty()


def test_audit_reports_missing_altered_forged_and_added_rows(spark):
    rows = [(doc_id, "web", "en", 1, f"text {doc_id}") for doc_id in [None, *range(8)]]
    manifest_df = build_manifest(create_documents_df(spark, rows)).cache()
    root = manifest_df.first().root
    assert audit_copy(create_documents_df(spark, rows), manifest_df, root).isEmpty()

    # Tamper with two documents: change only the text of one, and the text and leaf hash of the other.
    tampered_rows = [(0, "web", "en", 1, "changed"), (1, "web", "en", 1, "covered up")]
    forged_leaf = F.when(
        F.col("doc_id") == 1, leaf_of(as_dicts(tampered_rows)[1])
    ).otherwise(manifest_df.leaf)
    copy_df = create_documents_df(
        spark, [*tampered_rows, *rows[3:], rows[-1], (9, "web", "en", 1, "new")]
    )
    findings = audit_copy(
        copy_df, manifest_df.withColumn("leaf", forged_leaf), root
    ).collect()
    assert dict(findings) == {
        None: "missing",
        0: "altered",
        1: "forged",
        7: "added",
        9: "added",
    }
    forged_proof = F.expr(
        "transform(proof, (step, n) -> if(n = 0, replace(step, '*', leaf), step))"
    )
    findings = audit_copy(
        copy_df, manifest_df.withColumn("proof", forged_proof), root
    ).collect()
    assert dict(findings)[2] == "forged"
    manifest_df.unpersist()


@pytest.mark.parametrize("fan_out", [2, 3])
def test_audit_detects_rows_dropped_or_duplicated_in_both_copy_and_manifest(
    spark, fan_out
):
    def run_audit(doc_ids):
        manifest_df = spark.createDataFrame(entries.take(pa.array(doc_ids, pa.int64())))
        return audit_copy(
            create_documents_df(spark, [rows[doc_id] for doc_id in doc_ids]),
            manifest_df,
            root,
        )

    def ids_except(*excluded_ids):
        return [doc_id for doc_id in range(len(rows)) if doc_id not in excluded_ids]

    rows = [
        (doc_id, "web", lang, 1, "tea") for doc_id, lang in enumerate("aaaaaaabcccc")
    ]
    entries = pa.Table.from_pylist(reference_manifest(as_dicts(rows), fan_out))
    root = entries["root"][0].as_py()
    withheld = {"doc_id": None, "finding": "withheld"}
    # Apply each corruption to both the copy and its manifest, so the two always agree.
    cases = {
        "whole": (ids_except(), []),
        "first row": (ids_except(0), [withheld]),
        "only child": (ids_except(6), [withheld]),
        "a language": (ids_except(8, 9, 10, 11), [withheld]),
        "two places": (ids_except(1, 7), [withheld, withheld]),
        "everything": ([], [withheld]),
        "row doubled": ([*ids_except(), 4], [{"doc_id": 4, "finding": "forged"}]),
    }
    futures = run_concurrently(
        {name: partial(run_audit, doc_ids) for name, (doc_ids, _) in cases.items()}
    )
    for name, (_, expected) in cases.items():
        assert futures[name].result() == expected, name
