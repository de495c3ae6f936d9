"""Tests that Merkle roots and proofs match an in-memory reference and detect row changes."""

from __future__ import annotations

from hashlib import sha256
from itertools import groupby
from random import Random

from pyspark.sql import functions as F

from sparkledger.llm import manifest as manifests
from sparkledger.llm.manifest import (
    DEFAULT_FIELDS,
    build_manifest,
    fold_proof,
    build_inclusion_proofs,
    diff_manifests,
    get_manifest_root,
    verify_documents,
)
from tests.llm.corpora import Doc, make_documents_table, documents, make_edge_case_docs
from tests.support import assert_same_rows, collect_sorted_rows


def compute_digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row: dict) -> str:
    values = [row[name] for name in DEFAULT_FIELDS]
    return compute_digest(
        *["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values]
    )


def reference_merkle_tree(
    nodes: list[str], fanout: int
) -> tuple[str, list[list[dict]]]:
    """Return the Merkle root and the inclusion proof for each leaf."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        for proof, pos in zip(proofs, positions):
            group_start = pos - pos % fanout
            before = nodes[group_start:pos]
            after = nodes[pos + 1 : group_start + fanout]
            proof.append({"before": "".join(before), "after": "".join(after)})
        nodes = [
            compute_digest(*nodes[n : n + fanout]) for n in range(0, len(nodes), fanout)
        ]
        positions = [pos // fanout for pos in positions]
    return nodes[0], proofs


def reference_merkle_proofs(rows: list[dict], fanout: int = 3) -> list[tuple]:
    """Return (doc_id, source, leaf, subroot, root, proof) for each row."""

    def sort_key(row: dict) -> tuple:
        source, doc_id = row["source"], row["doc_id"]
        source_key = source is not None, (source or "").encode()
        return *source_key, doc_id is not None, doc_id or 0, plain_leaf(row)

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row["source"])
    ]
    trees = [
        reference_merkle_tree(list(map(plain_leaf, group)), fanout)
        for group in source_groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], fanout
    )
    return [
        (
            row["doc_id"],
            row["source"],
            plain_leaf(row),
            subroot,
            root,
            proof + subroot_proof,
        )
        for group, (subroot, proofs), subroot_proof in zip(
            source_groups, trees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def compute_root_from_proof(node_hash: str, proof: list[dict]) -> str:
    for step in proof:
        node_hash = compute_digest(step["before"], node_hash, step["after"])
    return node_hash


def test_proofs_match_reference_across_tree_shapes_and_edge_cases(
    spark, monkeypatch, tmp_path
):
    rng = Random(0)
    sizes = {"": 1, "Z": 2, "a": 3, "b": 4, "é": 9, "￿": 10, "😀": 27, "hot": 82}
    docs = [
        Doc(rng.randrange(-500, 500), f"text {n}", "en", source)
        for source, size in sizes.items()
        for n in range(size)
    ]
    docs += make_edge_case_docs()
    monkeypatch.setattr(manifests, "_BLOCK_NODES", 30)
    build_manifest(documents(spark, docs)).write.parquet(str(tmp_path / "manifest"))
    manifest = spark.read.parquet(str(tmp_path / "manifest"))

    expected = reference_merkle_proofs(make_documents_table(docs).to_pylist())
    proofs_df = build_inclusion_proofs(manifest).select(
        "*", fold_proof(F.col("leaf"), F.col("proof"))
    )
    assert_same_rows(
        collect_sorted_rows(proofs_df), [(*row, row[4]) for row in expected]
    )
    assert get_manifest_root(manifest) == expected[0][4]


def test_only_changed_and_missing_documents_fail_verification(spark):
    unchanged = [
        Doc(0, "same"),
        Doc(None, "no id"),
        Doc(1, "twin"),
        Doc(1, "other twin"),
        Doc(2, None),
    ]
    original = [
        *unchanged,
        Doc(3, ""),
        Doc(4, "b", "a"),
        Doc(5, "moved"),
        Doc(6, "lost"),
    ]
    # These rows are deliberately corrupted for the test.
    changed = [Doc(3, None), Doc(4, "a", "b"), Doc(5, "moved", source="books")]
    manifest = build_manifest(documents(spark, original), fanout=4)
    result_df = verify_documents(
        manifest, documents(spark, [*unchanged, *changed, Doc(7, "unlisted")])
    )

    changed_leaves = {
        row["doc_id"]: plain_leaf(row)
        for row in make_documents_table(changed).to_pylist()
    }
    expected = []
    for row in reference_merkle_proofs(
        make_documents_table(original).to_pylist(), fanout=4
    ):
        doc_id, _, leaf, *_, proof = row
        computed_root = (
            None
            if doc_id == 6
            else compute_root_from_proof(changed_leaves.get(doc_id, leaf), proof)
        )
        expected.append((*row, computed_root, doc_id not in (3, 4, 5, 6)))
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_manifest_diff_includes_added_and_duplicated_rows(spark):
    def make_doc(doc_id: int | None, text: str | None, source: str | None = "a") -> Doc:
        return Doc(doc_id, text, source=source)

    unchanged = [
        *make_edge_case_docs(),
        make_doc(1, "same", "untouched"),
        make_doc(2, "twice"),
        make_doc(3, "genuine"),
    ]
    before = [
        make_doc(4, ""),
        make_doc(5, "moved"),
        make_doc(6, "lost", "closed"),
        make_doc(None, "no id", None),
    ]
    # These rows are deliberately corrupted for the test.
    after = [
        make_doc(2, "twice"),
        make_doc(3, "forged"),
        make_doc(4, None),
        make_doc(5, "moved", "opened"),
    ]
    old_manifest = build_manifest(documents(spark, unchanged + before))
    new_manifest = build_manifest(
        documents(spark, unchanged + after + [make_doc(7, "unlisted")] * 2)
    )
    expected = [
        *[
            ("a", 2, 0, 1),
            ("a", 3, 0, 1),
            ("a", 4, 1, 1),
            ("a", 5, 1, 0),
            ("a", 7, 0, 2),
        ],
        *[("opened", 5, 0, 1), ("closed", 6, 1, 0), (None, None, 1, 0)],
    ]
    assert_same_rows(
        collect_sorted_rows(diff_manifests(old_manifest, new_manifest)), expected
    )
    rebuilt_manifest = build_manifest(documents(spark, before + unchanged), fanout=5)
    assert diff_manifests(old_manifest, rebuilt_manifest).isEmpty()


def test_single_document_root_equals_its_leaf_hash(spark):
    manifest = build_manifest(
        documents(spark, [Doc(7, "é", None, None)], 1, clashing=False)
    )
    leaf = compute_digest("1:7", "-", "-", "1:1", "2:é")
    assert collect_sorted_rows(build_inclusion_proofs(manifest)) == [
        (7, None, leaf, leaf, leaf, [])
    ]


def test_empty_input_produces_no_root_or_proofs(spark):
    manifest = build_manifest(documents(spark, []))
    assert get_manifest_root(manifest) is None
    assert verify_documents(manifest, documents(spark, [])).isEmpty()
    assert diff_manifests(manifest, manifest).isEmpty()
