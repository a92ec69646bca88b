"""Tests for Merkle tree manifests. All documents are synthetic."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwright.llm import manifest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_leaf_hash(doc_id, text=None, lang=None, source=None, n_chars=None):
    fields = (doc_id, source, lang, n_chars, text)
    return digest(
        "".join(
            "-" if field is None else f"{len(str(field).encode())}:{field}"
            for field in fields
        )
    )


def reference_merkle_tree(nodes, arity):
    """Build a Merkle tree and return its root and each leaf's proof (left and right siblings per level)."""
    positions, proofs = list(range(len(nodes))), [() for _ in nodes]
    while len(nodes) > 1:
        for leaf, position in enumerate(positions):
            start = position - position % arity
            proofs[leaf] += (
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + arity]),
                ),
            )
        positions = [position // arity for position in positions]
        nodes = [
            digest("".join(nodes[start : start + arity]))
            for start in range(0, len(nodes), arity)
        ]
    return nodes[0], proofs


def reference_manifest(documents, arity=3):
    """Return the Merkle root and a (doc_id, source, position, leaf, subroot, proof) tuple per document."""
    leaves = defaultdict(list)
    for row in sorted(
        documents,
        key=lambda row: (row[0] is not None, row[0] or 0, reference_leaf_hash(*row)),
    ):
        leaves[row[3]].append((row[0], reference_leaf_hash(*row)))
    sources = sorted(
        leaves, key=lambda source: (source is not None, (source or "").encode())
    )
    subtrees = [
        reference_merkle_tree([leaf for _, leaf in leaves[source]], arity)
        for source in sources
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return root, [
        (doc_id, source, position, leaf, subroot, proofs[position] + subroot_proof)
        for source, (subroot, proofs), subroot_proof in zip(
            sources, subtrees, subroot_proofs
        )
        for position, (doc_id, leaf) in enumerate(leaves[source])
    ]


@pytest.mark.parametrize("arity", [2, 3, 5])
def test_addresses_match_recursive_van_emde_boas_layout(arity):
    def build_layout(depth, index, levels):
        if levels == 1:
            return [(depth, index)]
        top_levels = levels // 2
        subroots = range(index * arity**top_levels, (index + 1) * arity**top_levels)
        return sum(
            (
                build_layout(depth + top_levels, root, levels - top_levels)
                for root in subroots
            ),
            build_layout(depth, index, top_levels),
        )

    for levels in range(1, 12 - arity):
        address_by_node = {
            node: address for address, node in enumerate(build_layout(0, 0, levels))
        }
        for depth in range(levels):
            actual = manifest.veb_address(
                levels, depth, np.arange(arity**depth), arity
            ).tolist()
            assert actual == [
                address_by_node[depth, index] for index in range(arity**depth)
            ]


@pytest.mark.parametrize("arity, block_height", [(3, 2), (2, 7)])
def test_roots_and_proofs_match_reference_merkle_tree(
    spark, corpus, odd_texts, out, arity, block_height
):
    sizes = {
        None: 2,
        "": 1,
        "￿": 3,
        "🙂": 4,
        "nine": 9,
        "ten": 10,
        "full": 81,
        "hot": 244,
        "a": 1,
        "b": 28,
    }
    documents = [
        (7 * n % 250, f"text {n}", "en", source, 6)
        for source, size in sizes.items()
        for n in range(size)
    ]
    documents += [(-n, text, None, "odd", None) for n, text in enumerate(odd_texts)]
    documents += [
        (None, "no id", None, "odd", 5),
        (0, "same id", "-", "odd", 7),
        *[(5, "again", "", "odd", 5)] * 3,
    ]
    root, expected = reference_manifest(documents, arity)

    docs_df = spark.read.parquet(f"{corpus(documents)}/documents.parquet").withColumn(
        "leaf", manifest.leaf_digest()
    )
    leaves_df = docs_df.drop("text").withColumns(
        {name: F.lit("old") for name in ("position", "proof", "row", "key", "width")}
    )
    written = manifest.write_manifest(leaves_df, out, arity, block_height)
    assert written.root == root
    proofs_df = written.prove(written.leaves).withColumn(
        "folded", manifest.compute_root_from_proof(F.col("leaf"), F.col("proof"))
    )
    actual = proofs_df.collect()
    assert {(row.folded, row.row, row.key, row.width) for row in actual} == {
        (root, "old", "old", "old")
    }

    def to_entry(row):
        return (
            row.doc_id,
            row.source,
            row.position,
            row.leaf,
            row.subroot,
            tuple(map(tuple, row.proof)),
        )

    assert Counter(map(to_entry, actual)) == Counter(expected)
    reopened = manifest.Manifest(spark.newSession(), out)
    (last_row,) = reopened.prove(
        reopened.leaves.filter(F.col("position") == 243)
    ).collect()
    assert to_entry(last_row) in expected


def test_single_leaf_is_the_root_and_empty_table_has_no_root(spark, corpus, out):
    leaf = reference_leaf_hash(1, "alone")
    assert manifest.build_document_manifest(
        spark, corpus([(1, "alone")])
    ).collect() == [(None, leaf, leaf)]
    assert manifest.build_document_manifest(spark, corpus([]), out).collect() == []
    assert [
        row.status
        for row in manifest.verify_documents(
            spark, corpus([(1, "alone")]), out
        ).collect()
    ] == ["unlisted"]


def test_verification_reports_every_difference_from_manifest(spark, corpus, out):
    documents = [(n, f"text {n}", "en", f"source {n % 2}", 6) for n in range(8)]
    manifest.build_document_manifest(spark, corpus(documents), out)
    modified_dir = corpus(
        [(0, "altered", "en", "source 0", 6), documents[2], *documents[2:]]
    )
    rows = manifest.verify_documents(spark, modified_dir, out).collect()
    expected_failures = [
        (0, "missing"),
        (0, "unlisted"),
        (1, "missing"),
        (2, "miscounted"),
    ]
    assert sorted((row.doc_id, row.status) for row in rows) == expected_failures + [
        (n, "verified") for n in range(3, 8)
    ]
    wrong_root_df = manifest.verify_documents(
        spark, modified_dir, out, root=digest("another corpus")
    )
    assert Counter(row.status for row in wrong_root_df.collect()) == {
        "unproven": 8,
        "unlisted": 1,
    }
