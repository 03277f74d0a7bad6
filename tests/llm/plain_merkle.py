"""Pure-Python reference implementation of the Merkle manifest, used to verify the Spark implementation."""

from __future__ import annotations

import hashlib
from itertools import groupby


def sha256(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def hash_leaf(doc):
    values = [doc[name] for name in ("doc_id", "source", "lang", "n_chars", "text")]
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def compute_root_from_proof(node, proof):
    for left_siblings, right_siblings in proof:
        node = sha256(*left_siblings, node, *right_siblings)
    return node


def build_tree(nodes, arity):
    """Return the root of the Merkle tree over `nodes`, and the inclusion proof of each node."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
    root, parent_proofs = build_tree([sha256(*group) for group in groups], arity)
    group_proofs = zip(groups, parent_proofs, strict=True)
    return root, [
        [(group[:i], group[i + 1 :]), *proof]
        for group, proof in group_proofs
        for i in range(len(group))
    ]


def build_manifest(docs, arity=16):
    """Return the Merkle root, and each document with its leaf hash, its source's subroot and its inclusion proof."""

    def sort_key(doc):
        source, doc_id = doc["source"], doc["doc_id"]
        return (
            source is not None,
            (source or "").encode(),
            doc_id is not None,
            doc_id or 0,
            hash_leaf(doc),
        )

    source_groups = [
        list(group)
        for _, group in groupby(sorted(docs, key=sort_key), lambda doc: doc["source"])
    ]
    subtrees = [
        build_tree([hash_leaf(doc) for doc in group], arity) for group in source_groups
    ]
    root, subroot_proofs = build_tree([subroot for subroot, _ in subtrees], arity)
    return root, [
        (doc, hash_leaf(doc), subroot, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs, strict=True
        )
        for doc, proof in zip(group, proofs, strict=True)
    ]
