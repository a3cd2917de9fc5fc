"""Pure-Python reference Merkle trees over rows with the ``DOCUMENT_COLUMNS`` schema."""

from hashlib import sha256
from itertools import groupby


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def leaf_hash(doc_id, text, lang, source, n_chars) -> str:
    fields = (doc_id, source, lang, n_chars, text)
    return digest(
        *("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields)
    )


def build_merkle_tree(nodes: list[str], arity: int) -> tuple[str, list[tuple]]:
    """Return the root hash and an inclusion proof for each input node."""
    proofs, span = [()] * len(nodes), 1
    while len(nodes) > 1:
        for leaf_index in range(len(proofs)):
            pos = leaf_index // span
            start = pos - pos % arity
            proofs[leaf_index] += (
                ("".join(nodes[start:pos]), "".join(nodes[pos + 1 : start + arity])),
            )
        nodes = [
            digest(*nodes[pos : pos + arity]) for pos in range(0, len(nodes), arity)
        ]
        span *= arity
    return nodes[0], proofs


def reference_manifest(rows, arity: int = 2) -> list[tuple]:
    """Return ``(doc_id, lang, position, leaf, subroot, root, proof)`` for each row."""
    leaves = [(row[2], row[0], leaf_hash(*row)) for row in rows]
    leaves.sort(key=lambda leaf: [(value is not None, value) for value in leaf])
    groups = [list(group) for _, group in groupby(leaves, lambda leaf: leaf[0])]
    trees = [build_merkle_tree([leaf for *_, leaf in group], arity) for group in groups]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees], arity)
    return [
        (doc_id, lang, position, leaf, subroot, root, proofs[position] + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for position, (lang, doc_id, leaf) in enumerate(group)
    ]


def root_from_proof(node_hash: str, proof: tuple) -> str:
    for left, right in proof:
        node_hash = digest(left, node_hash, right)
    return node_hash
