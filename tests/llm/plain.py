"""Naive single-machine reference implementations of fingerprints, manifests and tries."""

import hashlib
import zlib
from collections import defaultdict

import xxhash

SPARK_HASH_SEED = 42


def sha256(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def find_closed_syncmers(text, k=32, s=5):
    """Return the position and bytes of each closed syncmer."""
    data = (text or "").encode()
    smer_hashes = [zlib.crc32(data[i : i + s]) for i in range(len(data))]
    windows = ((i, smer_hashes[i : i + k - s + 1]) for i in range(len(data) - k + 1))
    return [
        (i, data[i : i + k])
        for i, hashes in windows
        if min(hashes) in (hashes[0], hashes[-1])
    ]


def fingerprint(text, k=32, s=5):
    hex_chunks, prev_position = [], 0
    for position, kmer in find_closed_syncmers(text, k, s):
        short_hash = xxhash.xxh64_intdigest(kmer, SPARK_HASH_SEED) % 2**24
        hex_chunks.append(f"{position - prev_position:02x}{short_hash:06x}")
        prev_position = position
    return "".join(hex_chunks) or sha256(text or "")[:32]


def dice_similarity(left, right):
    left, right = (
        {fp[max(i - 6, 0) : i + 8] for i in range(0, len(fp), 8)}
        for fp in (left, right)
    )
    return 2 * len(left & right) / (len(left) + len(right))


def leaf(*fields):
    return sha256(
        *("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields)
    )


def build_merkle_tree(nodes, fanout):
    """Return the Merkle root and each leaf's proof: its left and right siblings at every level."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
        for index, proof in enumerate(proofs):
            group_index, offset = divmod(index // span, fanout)
            proof.append(
                (
                    "".join(groups[group_index][:offset]),
                    "".join(groups[group_index][offset + 1 :]),
                )
            )
        nodes, span = [sha256(*group) for group in groups], span * fanout
    return nodes[0], proofs


def build_manifest(rows, fanout=16):
    """Return (doc_id, leaf, subroot, root, proof) per (doc_id, source, lang, n_chars, text) row."""
    by_source = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0], leaf(*row))):
        by_source[row[1]].append(row)
    sources = sorted(
        by_source, key=lambda name: (name is not None, (name or "").encode())
    )
    trees = [
        build_merkle_tree([leaf(*row) for row in by_source[name]], fanout)
        for name in sources
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees], fanout)
    return [
        (row[0], leaf(*row), subroot, root, proof + subroot_proof)
        for name, (subroot, proofs), subroot_proof in zip(
            sources, trees, subroot_proofs
        )
        for row, proof in zip(by_source[name], proofs)
    ]


def build_trie(conversations):
    """Return each node's ``TRIE_COLUMNS``, given a mapping from IDs to lists of (role, text)."""
    nodes = []

    def visit(conv_ids, depth, parent_id):
        children = defaultdict(list)
        for conv_id in conv_ids:
            if len(conversations[conv_id]) > depth:
                children[conversations[conv_id][depth]].append(conv_id)
        child_stats = [
            visit(child, depth + 1, conv_ids[0]) for child in children.values()
        ]
        text = conversations[conv_ids[0]][depth - 1][1] if depth else ""
        n_leaves = sum(n for n, _ in child_stats) or 1
        saved_tokens = (len(conv_ids) - 1) * len(text.encode()) + sum(
            n for _, n in child_stats
        )
        ends_sha256 = sha256(
            ",".join(
                str(conv_id)
                for conv_id in conv_ids
                if len(conversations[conv_id]) == depth
            )
        )
        nodes.append(
            (
                conv_ids[0],
                depth,
                parent_id,
                len(conv_ids),
                len(children),
                n_leaves,
                saved_tokens,
                ends_sha256,
            )
        )
        return n_leaves, saved_tokens

    visit(sorted(conversations), 0, None)
    return nodes


TRIE_COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256".split()
