"""Unoptimized reference implementations that follow the operator definitions directly."""

import re
from hashlib import sha256
from itertools import batched


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_find_runs(
    words: list, min_repeats: int = 4, min_words: int = 6
) -> list[tuple]:
    """Return (start, length, period) for each run, using a brute-force search over all periods."""
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        match_mask = bytes(left == right for left, right in zip(words, words[period:]))
        min_matches = max(min_words, min_repeats * period) - period
        for match in re.finditer(b"\1{%d,}" % min_matches, match_mask):
            period_by_span.setdefault((match.start(), len(match[0]) + period), period)
    runs = [(*span, period) for span, period in period_by_span.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def reference_collapse_runs(words: list[str], runs: list[tuple]) -> str:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_indices)


def plain_leaf(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def reference_merkle_levels(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*pair) for pair in batched(levels[-1], 2)])
    return levels


def reference_merkle_proof(levels: list[list[str]], index: int) -> list[tuple]:
    """Return a leaf's inclusion proof as one (left, right) sibling pair per level."""
    proof = []
    for nodes in levels[:-1]:
        sibling = [*nodes, None][index ^ 1]
        proof.append((sibling, None) if index % 2 else (None, sibling))
        index //= 2
    return proof


def reference_root_from_proof(node: str, proof: list[tuple]) -> str:
    for left, right in proof:
        node = digest(left or "", node, right or "")
    return node


def reference_manifest(rows: list[tuple]) -> tuple[str, list[tuple]]:
    """Return the Merkle root and a (row, subroot, proof) tuple for each row.

    Input rows are (doc_id, source, lang, n_chars, text) tuples.
    """
    langs = sorted({row[2] for row in rows}, key=lambda lang: (lang is not None, lang))
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, plain_leaf(row))
    )
    groups = [[row for row in sorted_rows if row[2] == lang] for lang in langs]
    trees = [reference_merkle_levels(list(map(plain_leaf, group))) for group in groups]
    top_tree = reference_merkle_levels([tree[-1][0] for tree in trees])
    return top_tree[-1][0], [
        (
            row,
            tree[-1][0],
            reference_merkle_proof(tree, leaf_index)
            + reference_merkle_proof(top_tree, group_index),
        )
        for group_index, (group, tree) in enumerate(zip(groups, trees))
        for leaf_index, row in enumerate(group)
    ]
