"""Synthetic text generators and pure-Python reference implementations for operator tests."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeinrstlé", k=rng.randint(2, 7))) for _ in range(num_words)
    )


def edit_distance(source: str, target: str) -> int:
    """Compute the Levenshtein distance by evaluating the full dynamic programming table."""
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        diagonal, row[0] = row[0], i
        for j, b in enumerate(target, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (a != b)
            )
    return row[-1]


def apply_random_edits(
    text: str, num_edits: int, rng: random.Random, alphabet: str = "abé😀"
) -> str:
    """Apply ``num_edits`` random insertions, deletions or substitutions to the text."""
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        num_inserted, num_deleted = rng.choice([(1, 0), (0, 1), (1, 1)])
        text = (
            text[:pos] + rng.choice(alphabet) * num_inserted + text[pos + num_deleted :]
        )
    return text


def label_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component using label propagation."""
    labels = {node: node for node in nodes}
    while active_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in active_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
