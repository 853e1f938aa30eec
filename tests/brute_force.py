"""Brute-force reference implementations of the graph and text operators."""

from itertools import combinations


def within_one_edit(first, second):
    """Return whether the Levenshtein distance between two strings is at most 1."""
    idx = next((i for i, (a, b) in enumerate(zip(first, second)) if a != b), None)
    if idx is None:
        return abs(len(first) - len(second)) <= 1
    return (
        first[idx + 1 :] in (second[idx + 1 :], second[idx:])
        or first[idx:] == second[idx + 1 :]
    )


def single_edit_pairs(records):
    """Return same-block node pairs within one edit, given (node, block, text) records."""
    return [
        (a, b)
        for (a, a_block, a_text), (b, b_block, b_text) in combinations(records, 2)
        if a_block == b_block and within_one_edit(a_text, b_text)
    ]


def lowest_connected(edges):
    """Map each node to the smallest node in its connected component, omitting self-mappings."""
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(members)
        for node, members in components.items()
        if node != min(members)
    }
