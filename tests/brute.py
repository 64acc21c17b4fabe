"""Plain-Python versions of the comparison semantics, for checking the Spark operators."""

from __future__ import annotations

from collections import Counter
from typing import Any


def _sort_key(row: tuple) -> tuple:
    # Ascending, NULLs first; text compares by code point as Python strings do.
    return tuple((v is not None, v if v is not None else 0) for v in row)


def null_safe_counts(source: list[tuple], target: list[tuple], ncols: int) -> tuple[list[int], int]:
    """Per value column failure counts and the whole-row difference size.

    Rows are (key, v1, ..., vn)."""
    s, t = Counter(source), Counter(target)
    s_left = s - t
    t_left = t - s
    by_key: dict[Any, tuple[list, list]] = {}
    for row, n in s_left.items():
        by_key.setdefault(row[0], ([], []))[0].extend([row[1:]] * n)
    for row, n in t_left.items():
        by_key.setdefault(row[0], ([], []))[1].extend([row[1:]] * n)
    fails = [0] * ncols
    for srows, trows in by_key.values():
        srows.sort(key=_sort_key)
        trows.sort(key=_sort_key)
        for i in range(max(len(srows), len(trows))):
            if i < len(srows) and i < len(trows):
                for c in range(ncols):
                    if srows[i][c] != trows[i][c]:
                        fails[c] += 1
            else:
                for c in range(ncols):
                    fails[c] += 1
    return fails, sum(s_left.values()) + sum(t_left.values())


def strict_counts(source: list[tuple], target: list[tuple], ncols: int) -> tuple[list[int], int]:
    s, t = Counter(source), Counter(target)
    diff = sum((s - t).values()) + sum((t - s).values())
    if diff == 0:
        return [0] * ncols, 0
    fails = [0] * ncols
    tkeys = {r[0] for r in target if r[0] is not None}
    skeys = {r[0] for r in source if r[0] is not None}
    for c in range(ncols):
        for a in source:
            if a[0] is None or a[0] not in tkeys:
                fails[c] += 1
                continue
            for b in target:
                if b[0] == a[0] and not (a[c + 1] is not None and b[c + 1] is not None and a[c + 1] == b[c + 1]):
                    fails[c] += 1
        for b in target:
            if b[0] is None or b[0] not in skeys:
                fails[c] += 1
    return fails, diff


def smallest_identifiers(rows) -> list[tuple]:
    """(identifier, trait, smallest identifier of the entity) for each row, by joining sets."""
    parent = {}

    def top(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for identifier, trait in rows:
        if identifier is not None and trait is not None:
            parent[top(("trait", trait))] = top(("id", identifier))
    least = {}
    for identifier, _ in rows:
        if identifier is not None:
            root = top(("id", identifier))
            least[root] = min(least.get(root, identifier), identifier)
    node = lambda identifier, trait: ("id", identifier) if identifier is not None else ("trait", trait)
    return [(identifier, trait, least.get(top(node(identifier, trait)))) for identifier, trait in rows]
