"""Hard negatives by comparing every anchor with every row."""

from __future__ import annotations

import math


def usable(row) -> bool:
    return row[0] is not None and row[1] is not None and row[2] is not None and all(x is not None and math.isfinite(x) for x in row[2])


def plain_negatives(rows, step: int, positives: int = 5, negatives: int = 3) -> list[tuple]:
    """``rows``: (id, label, vector). Anchors are rows whose id is divisible by ``step``."""
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in filter(usable, rows)]
    out = []
    for a, label, v in {r[0]: r for r in sorted(rows, reverse=True) if r[0] % step == 0}.values():
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, kind) for i, kind, w in rows if i != a)
        for p, i, kind in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and -50 * p <= -100 * s[0] <= -95 * p]
            out += [(a, i, n, s[1], -p, -s[0]) for n, s in enumerate(fits[:negatives], 1)]
    return sorted(out)
