"""Targets of the source mix against resharing step by step."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest

from freshprice.llm import mixing


def plain_targets(sizes: dict) -> dict:
    """Share all words by weight; whatever exceeds three times its source is shared again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {source: (5, 2, 1)[i % 3] for i, source in enumerate(order)}
    full = {}
    while True:
        rest = sum(sizes.values()) - sum(full.values())
        shares = sum(w for s, w in weight.items() if s not in full)
        found = {s: Fraction(rest * w, shares) for s, w in weight.items() if s not in full}
        above = {s: 3 * sizes[s] for s, target in found.items() if target > 3 * sizes[s]}
        if not above:
            return full | found
        full |= above


@pytest.mark.parametrize("seed", range(6))
def test_targets_equal_resharing_step_by_step(spark, seed):
    draw = random.Random(seed)
    names = ["a", "B", "é", "", None, "b", "Z", "zz"][: 1 + draw.randrange(8)]
    sizes = {name: draw.choice((0, 1, 7, 100, 5_000, 90_000)) for name in names}
    parts = [(name, size - size // 3) for name, size in sizes.items()] + [(name, size // 3) for name, size in sizes.items()]
    found = mixing.source_targets(spark.createDataFrame(parts, "source string, size long")).collect()
    assert {r["source"]: r["source_size"] for r in found} == sizes
    assert {r["source"]: r["target"] for r in found} == pytest.approx({s: float(t) for s, t in plain_targets(sizes).items()})
