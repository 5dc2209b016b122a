"""Undominated rows against a comparison of all pairs, whatever the size of the blocks."""

from __future__ import annotations

import random

import pytest

from counterpick.operators import skyline

SCHEMA = "cohort int, name string, a int, b int, c int"


def plain(rows: list[tuple]) -> list[tuple]:
    def beats(x: tuple, y: tuple) -> bool:
        return x[0] == y[0] and x[2:] != y[2:] and all(p >= q for p, q in zip(x[2:], y[2:], strict=True))

    return sorted(y for y in rows if None not in y[2:] and not any(None not in x[2:] and beats(x, y) for x in rows))


@pytest.mark.parametrize("block_rows", [3, 40, 20_000])
def test_equals_a_comparison_of_all_pairs(spark, block_rows):
    pick = random.Random(6)
    rows = [(pick.choice([1, 1, 1, 2]), f"n{i}", *(pick.randint(0, 12) for _ in range(3))) for i in range(300)]
    rows += [*rows[:10], (1, "none", None, 99, 99), (3, "alone", 0, 0, 0)]
    rows += [(4, f"line{i}", i, 50 - i, 0) for i in range(50)]  # none of these dominates another
    got = skyline.undominated(spark.createDataFrame(rows, SCHEMA), "cohort", ["a", "b", "c"], block_rows).collect()
    assert sorted(map(tuple, got)) == plain(rows)


def test_no_rows(spark):
    assert skyline.undominated(spark.createDataFrame([], SCHEMA), "cohort", ["a", "b"]).collect() == []
