"""Combinations of members against all intersections of rosters, on made-up rows."""

from __future__ import annotations

import random

import pytest

from counterpick.operators.combinations import member_combinations

ROWS = "label string, opponent string, member string"


def all_closed(rows, least: int, permille: int) -> dict:
    """Closed sets are the intersections of rosters; each is counted by a look at every opponent."""
    users: dict = {}
    for label, opponent, member in rows:
        users.setdefault(label, {}).setdefault(opponent, set()).update([member] if member and member.strip() else [])
    found = {}
    for label, rosters in users.items():
        sets: set[frozenset] = set()
        for roster in rosters.values():
            sets |= {frozenset(roster)} | {frozenset(roster & other) for other in sets}
        for members in sets:
            n = sum(members <= roster for roster in rosters.values())
            if len(members) > 1 and n >= least and 1000 * n >= permille * len(rosters):
                found[label, tuple(sorted(members))] = n
    return found


def collected(df) -> dict:
    rows = df.collect()
    found = {(r.label, tuple(r.members)): r.n_opponents for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize(("seed", "permille"), [(1, 1), (2, 120)])
def test_equals_all_intersections(spark, seed, permille):
    chosen = random.Random(seed)
    rows = [(chosen.choice(["x", "y", None]), f"o{chosen.randrange(25)}", chosen.choice(["a", "b", "B", "c", "d", "é", "", None]))
            for _ in range(260)]
    expected = all_closed(rows, 2, permille)
    assert expected and collected(member_combinations(spark.createDataFrame(rows + rows[:40], ROWS), 2, permille)) == expected


def test_long_equal_rosters_are_one_combination(spark):
    names = [f"m{i:02}" for i in range(40)]
    rows = [("x", opponent, name) for opponent in ("o1", "o2") for name in names] + [("x", "o3", name) for name in names[5:8]]
    assert collected(member_combinations(spark.createDataFrame(rows, ROWS))) == {("x", tuple(names)): 2, ("x", tuple(names[5:8])): 3}


def test_no_rosters(spark):
    assert member_combinations(spark.createDataFrame([], ROWS)).collect() == []
