"""Loops against plain reachability on small made-up steps."""

from __future__ import annotations

import random

from counterpick.operators import loops


def plain(steps: set[tuple[int, int]]) -> dict[int, tuple]:
    steps = {(a, b) for a, b in steps if b is not None and a != b}
    families = {f for step in steps for f in step}
    reach = {f: set() for f in families}
    for f in families:
        ahead = [f]
        while ahead:
            more = {b for a, b in steps if a == ahead[-1]} - reach[f]
            ahead.pop()
            reach[f] |= more
            ahead += more
    ends = families - {a for a, _ in steps}
    found = {}
    for f in families:
        loop = {g for g in reach[f] if f in reach[g]}
        if loop and f == min(loop):
            exits = {(a, b) for a, b in steps if a in loop and b not in loop}
            stuck = {g for g in families - loop if f in reach[g] and not (reach[g] | {g}) & ends}
            found[f] = (sorted(loop), len(exits), len(stuck))
    return found


def test_equals_plain_reachability(spark):
    pick = random.Random(9)
    steps: list[tuple] = [(1, 1), (2, None), (3, 4), (4, 3), (3, 4), (5, 3), (6, 5)]
    for base in range(100, 1300, 100):  # small graphs side by side, some dense and some with one long loop
        n = pick.randint(2, 12)
        steps += [(base + pick.randrange(n), base + pick.randrange(n)) for _ in range(int(n * pick.uniform(0.7, 1.6)))]
    steps += [(9000 + i, 9000 + (i + 1) % 7) for i in range(7)]
    rows = spark.createDataFrame(steps, "index_no long, evolves_to long")
    got = {r.loop_id: (r.families, r.n_exits, r.n_stuck) for r in loops.loop_report(rows).collect()}
    assert got == plain(set(steps)) and len(got) > 4


def test_no_steps(spark):
    assert loops.loop_report(spark.createDataFrame([(1, None), (2, 2)], "index_no long, evolves_to long")).collect() == []
