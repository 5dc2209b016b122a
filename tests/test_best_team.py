"""The best team against every possible one, on small made-up candidates."""

from __future__ import annotations

import random
from itertools import combinations, permutations

from counterpick.operators import selection

CATS = ["Ash", "Bog", "Coal", "Dew", ""]
CANDS = "context string, cohort int, entity_id long, name string, cat1 string, cat2 string, score int, image string, counters array<string>"


def claimable(team: tuple, counters: list[str]) -> bool:
    return any(all(c in (m[4], m[5]) for m, c in zip(team, given, strict=True)) for given in permutations(counters, len(team)))


def plain_best(cands: list[tuple], counters: list[str]) -> tuple:
    """Cands by rank; the largest, then strongest, then first team."""
    ranked = list(enumerate(cands, 1))
    for size in range(min(6, len(counters)), 0, -1):
        teams = [t for t in combinations(ranked, size) if claimable(tuple(m for _, m in t), counters)]
        if teams:
            return min(teams, key=lambda t: (-sum(m[6] for _, m in t), [rank for rank, _ in t]))
    return ()


def made_up(seed: int) -> tuple[list[tuple], dict[str, list[str]]]:
    pick = random.Random(seed)
    rows, counters = [], {}
    for k in range(150):
        context = f"game {k}"
        counters[context] = sorted(pick.sample(CATS[:4], pick.randint(1, 4)))
        for i in range(pick.randint(0, 9)):
            cats = (pick.choice(CATS[:4]), pick.choice([*CATS, None]))
            if set(cats) & set(counters[context]):
                rows.append((context, 1, i, f"n{i}", *cats, pick.randint(-1, 5), None, counters[context]))
                if pick.random() < 0.2:
                    rows.append(rows[-1])  # the catalog may hold a row twice
    return rows, counters


def test_equals_the_best_of_all_teams(spark):
    rows, counters = made_up(4)
    cands = spark.createDataFrame(rows, CANDS)
    listed = spark.createDataFrame([(c, x) for c, xs in counters.items() for x in xs], "context string, category string")
    greedy = selection.team_rows(selection.team_arrays(cands))
    got = selection.best_teams(selection.ranked_candidates(cands), listed, greedy).collect()
    greedy_totals: dict[str, int] = {}
    for m in greedy.collect():
        greedy_totals[m.context] = greedy_totals.get(m.context, 0) + m.score
    n_better = 0
    for context, xs in counters.items():
        own = sorted((r for r in rows if r[0] == context), key=lambda r: (-r[6], r[2], r[3]))
        best = plain_best(own, xs)
        team = sorted((m for m in got if m.context == context), key=lambda m: m.slot)
        assert [(m.slot, m.cand_rank, m.entity_id, m.score) for m in team] == [
            (slot, rank, m[2], m[6]) for slot, (rank, m) in enumerate(best, 1)]
        assert len({m.claimed for m in team}) == len(team) and all(m.claimed in xs and m.claimed in (m.cat1, m.cat2) for m in team)
        lead = sum(m.score for m in team) - greedy_totals.get(context, 0)
        assert {m.lead for m in team} <= {lead}
        n_better += len(team) > 0 and lead > 0
    assert n_better > 3


def test_no_candidates(spark):
    none = spark.createDataFrame([], CANDS)
    listed = spark.createDataFrame([("g", "Ash")], "context string, category string")
    greedy = selection.team_rows(selection.team_arrays(none))
    assert selection.best_teams(selection.ranked_candidates(none), listed, greedy).collect() == []
