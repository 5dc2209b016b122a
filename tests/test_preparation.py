"""Teams against the creatures that opponents use, compared with a plain greedy walk; the rows are made up or the tables'."""

from __future__ import annotations

import os
import random
from collections import defaultdict

from compare import duck_rows
from counterpick.operators import preparation
from counterpick.plans import expected_sql, jobs

ROWS = "cohort int, entity_id long, name string, cat1 string, cat2 string, score int"


def plain_team(cands: set[tuple], creatures: dict[tuple, int], beaten: set[tuple]) -> list[tuple]:
    """Candidates are (entity_id, name, cat1, cat2, score); `beaten` holds (attacker, cat1, cat2)."""
    left, rest, team = dict(creatures), set(cands), []

    def covered(c: tuple) -> list[tuple]:
        return [pair for pair in left if (c[2], *pair) in beaten or (c[3], *pair) in beaten]

    while rest and len(team) < 6:
        best = min(rest, key=lambda c: (-sum(left[pair] for pair in covered(c)), -c[4], *c[:4]))
        n_new = sum(left.pop(pair) for pair in covered(best))
        rest.remove(best)
        team.append((len(team) + 1, *best, n_new, sum(left.values())))
    return team


def test_equals_a_plain_walk_on_made_up_games(spark):
    pick = random.Random(5)
    cats = ["Ash", "Bog", "Coal", "Dew", "Elm", ""]
    cands, weights, beaten = [], [], {(a, b, c) for a in cats[:5] for b in cats for c in cats if pick.random() < 0.15}
    for cohort in range(1, 25):
        for i in range(pick.choice([0, 3, 40])):
            cands.append((cohort, pick.randint(1, 30), f"n{pick.randint(1, 3)}", pick.choice(cats[:5]), pick.choice(cats), pick.randint(1, 4)))
            if i % 7 == 0:
                cands.append(cands[-1])
        for pair in {(pick.choice(cats[:5]), pick.choice(cats)) for _ in range(pick.choice([0, 12]))}:
            weights.append((f"game {cohort}", *pair, pick.randint(1, 5)))
    ctx = spark.createDataFrame([(f"game {c}", c) for c in range(1, 25)] + [("unknown", 0)], "context string, cohort int")
    got = preparation.covering_teams(ctx, spark.createDataFrame(cands, ROWS),
                                     spark.createDataFrame(weights, "context string, cat1 string, cat2 string, n long"),
                                     spark.createDataFrame(sorted(beaten), "attacker string, cat1 string, cat2 string"))
    expected = [(f"game {c}", *row) for c in range(1, 25) for row in plain_team(
        {x[1:] for x in cands if x[0] == c}, {w[1:3]: w[3] for w in weights if w[0] == f"game {c}"}, beaten)]
    assert len(expected) > 50
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)


def test_equals_a_plain_walk_on_the_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")

    def rows(body: str) -> list[tuple]:
        return duck_rows(folder, expected_sql._with(expected_sql._PIPE, body, extra=expected_sql.OPPONENT_CREATURES))[1]

    cands, creatures = defaultdict(set), defaultdict(dict)
    for context, *row in rows("""
SELECT c.context, s.entity_id, s.name, s.cat1, s.cat2, s.score FROM contexts c JOIN scoped s USING (cohort)
WHERE c.cohort > 0 AND NOT s.legendary AND NOT s.mythical AND s.score IS NOT NULL
  AND (s.cohort, s.entity_id) NOT IN (SELECT (cohort, entity_id) FROM reserved)"""):
        cands[context].add(tuple(row))
    for context, cat1, cat2, n in rows("SELECT context, cat1, cat2, count(*) FROM creatures GROUP BY ALL"):
        creatures[context][cat1, cat2] = n
    beaten = set(rows("""
SELECT a.attacker, k.cat1, k.cat2 FROM (SELECT DISTINCT attacker FROM long_matrix) a
CROSS JOIN (SELECT DISTINCT cat1, cat2 FROM creatures) k
LEFT JOIN long_matrix x ON x.attacker = a.attacker AND x.defender = k.cat1
LEFT JOIN long_matrix y ON y.attacker = a.attacker AND y.defender = k.cat2 AND k.cat2 <> k.cat1
WHERE coalesce(x.multiplier, 1) * coalesce(y.multiplier, 1) > 1"""))
    expected = [(context, *row) for context in cands for row in plain_team(cands[context], creatures[context], beaten)]
    assert expected
    assert sorted(tuple(r) for r in jobs.cover_opponents(spark, folder).collect()) == sorted(expected)
