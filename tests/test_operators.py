"""Unit cases for the operators on small tables built here (all names and values made up)."""

from __future__ import annotations

import random

from pyspark.sql import Row, Window
from pyspark.sql import functions as F

from counterpick import functions as fx
from counterpick.operators import catalog, cohorts, counters, matrix, ranking, reports, rosters, selection
from counterpick.sources import schemas


def _catalog(spark, rows):
    full = [(i, n, t1, t2, s, 1, 1, 1, 1, 1, 1, img) for i, n, t1, t2, s, img in rows]
    return spark.createDataFrame(full, schemas.CREATURE_CATALOG)


def _no_flags(spark):
    return spark.createDataFrame([], schemas.SPECIAL_FLAGS)


def _names(df):
    return sorted(r.name for r in df.select("name").collect())


def test_variant_passes(spark):
    raw = _catalog(spark, [
        (1, "X", "A", None, 100, None), (1, "Mega X", "A", None, 100, None),
        (2, "Mega Y", "A", None, 100, None), (2, "Alolan Y", "A", None, 100, None),
        (3, "Alolan Z", "A", None, 100, None), (3, "Galarian Z", "A", None, 100, None),
        (4, "W", "A", None, 100, None), (4, "mega W", "A", None, 100, None),
        (5, "Q", "A", None, 100, None), (5, "Mega Q", "A", None, 100, None), (6, "Mega Q", "B", None, 1, None),
        (7, "Megafoo", "A", None, 100, None),
        (7, "Megafoo", "A", None, 100, None),  # an exact repeat counts once
    ])
    clean = catalog.clean_catalog(raw, _no_flags(spark))
    assert _names(clean) == ["Alolan Y", "Megafoo", "Q", "W", "X", "mega W"]


def test_second_category_and_flags(spark):
    raw = _catalog(spark, [(1, "a", "A", None, 5, None), (2, "b", "A", "", 5, None), (3, "c", "A", "B", None, None)])
    flags = spark.createDataFrame([(1, "legendary"), (3, "mythical"), (99, "legendary")], schemas.SPECIAL_FLAGS)
    rows = {r.name: r for r in catalog.clean_catalog(raw, flags).collect()}
    assert rows["a"].cat2 == "A" and rows["b"].cat2 == "" and rows["c"].cat2 == "B"
    assert rows["a"].legendary and not rows["a"].mythical and rows["c"].mythical and not rows["b"].legendary
    assert rows["c"].score is None


def test_cell_parsing(spark):
    cells = [" 2 ", "0,5", ".5", "0", None, "", "x", "-1", "5.", "1e3", "1,000.5", "2.0", "25\n"]
    df = spark.createDataFrame([(c,) for c in cells], "raw string")
    got = [r.m for r in df.select(fx.multiplier(F.col("raw")).alias("m")).collect()]
    assert got == [2.0, 0.5, 0.5, 0.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 2.0, 1.0]


def test_id_from_url(spark):
    urls = ["h/s/25/", "h/s/25", "25", "h/x/", None, "h//", "h/007/"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = [r.i for r in df.select(fx.id_from_url(F.col("url")).alias("i")).collect()]
    assert got == [25, None, None, None, None, None, 7]


def test_member_pieces(spark):
    df = spark.createDataFrame([("a, b",), (", a",), ("  a  ",), ("a,  , b",), ("x",)], "m string")
    got = [r.p for r in df.select(fx.member_pieces(F.col("m")).alias("p")).collect()]
    assert got == [["a", "b"], ["a"], ["a"], ["a", "", "b"], ["x"]]


def test_member_pieces_lose_white_space_of_any_kind(spark):
    row = spark.createDataFrame([("\tAb\u00a0, C d\n",)], "m string").select(fx.member_pieces(F.col("m")).alias("p")).first()
    assert row.p == ["Ab", "C d"]


def test_an_image_in_two_folders_is_one_row(spark):
    rows = spark.createDataFrame([("x", "images/x.png")], "name string, image string")
    png = bytes([137, 80, 78, 71, 13, 10, 26, 10])
    files = spark.createDataFrame([("file:/a/x.png", 8, bytearray(png)), ("file:/b/x.png", 3, bytearray(b"abc"))],
                                  "path string, length long, content binary")
    assert [(r.status, r.length) for r in reports.attach_assets(rows, files).collect()] == [("ok", 8)]


def test_display_name_and_label(spark):
    df = spark.createDataFrame([("mega foo", "A", "B"), ("X", "A", ""), ("q", "A", None)], "n string, c1 string, c2 string")
    got = [tuple(r) for r in df.select(fx.display_name(F.col("n")), fx.category_label(F.col("c1"), F.col("c2"))).collect()]
    assert got == [("Mega foo", "A/B"), ("X", "A"), ("Q", "A")]


def test_contexts_and_case(spark):
    req = spark.createDataFrame([("RED",), ("Heart Gold",), (None,), ("red ",)], "game string")
    keys = spark.createDataFrame([("red", 1), ("heartgold", 2)], schemas.GAME_COHORTS)
    got = dict(cohorts.contexts(req, keys).collect())
    assert got == {"RED": 1, "Heart Gold": 0, "red ": 0}


def test_context_matching_is_a_substring_test(spark):
    ctx = spark.createDataFrame([("Y", 1), ("Gold", 2), ("a%", 3)], "context string, cohort int")
    counts = spark.createDataFrame(
        [("Y", "o", "m", 1), ("Yellow", "o", "m", 2), ("X", "o", "m", 1), ("Gold/Omega Ruby", "o", "m", 1),
         ("ba%c", "o", "m", 1), ("bac", "o", "m", 1)],
        "label string, opponent string, member string, n long",
    )
    got = sorted((r.context, r.label) for r in rosters.matched_labels(ctx, counts).collect())
    # 'Y' is found in 'Gold/Omega Ruby' too: any label containing the letter matches.
    assert got == [("Gold", "Gold/Omega Ruby"), ("Y", "Gold/Omega Ruby"), ("Y", "Y"), ("Y", "Yellow"), ("a%", "ba%c")]


def _hist(spark, primary, secondary):
    rows = [("c", "primary", k, n) for k, n in primary] + [("c", "secondary", k, n) for k, n in secondary]
    return spark.createDataFrame(rows, "context string, side string, category string, n long")


def test_threats_merge_by_larger_count(spark):
    h = _hist(spark, [("A", 5), ("B", 3), ("C", 2)], [("D", 5), ("B", 4), ("E", 2), ("F", 1)])
    got = [r.category for r in rosters.rank_threats(h).orderBy("threat_rank").collect()]
    assert got == ["D", "A", "B", "E", "C"]


def test_vote_ties_go_to_first_seen(spark):
    threats = spark.createDataFrame([("c", 1, "T1"), ("c", 2, "T2"), ("c", 3, "T3")], "context string, threat_rank long, category string")
    attackers = spark.createDataFrame(
        [("T1", 1, "Y", 2.0), ("T1", 2, "X", 2.0), ("T2", 1, "Z", 2.0), ("T2", 2, "X", 2.0), ("T3", 1, "W", 2.0), ("T3", 2, "Y", 2.0)],
        "defender string, attacker_rank long, attacker string, multiplier double",
    )
    got = [r.category for r in counters.vote_counters(threats, attackers).orderBy("counter_rank").collect()]
    assert got == ["Y", "X", "Z", "W"]


def _cands(spark, rows, counters_list):
    return spark.createDataFrame(
        [("c", 1, e, n, a, b, s, None, counters_list) for e, n, a, b, s in rows],
        "context string, cohort int, entity_id long, name string, cat1 string, cat2 string, score int, image string, counters array<string>",
    )


def test_greedy_pick_is_greedy(spark):
    cands = _cands(spark, [(1, "p", "A", "B", 600), (2, "q", "A", "A", 590), (3, "r", "B", "B", 100)], ["A", "B"])
    team = selection.team_rows(selection.team_arrays(cands)).orderBy("slot").collect()
    assert [(m.name, m.claimed) for m in team] == [("p", "A"), ("r", "B")]


def test_equal_candidates_claim_one_category_each(spark):
    cands = _cands(spark, [(1, "p", "A", "B", 600), (1, "p", "A", "B", 600)], ["A", "B"])
    team = selection.team_rows(selection.team_arrays(cands)).orderBy("slot").collect()
    assert [(m.name, m.claimed) for m in team] == [("p", "A"), ("p", "B")]


def test_greedy_pick_uses_second_category(spark):
    cands = _cands(spark, [(1, "p", "A", "B", 600), (2, "q", "A", "B", 590), (3, "r", "A", "A", 580)], ["A", "B"])
    team = selection.team_rows(selection.team_arrays(cands)).orderBy("slot").collect()
    assert [(m.name, m.claimed) for m in team] == [("p", "A"), ("q", "B")]


def _pin_case(spark, team, pin):
    teams = spark.createDataFrame(
        [("g", [Row(entity_id=i, name=n, cat1=a, cat2=b, score=s, image=None, claimed=c) for i, n, a, b, s, c in team])],
        "context string, team array<struct<entity_id:bigint,name:string,cat1:string,cat2:string,score:int,image:string,claimed:string>>",
    )
    resolved = spark.createDataFrame(
        [("g", "st", 1, *pin)],
        "game string, starter_name string, cohort int, pin_id long, pin_name string, pin_cat1 string, pin_cat2 string, pin_score int, pin_image string",
    )
    rows = selection.pinned_teams(resolved, teams).orderBy("slot").collect()
    return [(r.slot, r.name, r.is_pin) for r in rows]


def test_pin_rules(spark):
    small = [(1, "p", "A", "B", 600, "A"), (2, "r", "B", "B", 100, "B")]
    assert _pin_case(spark, small, (9, "s", "C", "C", 50, None)) == [(1, "p", False), (2, "r", False), (3, "s", True)]
    assert _pin_case(spark, [], (9, "s", "C", "C", 50, None)) == [(1, "s", True)]
    assert _pin_case(spark, small, (None, None, None, None, None, None)) == [(1, "p", False), (2, "r", False)]
    full = [(i, f"m{i}", f"K{i}", f"K{i}", s, f"K{i}") for i, s in zip(range(1, 7), [1500, 1200, 1200, 1300, 1400, 1600])]
    got = _pin_case(spark, full, (9, "s", "Z", "Z", 10, None))
    assert [n for _, n, _ in got] == ["m1", "s", "m3", "m4", "m5", "m6"]
    # Overlap: the first member carrying a pin category goes, even if another member claimed it.
    overlap = [(1, "a", "X", "K3", 900, "X"), (2, "b", "Y", "Y", 800, "Y"), (3, "c", "K3", "K3", 700, "K3"),
               (4, "d", "D", "D", 600, "D"), (5, "e", "E", "E", 500, "E"), (6, "f", "F", "F", 400, "F")]
    got = _pin_case(spark, overlap, (9, "s", "K3", "", 10, None))
    assert [n for _, n, _ in got] == ["s", "b", "c", "d", "e", "f"]


def test_rank_within_matches_row_number_on_skewed_groups(spark):
    rng = random.Random(7)
    rows = [("hot" if rng.random() < 0.6 else f"g{rng.randint(0, 9)}", rng.randint(0, 50), i) for i in range(3000)]
    rows += [(None, 3, 5000), (None, 1, 5001)]
    df = spark.createDataFrame(rows, "g string, score int, id long").repartition(13)
    order = [F.desc("score"), F.asc("id")]
    ours = ranking.rank_within(df, ["g"], order, "r")
    expected = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(map(tuple, ours.select("g", "id", "r").collect()), key=str) == sorted(
        map(tuple, expected.select("g", "id", "r").collect()), key=str
    )


def test_attach_statuses(spark):
    png = bytes([0x89, 0x50, 0x4E, 0x47, 0x0D, 0x0A, 0x1A, 0x0A]) + b"rest"
    sprites = spark.createDataFrame(
        [("file:/s/a.png", None, len(png), png), ("file:/s/b.png", None, 4, b"junk"), ("file:/s/c.png", None, 0, b"")],
        schemas.SPRITE_FILES,
    )
    rows = spark.createDataFrame(
        [(1, "a", "images/a.png"), (2, "b", "b.png"), (3, "c", "images/images/c.png"), (4, "d", "images/d.png"),
         (5, "e", "other/a.png")],
        "entity_id long, name string, image string",
    )
    got = {r.name: (r.file_name, r.status) for r in reports.attach_assets(rows, sprites).collect()}
    assert got == {"a": ("a.png", "ok"), "b": ("b.png", "unreadable"), "c": ("c.png", "missing"), "d": ("d.png", "missing"),
                   "e": ("other/a.png", "missing")}


def test_matrix_axes(spark):
    wide = spark.createDataFrame([("A", "2", None, "x"), ("B", "0,5", "0", None), ("S", None, None, None)],
                                 "types string, A string, B string, C string")
    long = {(r.attacker, r.defender): r.multiplier for r in matrix.long_matrix(wide).collect()}
    assert long == {("A", "A"): 2.0, ("A", "B"): 1.0, ("B", "A"): 0.5, ("B", "B"): 0.0}
    kinds = sorted((r.kind, r.attacker, r.defender) for r in matrix.axis_mismatch(wide).collect())
    assert kinds == [("column_only", None, "C"), ("row_only", "S", None)]


def test_unknown_categories_strict(spark):
    import pytest
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    threats = spark.createDataFrame([("c", 1, "ember"), ("c", 2, "Ember")], "context string, threat_rank long, category string")
    long = spark.createDataFrame([("Ember", "Ember", 1.0)], "attacker string, defender string, multiplier double")
    assert [r.category for r in counters.unknown_categories(threats, long).collect()] == ["ember"]
    with pytest.raises((PySparkException, Py4JJavaError)):
        counters.unknown_categories(threats, long, strict=True).collect()
