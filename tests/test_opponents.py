"""Hand-worked cases of roster name links, evolution chains and long roster labels; all names are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from counterpick.operators import evolutions, rosters


def tasks(rows):
    """How many tasks make the rows; the session of the tests has 8 unless a step asks for more."""
    return rows.select(F.spark_partition_id()).distinct().count()


def test_chains_branch_loop_and_pass_through_unknown_families(spark):
    steps = [(1, 50), (50, 3), (1, 2), (4, 5), (5, 4), (6, 6), (7, None), (8, 4), (8, 9), (1, 2)]
    evolution = spark.createDataFrame(steps, "index_no long, evolves_to long")
    scoped = spark.createDataFrame([(1, i, f"n{i}") for i in (1, 3, 4, 6, 7, 8, 9)] + [(2, 1, "n1"), (2, 2, "n2")],
                                   "cohort int, entity_id long, name string")
    options = spark.createDataFrame([(1, 1, 1)], "cohort int, entity_id long, option int")
    got = {(r.cohort, r.entity_id): (r.option, r.final_id, r.final_name)
           for r in evolutions.final_forms(evolution, scoped, options).collect()}
    assert got == {(1, 1): (1, 3, "n3"), (1, 3): (None, 3, "n3"), (1, 4): (None, None, None), (1, 6): (None, 6, "n6"),
                   (1, 7): (None, 7, "n7"), (1, 8): (None, 9, "n9"), (1, 9): (None, 9, "n9"),
                   (2, 1): (None, 2, "n2"), (2, 2): (None, 2, "n2")}


def test_a_very_long_label_is_matched(spark):
    ctx = spark.createDataFrame([("Gold", 1), ("Heart of Gold", 1), ("", 1)], "context string, cohort int")
    counts = spark.createDataFrame([("x" * 10_000 + "gold gold", "m", 3), ("", "m", 1)], "label string, member string, n long")
    got = sorted((r.context, len(r.label), r.n_rows) for r in rosters.matched_labels(ctx, counts).collect())
    assert got == [("", 0, 1), ("", 10_009, 3), ("Gold", 10_009, 3)]


def test_tasks_that_group_opponents_grow_in_number_not_in_size(spark, monkeypatch):
    monkeypatch.setattr(rosters, "GROUPED_ROWS", 10)
    listed = spark.range(200).select(F.concat(F.lit("Dune"), F.col("id") % 2).alias("label"), F.concat(F.lit("o"), F.col("id") % 50).alias("opponent"),
                                     F.concat(F.lit("m"), F.col("id") % 100).alias("member"))
    counts = rosters.roster_counts(listed)
    assert tasks(counts) > 8
    assert counts.count() == 100 and {row.n for row in counts.collect()} == {2}
    matched = counts.withColumn("context", F.lower("label"))
    by_opponent = rosters.roster_by_opponent(matched)
    assert tasks(by_opponent) > 8
    assert {row.opponent: row.members for row in by_opponent.collect()}["o7"] == "m57, m57, m7, m7"
