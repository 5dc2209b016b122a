"""Which creatures the opponents of a game use together: frequent sets of members that nothing can be added to.

A set is closed if no other member is used by all opponents who use the set. Only closed sets are ever formed, so two
opponents with the same forty members give one set and not all of its parts. Each closed set is grown by one later member at
a time and then completed with whatever all its users have as well. If that brings an earlier member, the same set also
grows from another one and is left to it, so that every set is formed once.

All sets of one step grow together: the rows are (set, roster of a user), counted by (set, member). No task holds all users of
a set, and opponents with equal rosters are one row with a weight.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterpick import functions as fx
from counterpick.sources.tables import kept


def member_combinations(counts: DataFrame, least: int = 2, least_permille: int = 1) -> DataFrame:
    """(label, members, n_opponents): each closed set of two or more members that enough opponents of a label use.

    `counts` holds (label, opponent, member). Enough are at least `least` opponents and `least_permille` thousandths of all
    opponents of the label, those without any named member included. Repeated rows count once.
    """
    member = F.when(fx.non_empty(F.col("member")), F.col("member"))
    rosters = kept(counts.groupBy("label", "opponent").agg(F.array_sort(F.collect_set(member)).alias("members"))
                   .groupBy("label", "members").agg(F.count(F.lit(1)).alias("users")))
    # A set is known by its path: the label and the members by which it grew. Null labels are a label, too.
    path = F.array("label").alias("path")
    enough = F.greatest(F.lit(least), F.ceil(F.sum("users") * least_permille / 1000))
    sets = rosters.groupBy("label").agg(F.sum("users").alias("n"), enough.alias("enough")).select(
        path, "label", F.array().cast("array<string>").alias("members"), F.lit("").alias("grown_by"), "n", "enough")
    rows = rosters.select(path, F.col("members").alias("others"), "users")

    found = []
    while True:
        sets = kept(sets)
        if found and sets.isEmpty():
            break
        each = rows.select("path", "others", "users", F.explode("others").alias("member"))
        used = kept(each.groupBy("path", "member").agg(F.sum("users").alias("n_member"))
                    .join(sets.select("path", "grown_by", "n", "enough"), "path").filter("n_member >= enough"))
        by_all = used.filter("n_member = n").groupBy("path").agg(
            F.collect_list("member").alias("by_all"), F.min(F.col("member") > F.col("grown_by")).alias("first_time"))
        closed = kept(sets.join(by_all, "path", "left").filter(F.coalesce("first_time", F.lit(True))).select(
            "path", "label", F.concat("members", F.coalesce("by_all", F.array())).alias("members"), "n", "enough"))
        found.append(closed.filter(F.size("members") > 1).select("label", F.array_sort("members").alias("members"), F.col("n").alias("n_opponents")))

        grown = kept(used.filter("n_member < n and member > grown_by").select("path", "member", "n_member").join(closed, "path").select(
            "path", "member", F.array_append("path", F.col("member")).alias("new_path"), "label",
            F.array_append("members", F.col("member")).alias("members"), F.col("n_member").alias("n"), "enough"))
        rows = kept(each.join(grown.select("path", "member", "new_path", "members"), ["path", "member"]).select(
            F.col("new_path").alias("path"), F.array_except("others", "members").alias("others"), "users"))
        sets = grown.select(F.col("new_path").alias("path"), "label", "members", F.col("member").alias("grown_by"), "n", "enough")
    return reduce(DataFrame.unionByName, found)
