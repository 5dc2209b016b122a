"""Documents that remain after a log of changes, and their token totals.

What a log does to a document is told by three of its changes: the last that deletes it, the last that inserts it and the
last that gives it new values. These are plain maxima, so a document that changes all the time is combined before the
shuffle, the order of rows and repeated deliveries mean nothing, and the states of several parts of a log can be merged
in any order, late changes included. Only token counts are carried, not texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longest runs of characters without the Unicode property White_Space.
TOKEN = r"[^\p{IsWhite_Space}]+"
VALUES = ["n_tokens", "source", "lang"]


def n_tokens(text: Column) -> Column:
    """Tokens of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(TOKEN)), F.lit(0)).cast("bigint")


def latest(log: DataFrame) -> DataFrame:
    """Per document the last deletion and insertion, and the last new values, by time of change and then by change_id."""
    at = F.struct("changed_at", "change_id")
    is_new = F.col("change").isin("insert", "revise")
    known = log.filter(is_new | (F.col("change") == "delete")).select(
        "doc_id", F.when(F.col("change") == "delete", at).alias("deleted"), F.when(F.col("change") == "insert", at).alias("inserted"),
        F.when(is_new, F.struct(at.alias("at"), n_tokens(F.col("text")).alias("n_tokens"), "source", "lang")).alias("given"))
    return _last(known)


def merged(*states: DataFrame) -> DataFrame:
    """The state after several parts of a log, each folded by `latest`; parts may overlap."""
    return _last(reduce(DataFrame.unionByName, states))


def _last(states: DataFrame) -> DataFrame:
    return states.groupBy("doc_id").agg(*[F.max(name).alias(name) for name in ("deleted", "inserted", "given")])


def remaining(docs: DataFrame, state: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, source, lang) of the documents left when the changes in `state` were applied to `docs`.

    A document is there if it was inserted after its last deletion, or was there at first and never deleted. Then its
    values are the last that a change gave it, if any: revisions before an insertion are older than the insertion itself.
    """
    before = docs.select("doc_id", F.struct(n_tokens(F.col("text")).alias("n_tokens"), "source", "lang").alias("first"))
    both = before.join(state, "doc_id", "full")
    stays = F.when(F.col("deleted").isNull(), F.col("first").isNotNull() | F.col("inserted").isNotNull()).otherwise(
        F.coalesce(F.col("inserted") > F.col("deleted"), F.lit(False)))
    values = [F.when(F.col("given").isNotNull(), F.col("given")[name]).otherwise(F.col("first")[name]).alias(name) for name in VALUES]
    return both.filter(stays).select("doc_id", *values)


def totals(docs: DataFrame) -> DataFrame:
    """Documents and tokens by source and language, as they are spelled; null is a group of its own."""
    return docs.groupBy("source", "lang").agg(F.count(F.lit(1)).alias("n_documents"), F.sum("n_tokens").alias("n_tokens"))
