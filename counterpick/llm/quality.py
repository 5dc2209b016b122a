"""Quality rules as a short-circuit cascade.

Each rule rejects a document by one measure of its text. On a bounded sample every rule is timed and its rejections
counted; the rules then run in the order of rejections per second, and a document leaves at the first rule that
rejects it, so costly measures are taken only of documents that cheap rules let through. The order changes the time
taken and the rule that is named, never which documents are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from counterpick.llm.text import SPACES, let, words

SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: Rows on which the rules are timed; the order needs no more, whatever the size of the input.
SAMPLE_ROWS = 1000


def _windows(found: Column, width: int) -> Column:
    """One hash for each run of `width` words (a power of two), by pairing neighbours that are ever further apart."""

    def paired(hashes: Column, apart: int) -> Column:
        def pair(h: Column) -> Column:
            later = F.slice(h, apart + 1, F.greatest(F.size(h) - apart, F.lit(0)))
            return F.zip_with(h, later, lambda a, b: F.xxhash64(a, b))

        return let(hashes, pair)

    hashes, apart = F.transform(found, lambda word: F.xxhash64(word)), 1
    while apart < width:
        hashes, apart = paired(hashes, apart), apart * 2
    return F.slice(hashes, 1, F.greatest(F.size(found) - (width - 1), F.lit(0)))


def repeated_words(found: Column, width: int = WINDOW) -> Column:
    """How many of the words lie in a window of `width` words that occurs twice or more."""

    def covered(places: Column) -> Column:
        # Each repeated window adds its words up to the start of the next repeated one.
        steps = F.transform(places, lambda p, i: F.least(F.lit(width), F.get(places, i + 1) - p))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def places(ordered: Column) -> Column:
        alike = F.filter(ordered, lambda x, i: F.coalesce(F.get(ordered, i - 1)["h"] == x["h"], F.lit(False))
                         | F.coalesce(F.get(ordered, i + 1)["h"] == x["h"], F.lit(False)))
        return F.sort_array(F.transform(alike, lambda x: x["at"]))

    numbered = F.transform(_windows(found, width), lambda h, i: F.struct(h.alias("h"), i.alias("at")))
    # Most texts repeat no window, which counting the distinct ones shows without sorting them.
    repeats = F.size(F.array_distinct(_windows(found, width))) < F.size(found) - (width - 1)
    return F.when(repeats, let(F.sort_array(numbered), lambda o: let(places(o), covered))).otherwise(F.lit(0))


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    worded = let(F.split(text, "\n"), lambda lines: F.filter(lines, lambda x: F.length(F.btrim(x, F.lit(SPACES))) > 0))
    return let(worded, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def measures(text: Column, found: Column) -> dict[str, Column]:
    """What the rules look at, all as long; `found` holds the text's words. A null text measures as an empty one."""
    whole = F.coalesce(text, F.lit(""))
    values = {
        "n_words": F.size(found),
        "word_chars": F.length(F.array_join(found, "")),
        "n_symbols": F.regexp_count(whole, F.lit(f"[{SYMBOLS}]")),
        "n_shouts": F.regexp_count(whole, F.lit("[A-Z!]")),
        "n_dup_lines": duplicate_lines(whole),
        "n_repeat_words": repeated_words(found),
    }
    return {name: value.cast("long") for name, value in values.items()}


@dataclass(frozen=True)
class Rule:
    """A name and the condition that rejects a document, made from its measures."""

    name: str
    rejects: Callable[[dict[str, Column]], Column]


BASE_RULES = (
    Rule("too_few_words", lambda m: m["n_words"] < 20),
    Rule("repeated_passages", lambda m: m["n_repeat_words"] * 100 > m["n_words"] * 30),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda m: m["n_symbols"] * 10 > m["n_words"]),
    Rule("shouting", lambda m: m["n_shouts"] * 100 > m["word_chars"] * 30),
    Rule("repeated_lines", lambda m: m["n_dup_lines"] * 100 > m["n_words"] * 5),
    Rule("word_length", lambda m: (m["word_chars"] < m["n_words"] * 2) | (m["word_chars"] > m["n_words"] * 20)),
)


def cascade_order(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES,
                  sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejections per second of work on a sample of about `sample_rows` documents."""
    share = min(1.0, 1.2 * sample_rows / max(1, docs.count()))
    sample = docs.select(F.col(text).alias("text"), words(F.col(text)).alias("words"))
    sample = sample.sample(share, seed=11).limit(sample_rows).persist()
    try:
        n = max(1, sample.count())
        found = measures(F.col("text"), F.col("words"))

        def seconds(condition: Column) -> tuple[float, int]:
            began = time.perf_counter()
            hits = sample.agg(F.count_if(condition)).first()[0]
            return time.perf_counter() - began, hits

        seconds(F.length("text") < 0)
        idle, _ = seconds(F.length("text") < 0)
        scores = {}
        for rule in rules:
            took, hits = seconds(rule.rejects(found))
            scores[rule.name] = (hits + 0.5) / n / max(took - idle, 1e-3)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda rule: -scores[rule.name])


def verdict(rules: list[Rule], found: dict[str, Column]) -> Column:
    """The first rule that rejects a document, null for one that passes all; later rules are not evaluated."""
    first, *rest = rules
    chain = F.when(first.rejects(found), F.lit(first.name))
    for rule in rest:
        chain = chain.when(rule.rejects(found), F.lit(rule.name))
    return chain


def clean(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that no rule rejects, with their columns as they were."""
    order = cascade_order(docs, text, rules)
    split = docs.select(F.struct("*").alias("doc"), words(F.col(text)).alias("words"))
    return split.filter(verdict(order, measures(F.col("doc")[text], F.col("words"))).isNull()).select("doc.*")
