"""Periodic runs against a comparison of every word with every later one."""

from __future__ import annotations

import random

from counterpick.llm.queries import run_digests
from counterpick.llm.repeats import periodic_runs, word_runs


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Every stretch of at least four periods and six words, found by trying all periods, shortest first."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                length = i + period - start
                if length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def test_equals_all_comparisons_on_random_words():
    pick = random.Random(11)
    n_found = 0
    for _ in range(3000):
        words = [pick.choice([b"a", b"b", b"c"][:pick.choice([1, 2, 3])]) for _ in range(pick.randrange(70))]
        for _ in range(pick.randrange(3)):  # repeat a phrase up to some place
            start, period, end = pick.randrange(60), pick.randrange(1, 12), pick.randrange(70)
            for i in range(start + period, min(end, len(words))):
                words[i] = words[i - period]
        assert word_runs(words) == plain_runs(words), words
        n_found += len(plain_runs(words))
    assert n_found > 500


def test_runs_touch_nest_and_have_their_smallest_period():
    assert word_runs(b"x a a a a a a y".split()) == [(1, 6, 1)]
    assert word_runs(b"a a a a a".split()) == []  # five words are too few
    assert word_runs(b"a b a b a b a b a".split()) == [(0, 9, 2)]
    assert word_runs(b"a b a b a b a".split()) == []  # three and a half periods
    nested = (b"a " * 6 + b"b ") * 4
    assert word_runs(nested.split()) == [(0, 6, 1), (0, 28, 7), (7, 6, 1), (14, 6, 1), (21, 6, 1)]


def test_odd_rows_and_very_long_texts(spark):
    long = " ".join(["say it again"] * 100_000)
    rows = [(1, None, 7), (2, "", 7), (3, " \t\n ", 7), (4, long, 7), (5, "one two three", 7), (5, "go " * 6 + "home", 7), (5, "go " * 6 + "home", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = [(r.row.doc_id, r.row.runs, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()]
    assert sorted(found, key=str) == sorted([
        (1, 7, [], ""), (2, 7, [], ""), (3, 7, [], ""), (4, 7, [(0, 300_000, 3)], "say it again"), (5, 7, [], "one two three"),
        (5, 7, [(0, 6, 1)], "go home"), (5, 7, [(0, 6, 1)], "go home")], key=str)
    assert run_digests(docs.limit(0)).collect() == []


def test_the_longest_run_is_the_first_of_equal_ones(spark):
    text = "a a a a a a b b b b b b"
    (got,) = run_digests(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert (got.n_runs, got.start, got.length, got.period, got.exponent_milli) == (2, 0, 6, 1, 6000)
