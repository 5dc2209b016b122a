"""Documents after a log of changes, compared with applying the changes one by one; all rows are made up."""

from __future__ import annotations

import datetime as dt
import random

from counterpick.operators import changes

LOG = "change_id long, doc_id long, changed_at timestamp, change string, text string, lang string, source string"
DOCS = "doc_id long, text string, lang string, source string"
NOON = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)


def made_up(seed: int) -> tuple[list[tuple], list[tuple]]:
    pick = random.Random(seed)
    texts = [None, "", " \t\n", "one", "two words", "three　wide words", "a​b c d"]

    def values() -> tuple:
        return pick.choice(texts), pick.choice(["en", "de", None]), pick.choice(["web", "Web", None])

    docs = [(i, *values()) for i in range(60)]
    log = []
    for i in range(600):
        change = pick.choice(["insert", "revise", "delete", "archive"])
        log.append((i, pick.choice([7, pick.randint(0, 120)]), NOON + dt.timedelta(hours=pick.randint(0, 30)), change,
                    *((None,) * 3 if change == "delete" else values())))
    log += pick.sample(log, 50)  # delivered again
    pick.shuffle(log)
    return docs, log


def replayed(docs: list[tuple], log: list[tuple]) -> list[tuple]:
    left = {i: values for i, *values in docs}
    for _, _, doc, change, *values in sorted({(r[2], r[0], r[1], *r[3:]) for r in log}, key=lambda r: r[:2]):
        if change == "insert" or (change == "revise" and doc in left):
            left[doc] = values
        elif change == "delete":
            left.pop(doc, None)
    return sorted((i, len((text or "").split()), source, lang) for i, (text, lang, source) in left.items())


def test_equals_changes_applied_one_by_one_and_in_parts(spark):
    docs, log = made_up(3)
    docs_df, log_df = spark.createDataFrame(docs, DOCS), spark.createDataFrame(log, LOG)
    expected = replayed(docs, log)
    whole = changes.latest(log_df)
    parts = [changes.latest(spark.createDataFrame(part, LOG)) for part in (log[400:], log[:250], log[200:450])]
    for state in (whole, changes.merged(*parts)):
        assert sorted(map(tuple, changes.remaining(docs_df, state).collect()), key=lambda r: r[0]) == expected


def test_empty_tables(spark):
    docs, log = made_up(4)
    no_docs, no_log = spark.createDataFrame([], DOCS), spark.createDataFrame([], LOG)
    assert changes.totals(changes.remaining(no_docs, changes.latest(no_log))).count() == 0
    assert changes.remaining(spark.createDataFrame(docs, DOCS), changes.latest(no_log)).count() == len(docs)
    left = changes.remaining(no_docs, changes.latest(spark.createDataFrame(log, LOG)))
    assert sorted(r.doc_id for r in left.collect()) == [r[0] for r in replayed([], log)]
