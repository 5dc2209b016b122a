"""The manifest against a tree that is built node by node."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from counterpick.llm import manifest
from counterpick.llm.queries import manifest_digests

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree int, proof string, found_text string, checked boolean"
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(values) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root, and for each node the siblings left and right of its way up."""
    places, ways, level = list(range(len(nodes))), [[] for _ in nodes], nodes
    while len(level) > 1:
        for k, i in enumerate(places):
            run = level[i - i % 3:i - i % 3 + 3]
            ways[k].append((run[:i % 3], run[i % 3 + 1:]))
            places[k] = i // 3
        level = [digest(*level[i:i + 3]) for i in range(0, len(level), 3)]
    return level[0], ways


def expected(rows: list[tuple]) -> list[tuple]:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(r[:5])))
        trees.append((own, *plain_tree([plain_leaf(r[:5]) for r in own])))
    root, upper = plain_tree([subroot for _, subroot, _ in trees])
    found = []
    for (own, subroot, ways), above in zip(trees, upper, strict=True):
        for row, way in zip(own, ways, strict=True):
            node = plain_leaf([*row[:4], row[7]]) if row[8] else plain_leaf(row[:5])
            for left, right in way + above:
                node = digest(*left, node, *right)
            proof = digest(*[x for left, right in way + above for x in left + right])
            found.append((row[0], plain_leaf(row[:5]), subroot, root, proof, node, node == root))
    return sorted(found, key=str)


def made_up(n: int, seed: int = 3) -> list[tuple]:
    """Rows with a hot source, no source, null fields, a long text, repeated ids and repeated rows."""
    pick = random.Random(seed)
    rows = []
    for i in range(n):
        text = pick.choice([None, "", "a\nb", "é\n" * 3, f"text {i}"])
        doc_id = pick.choice([i, i, 4])
        rows.append((doc_id, pick.choice(["hot", "hot", "hot", None, "", "é", "z"]), pick.choice(["en", None]),
                     pick.choice([None, i]), text, i, "clash", text and text.replace("\n", ""), doc_id % 2 == 0))
    return [*rows, *rows[:3], (None, "hot", None, None, "x" * 2_000_000, 0, "clash", None, True)]


def test_equals_a_plain_tree_over_several_tiers(spark, monkeypatch):
    monkeypatch.setattr(manifest, "LEVELS", 1)
    monkeypatch.setattr(manifest, "BLOCK", 3)
    rows = made_up(150)
    got = manifest_digests(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows)


def test_equals_a_plain_tree_in_blocks_of_full_size(spark):
    rows = made_up(3000, seed=8)
    got = manifest_digests(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows)


def test_one_document_is_its_own_root(spark):
    row = (1, "s", "en", 1, "a\n", 0, "", "a", True)
    (got,) = manifest_digests(spark.createDataFrame([row], SCHEMA)).collect()
    assert got.leaf == got.subroot == got.root == plain_leaf(row[:5]) and not got.verified


def test_no_documents(spark):
    assert manifest_digests(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_version_copies_only_the_ancestors_of_its_leaf(spark):
    docs = spark.createDataFrame([(i, "s", f"text {i}") for i in range(100)], "doc_id long, source string, text string")
    made = manifest.manifest(docs, ["doc_id", "text"], edits={"text": F.lit("new")}, edited=F.col("doc_id") == 42).collect()
    whole = {r.key: r.version for r in made}
    assert {len(version) for version in whole.values()} == {5}  # 3^5 is the first power above 100
    assert set(whole[42]).isdisjoint(whole[43]) and whole[0][-1] == made[0].root != whole[42][-1]
    assert all(manifest.ancestors(r.leaf, r.proof, r.sides)[-1] == r.root for r in made)
