"""A Merkle manifest of a dataset: one root digest, and for each row a proof that it belongs to it.

Every row is a leaf. The leaves of a source, by ascending key, form a tree in which runs of three nodes have one
parent; the roots of all sources form such a tree again. Trees are built in aligned blocks of 3^6 neighbouring nodes,
one row of a shuffle each, and the roots of the blocks are the nodes of the tier above. No task holds more than one
block, however large a source is.

An edited row makes a new version of the tree. A version shares every node with the original but the ancestors of its
leaf: those inside the block are copied there, and the version goes on through the tiers above along the one path that
all leaves of the block share. So a version costs one digest a level, not a tree.

A digest is the lower-case hexadecimal SHA-256 of its inputs joined as text. Repeated rows are leaves of their own, next
to each other; rows with equal keys follow each other by digest. A null key comes first in its source, and rows without a
source are the first source. An empty table has no rows and no root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from counterpick.llm.text import stored
from counterpick.operators.ranking import rank_within

FANOUT = 3
#: Levels of a block's tree, and the nodes that it has at its foot.
LEVELS = 6
BLOCK = FANOUT**LEVELS
DIGEST_CHARS = 64


def field(value: Column) -> Column:
    """A value with its length in bytes in front, so that neighbouring values cannot be confused; `-` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf(values: list[Column]) -> Column:
    return F.sha2(F.concat(*[field(value) for value in values]), 256)


def _parent(children: list[str]) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


def _levels(nodes: list[str]) -> list[list[str]]:
    """The levels of the tree over `nodes`, from these up to the only root."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([_parent(below[i:i + FANOUT]) for i in range(0, len(below), FANOUT)])
    return levels


def _missing_levels(row: dict) -> list[int]:
    """How many levels each node of a block lacks to be as high as its neighbours.

    Only the last block of a tree is lower. Its root has no siblings on the way up, but is hashed at every level.
    """
    alone = row["block"] == 0 and len(row["nodes"]) == 1
    return [0 if alone else node["lacks"] for node in row["nodes"]]


def _raised(row: dict) -> list[str]:
    """The nodes of a block, all of one height."""
    digests = []
    for node, lacks in zip(row["nodes"], _missing_levels(row), strict=True):
        digest = node["digest"]
        for _ in range(lacks):
            digest = _parent([digest])
        digests.append(digest)
    return digests


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One block at a time as Python values; a batch of many large blocks would take much memory."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: column[i].as_py() for name, column in zip(batch.schema.names, batch.columns, strict=True)}


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    full: list[tuple] = []
    for row in rows:
        full.append(row)
        if len(full) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*full, strict=True), schema, strict=True)], schema=schema)
            full = []
    if full:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*full, strict=True), schema, strict=True)], schema=schema)


_ROOTS = pa.schema([("tree", pa.string()), ("pos", pa.int64()), ("digest", pa.string()), ("lacks", pa.int32())])


def _block_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def roots() -> Iterator[tuple]:
        for row in _rows(batches):
            levels = _levels(_raised(row))
            yield row["tree"], row["block"], levels[-1][0], LEVELS + 1 - len(levels)

    return _batches(roots(), _ROOTS)


def _steps(levels: list[list[str]], place: int) -> tuple[str, str]:
    """The siblings on the way up from a node, and per level how many stand left and right of it."""
    proof, sides = [], []
    for nodes in levels[:-1]:
        first = place - place % FANOUT
        run = nodes[first:first + FANOUT]
        left = place - first
        proof += run[:left] + run[left + 1:]
        sides.append(str(left * FANOUT + len(run) - left - 1))
        place //= FANOUT
    return "".join(proof), "".join(sides)


def ancestors(digest: str, proof: str, sides: str) -> list[str]:
    """The nodes above a leaf, up to the root, as its digest and the siblings on the way give them.

    `sides` has a digit for each level: three times the siblings on the left, plus those on the right.
    """
    copied, at = [], 0
    for step in sides:
        left, right = divmod(int(step), FANOUT)
        middle, end = at + left * DIGEST_CHARS, at + (left + right) * DIGEST_CHARS
        digest = _parent([proof[at:middle], digest, proof[middle:end]])
        copied.append(digest)
        at = end
    return copied


_PATHS = pa.schema([("tree", pa.string()), ("pos", pa.int64()), ("digest", pa.string()),
                    ("subroot", pa.string()), ("proof", pa.string()), ("sides", pa.string())])


def _node_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The way from every node of a block to the root: its own steps, then those that the whole block shares."""
    def paths() -> Iterator[tuple]:
        for row in _rows(batches):
            levels = _levels(_raised(row))
            for place, (node, lacks) in enumerate(zip(row["nodes"], _missing_levels(row), strict=True)):
                proof, sides = _steps(levels, place)
                sides = "0" * lacks + sides + row["sides"]
                yield row["tree"], node["pos"], node["digest"], row["subroot"], proof + row["proof"], sides

    return _batches(paths(), _PATHS)


_LEAVES = pa.schema([("tree", pa.string()), ("key", pa.int64()), ("leaf", pa.string()), ("edited_leaf", pa.string()),
                     ("subroot", pa.string()), ("proof", pa.string()), ("sides", pa.string()), ("version", pa.list_(pa.string()))])


def _leaf_versions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Proof of every leaf, and the ancestors that its version copies; a leaf that was not edited copies equal ones."""
    def leaves() -> Iterator[tuple]:
        for row in _rows(batches):
            levels = _levels([node["digest"] for node in row["nodes"]])
            for place, node in enumerate(row["nodes"]):
                proof, sides = _steps(levels, place)
                proof, sides = proof + row["proof"], sides + row["sides"]
                copied = ancestors(node["edited"] or node["digest"], proof, sides)
                yield row["tree"], node["key"], node["digest"], node["edited"], row["subroot"], proof, sides, copied

    return _batches(leaves(), _LEAVES, 1024)


def _blocks(nodes: DataFrame, *columns: str) -> DataFrame:
    """One row per aligned block with its nodes in order."""
    return nodes.groupBy("tree", F.floor(F.col("pos") / BLOCK).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("pos", *columns))).alias("nodes"))


def _climb(blocks: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of every tier above the given one, and the root of each tree."""
    tiers = []
    while True:
        roots = stored(blocks.mapInArrow(_block_roots, "tree string, pos long, digest string, lacks int"), "tree-nodes")
        if not roots.agg(F.max("pos")).first()[0]:  # each tree has one block, or there is none
            return tiers, roots
        blocks = stored(_blocks(roots, "digest", "lacks"), "tree-blocks")
        tiers.append(blocks)


def _descend(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The paths of the nodes of the lowest tier; `above` has those of the trees' roots."""
    for blocks in reversed(tiers):
        above = stored(_with_path(blocks, above).mapInArrow(
            _node_paths, "tree string, pos long, digest string, subroot string, proof string, sides string"), "tree-paths")
    return above


def _with_path(blocks: DataFrame, above: DataFrame) -> DataFrame:
    return blocks.join(above.select("tree", F.col("pos").alias("block"), "subroot", "proof", "sides"), ["tree", "block"])


def manifest(docs: DataFrame, columns: list[str], key: str = "doc_id", source: str = "source",
             edits: dict[str, Column] | None = None, edited: Column | None = None) -> DataFrame:
    """One row per row of `docs`: its leaf over `columns`, its proof, and its own version of the tree if it was edited.

    `edits` gives new values of columns, which hold where `edited` is true. Result: source, key, leaf, edited_leaf (null
    if not edited), subroot (of the source), root, proof (the digests of all siblings, from the leaf up), sides (see
    `ancestors`) and version (the ancestors after the edit, the last of which is the version's root).
    """
    whole = leaf([F.col(name) for name in columns])
    changed = F.lit(None).cast("string")
    if edits:
        new = leaf([edits.get(name, F.col(name)) for name in columns])
        changed = F.when(edited if edited is not None else F.lit(True), new)
    # Sorted as text, "" for no source comes before "=" and a name.
    tree = F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))
    leaves = docs.select(tree.alias("tree"), F.col(key).cast("long").alias("key"), whole.alias("digest"), changed.alias("edited"))
    placed = rank_within(leaves, ["tree"], [F.asc("key"), F.asc("digest"), F.asc("edited")], "place")
    blocks = stored(_blocks(placed.withColumn("pos", F.col("place") - 1), "key", "digest", "edited"), "leaf-blocks")

    bare = blocks.select("tree", "block", F.transform("nodes", lambda x: F.struct(
        x["pos"].alias("pos"), x["digest"].alias("digest"), F.lit(0).alias("lacks"))).alias("nodes"))
    tiers, subroots = _climb(bare)
    by_source = rank_within(subroots.select(F.lit("").alias("all"), F.col("tree").alias("of"), "digest"), ["all"], [F.asc("of")], "place")
    by_source = stored(by_source.select(F.lit("").alias("tree"), (F.col("place") - 1).alias("pos"), "digest", "of",
                                        F.lit(0).alias("lacks")), "subroots")
    top = stored(_blocks(by_source, "digest", "lacks"), "source-blocks")
    upper, root = _climb(top)
    whole_root = root.select("digest").first()  # one row at most
    start = root.select("tree", "pos", F.lit(None).cast("string").alias("subroot"), F.lit("").alias("proof"), F.lit("").alias("sides"))
    paths = _descend([top, *upper], start).select("pos", "proof", "sides")
    of_sources = by_source.select("pos", F.col("of").alias("tree"), F.col("digest").alias("subroot")).join(paths, "pos")
    found = _with_path(blocks, _descend(tiers, of_sources.withColumn("pos", F.lit(0).cast("long"))))
    made = found.mapInArrow(_leaf_versions, "tree string, key long, leaf string, edited_leaf string, subroot string, "
                                            "proof string, sides string, version array<string>")
    return made.select(F.when(F.col("tree") != "", F.expr("substring(tree, 2)")).alias("source"), "key", "leaf", "edited_leaf",
                       "subroot", F.lit(whole_root and whole_root[0]).cast("string").alias("root"), "proof", "sides", "version")
