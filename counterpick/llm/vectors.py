"""Link near-equal embeddings by an epsilon grid order join.

Unit vectors with a cosine of at least c are at most sqrt(2 - 2c) apart, and no farther in any orthogonal projection.
Vectors are sorted by the grid cells, of that width, of their leading principal coordinates and cut into blocks. The
join starts with long intervals of this sequence and recursively splits pairs of intervals, leaving out those whose
bounding boxes are too far apart. Only block pairs that are left are compared, by matrix products in double precision.

Block pairs are compared in tiles, each of which pairs two stretches of the sequence: a block is sent once to every tile
that needs it, not once for every block that it is compared with.

The principal axes are fitted on a sample of at most SAMPLE vectors. They only decide how many blocks can be skipped:
boxes bound distances for any axes, so every link is found.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from counterpick.llm.links import components
from counterpick.llm.text import stored

COSINE = 0.93
BLOCK = 512
#: Intervals that an interval of the next level is made of.
FAN = 16
LEADING = 6
#: Stretches that the sequence is cut into for tiles; more if a stretch would hold more bytes of vectors than this.
STRETCHES, STRETCH_BYTES = 16, 16 << 20
SAMPLE = 5000

_BLOCKS = "range int, place int, label long, dim int, low array<double>, high array<double>, ids array<long>, weights array<long>, vectors binary"
_BLOCK_NAMES = [column.split()[0] for column in _BLOCKS.split(", ")]


def _axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Leading principal axes for each vector length in a bounded sample."""
    share = min(1.0, 1.2 * SAMPLE / max(1, vectors.count()))
    by_dim: dict[int, list] = defaultdict(list)
    for row in vectors.select("embedding").sample(share, seed=3).limit(SAMPLE).collect():
        by_dim[len(row[0])].append(row[0])
    return {dim: np.linalg.svd(_unit(np.array(rows)), full_matrices=False)[2][:LEADING].T for dim, rows in by_dim.items()}


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # no overflow or underflow in the squares
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _packed(vectors: np.ndarray) -> bytes:
    """The vectors in single precision if that is exact, else in double precision."""
    with np.errstate(over="ignore"):
        short = vectors.astype("<f4")
    return (short if (short == vectors).all() else vectors).tobytes()


def _unpacked(data: bytes, n: int, dim: int) -> np.ndarray:
    return np.frombuffer(data, dtype="<f4" if len(data) == 4 * n * dim else "<f8").reshape(n, dim).astype("<f8")


def _projected(axes: dict[int, np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [None] * batch.num_rows
            vectors = batch.column(3).to_pylist()
            by_dim = defaultdict(list)
            for i, vector in enumerate(vectors):
                by_dim[len(vector)].append(i)
            for dim, rows in by_dim.items():
                axis = axes.get(dim, np.eye(dim, min(dim, LEADING)))
                found = _unit(np.array([vectors[i] for i in rows], dtype=float)) @ axis
                found = np.pad(found, ((0, 0), (0, LEADING - found.shape[1])))
                for i, place in zip(rows, found, strict=True):
                    places[i] = place
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.list_(pa.float64()))],
                                             names=["id", "label", "weight", "embedding", "place"])

    return run


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut a sorted range into blocks of equal label and vector length, each with its bounding box."""
    held: list[dict] = []
    number, partition = 0, TaskContext.get().partitionId()

    def block() -> pa.RecordBatch:
        places = np.array([row["place"] for row in held])
        vectors = np.array([row["embedding"] for row in held], dtype="<f8")
        values = [partition, number, held[0]["label"], vectors.shape[1], places.min(axis=0).tolist(), places.max(axis=0).tolist(),
                  [row["id"] for row in held], [row["weight"] for row in held], _packed(vectors)]
        kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.float64()), pa.list_(pa.float64()),
                 pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names=_BLOCK_NAMES)

    for batch in batches:
        for row in batch.to_pylist():
            if held and (len(held) == BLOCK or row["label"] != held[0]["label"] or len(row["embedding"]) != len(held[0]["embedding"])):
                yield block()
                number += 1
                held = []
            held.append(row)
    if held:
        yield block()


def _near(width: float):
    """Whether two intervals, as columns a and b, may hold a pair of one label and length within `width`."""
    gaps = F.transform(F.sequence(F.lit(0), F.lit(LEADING - 1)), lambda i: F.greatest(
        F.lit(0.0), F.get(F.col("a.low"), i) - F.get(F.col("b.high"), i), F.get(F.col("b.low"), i) - F.get(F.col("a.high"), i)))
    apart = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)
    return ((F.col("a.first") <= F.col("b.last")) & (F.col("b.first") <= F.col("a.last")) & (apart <= width * width))


def _block_pairs(blocks: DataFrame, width: float) -> DataFrame:
    """(one, other) of the blocks that must be compared, one <= other."""
    kind = F.struct("label", "dim")
    level = blocks.select(F.col("block").alias("node"), kind.alias("first"), kind.alias("last"), "low", "high")
    levels, n = [level], blocks.count()
    while n > FAN:
        lows = [F.min(F.get("low", F.lit(i))) for i in range(LEADING)]
        highs = [F.max(F.get("high", F.lit(i))) for i in range(LEADING)]
        level = level.groupBy(F.floor(F.col("node") / FAN).alias("node")).agg(
            F.min("first").alias("first"), F.max("last").alias("last"), F.array(*lows).alias("low"), F.array(*highs).alias("high"))
        levels.append(level)
        n = -(-n // FAN)
    # The top level has at most FAN intervals.
    top = levels.pop().select(F.struct("*").alias("a"))
    pairs = top.join(top.select(F.col("a").alias("b")), F.col("a.node") <= F.col("b.node")).filter(_near(width))
    while levels:
        level = levels.pop()
        of_a = level.select(F.floor(F.col("node") / FAN).alias("one"), F.struct("*").alias("a"))
        of_b = level.select(F.floor(F.col("node") / FAN).alias("other"), F.struct("*").alias("b"))
        wide = pairs.select(F.col("a.node").alias("one"), F.col("b.node").alias("other"))
        pairs = wide.join(of_a, "one").join(of_b, "other").filter(F.col("a.node") <= F.col("b.node")).filter(_near(width))
    return pairs.select(F.col("a.node").alias("one"), F.col("b.node").alias("other"))


def _linked(one: tuple[np.ndarray, ...], other: tuple[np.ndarray, ...], same: bool, cosine: float) -> np.ndarray | None:
    """For each vector of two blocks with links between them: its id, its number of links, and the smallest id joined to it."""
    (ids, weights, vectors) = zip(one, other, strict=True)
    linked = vectors[0] @ vectors[1].T >= cosine
    if same:
        np.fill_diagonal(linked, False)
    if not linked.any():
        return None
    least = [own.copy() for own in ids]
    while True:
        before = least[0].sum() + least[1].sum()
        far = np.iinfo(np.int64).max
        least[1] = np.minimum(least[1], np.where(linked, least[0][:, None], far).min(axis=0))
        least[0] = np.minimum(least[0], np.where(linked, least[1][None, :], far).min(axis=1))
        if least[0].sum() + least[1].sum() == before:
            break
    counts = [linked @ weights[1], linked.T @ weights[0]]
    sides = (0,) if same else (0, 1)
    out = np.stack([np.concatenate([x[i] for i in sides]) for x in (ids, counts, least)])
    return out[:, out[1] > 0]


def _compared(cosine: float):
    """The links of all block pairs of a tile."""

    def run(tile: pa.Table) -> pa.Table:
        blocks, partners = {}, {}
        for batch in tile.to_batches(max_chunksize=1):
            row = batch.to_pylist()[0]
            ids = np.array(row["ids"])
            blocks[row["block"]] = ids, np.array(row["weights"]), _unit(_unpacked(row["vectors"], ids.size, row["dim"]))
            partners[row["block"]] = row["others"]
        found = [_linked(blocks[one], blocks[other], one == other, cosine) for one, others in partners.items() for other in others]
        links = np.concatenate([np.empty((3, 0), dtype=np.int64), *[x for x in found if x is not None]], axis=1)
        return pa.table(list(links), names=["a", "n_links", "b"])

    return run


def _tiles(pairs: DataFrame, blocks: DataFrame, stretch: int) -> DataFrame:
    """Every block that a tile needs, once, with the blocks of the tile that it must be compared with."""
    placed = pairs.select(F.floor(F.col("one") / stretch).alias("row"), F.floor(F.col("other") / stretch).alias("column"), "one", "other")
    both = placed.select("row", "column", F.explode(F.array(
        F.struct(F.col("one").alias("block"), F.col("other")), F.struct(F.col("other").alias("block"), F.lit(None).cast("long").alias("other")))).alias("x"))
    needed = both.groupBy("row", "column", "x.block").agg(F.collect_list("x.other").alias("others"))  # nulls are left out
    return needed.join(blocks, "block").select("row", "column", "block", "others", "dim", "ids", "weights", "vectors")


def near_equal(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """(vec_id, n_links, component_id) of every row of (vec_id, embedding, label).

    Vectors link if their labels are equal and their cosine is at least `cosine`. A null label, and a vector that is
    null, empty, zero or has null or non-finite components, links with nothing. Vectors of different lengths do not
    link. Equal vectors are compared once, with their number as a weight.
    """
    value = F.col("embedding")
    usable = (F.col("label").isNotNull() & value.isNotNull() & F.exists(value, lambda x: x != 0)
              & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), value.cast("array<double>").alias("embedding"))
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    keys = ["label", "h1", "h2"]
    keyed = rows.filter("usable").withColumns({"h1": F.xxhash64("embedding"), "h2": F.xxhash64(F.lit(1), "embedding")})
    once = stored(keyed.groupBy(*keys).agg(F.min("vec_id").alias("id"), F.count("*").alias("weight"),
                                           F.first("embedding").alias("embedding")), "vectors")
    width = (2 - 2 * cosine) ** 0.5 + 1e-9

    placed = once.select("id", "label", "weight", "embedding").mapInArrow(
        _projected(_axes(once)), "id long, label long, weight long, embedding array<double>, place array<double>")
    cells = [F.floor(F.get("place", F.lit(i)) / width) for i in range(LEADING)]
    order = ["label", F.size("embedding"), *cells, "id"]
    sorted_blocks = placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_blocks, _BLOCKS)
    kept = stored(sorted_blocks, "blocks")
    # One row per block is numbered here, without its vectors.
    numbers = stored(kept.select("range", "place", "label", "dim", "low", "high", F.octet_length("vectors").alias("bytes"), (
        F.row_number().over(Window.orderBy("range", "place")) - 1).cast("long").alias("block")), "numbers")
    n_blocks, largest = numbers.agg(F.count("*"), F.coalesce(F.max("bytes"), F.lit(1))).first()
    stretch = max(1, min(-(-n_blocks // STRETCHES), STRETCH_BYTES // largest))
    blocks = kept.select("range", "place", "dim", "ids", "weights", "vectors").join(numbers.select("range", "place", "block"), ["range", "place"])
    tiles = _tiles(_block_pairs(numbers, width), blocks, stretch)
    compared = stored(tiles.groupBy("row", "column").applyInArrow(_compared(cosine), "a long, n_links long, b long"), "links")
    named = components(compared.select("a", "b"))
    counts = compared.groupBy(F.col("a").alias("id")).agg(F.sum("n_links").alias("n_links"))
    found = (once.select(*keys, "id", "weight").join(counts, "id", "left").join(named, "id", "left")
             .select(*keys, (F.coalesce("n_links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    alone = rows.filter("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return keyed.select("vec_id", *keys).join(found, keys).select("vec_id", "n_links", "component_id").unionByName(alone)
