"""Rows that no other row of their group equals or beats in every column while beating it in one.

A group is cut into blocks, and each block drops the rows that another of its rows dominates; what is left of a few blocks is
dealt together and dropped again, until a group fits one block. A row that is dominated is also dominated by a row that stays
to the end, so no order of blocks loses anything.

If hardly any row dominates another, what is left does not shrink to one block. Then every block is held against each other
block of its group once, two blocks to a task, and rows go that any of them dominates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterpick.sources.tables import kept

BLOCK_ROWS = 20_000
_STEP = 256


def _dominated(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which of `rows` one of `others` dominates."""
    out = np.zeros(len(rows), dtype=bool)
    strongest = others[np.argsort(-others.sum(axis=1), kind="stable")]
    totals = strongest.sum(axis=1)
    own = rows.sum(axis=1)
    for start in range(0, len(strongest), _STEP):
        left = np.flatnonzero(~out & (own < totals[start]))  # only a higher total can dominate
        if not len(left):
            break
        part, part_totals = strongest[start:start + _STEP], totals[start:start + _STEP]
        for at in range(0, len(left), 4096):
            some = left[at:at + 4096]
            beaten = part_totals[None, :] > own[some, None]
            for k in range(rows.shape[1]):
                beaten &= part[None, :, k] >= rows[some, None, k]
            out[some] = beaten.any(axis=1)
    return out


def _survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks without the rows that are dominated: by another row of the block, or by the block it is held against."""
    for batch in batches:
        for i in range(batch.num_rows):
            group, block, rows, others = (batch.column(k)[i] for k in range(4))
            values = _matrix(rows)
            against = _matrix(others) if others.is_valid else values
            stay = np.flatnonzero(~_dominated(values, against))
            yield pa.RecordBatch.from_arrays(
                [pa.array([group.as_py()] * len(stay), pa.int64()), pa.array([block.as_py()] * len(stay), pa.int64()),
                 rows.values.take(pa.array(stay))], names=["group", "block", "values"])


def _matrix(rows: pa.ListScalar) -> np.ndarray:
    """The rows of a block, one value a column; all of them have equally many."""
    flat = rows.values.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(rows.values), -1)


_ROW = "group long, block long, values array<long>"


def _blocks(rows: DataFrame) -> DataFrame:
    return rows.groupBy("group", "block").agg(F.collect_list("values").alias("rows"))


def _dealt(rows: DataFrame, block_rows: int) -> DataFrame:
    """Rows with a block number, as many blocks to a group as it needs."""
    sizes = rows.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("n_blocks"))
    return rows.join(sizes, "group").withColumn("block", F.pmod(F.xxhash64("values"), "n_blocks"))


def undominated(df: DataFrame, group: str, columns: list[str], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The rows of `df` that no other row of their group dominates in `columns`, which hold whole numbers.

    Equal rows do not dominate each other. `group` is a whole number; rows with a null in it or in a column are left out.
    """
    values = F.array(*[F.col(c).cast("long") for c in columns])
    whole = df.filter(" and ".join(f"`{c}` is not null" for c in [group, *columns]))
    left = kept(whole.select(F.col(group).cast("long").alias("group"), values.alias("values")).distinct())
    n_left = left.count()
    while True:
        dealt = kept(_dealt(left, block_rows))
        blocks = _blocks(dealt).withColumn("others", F.lit(None).cast("array<array<bigint>>"))
        left = kept(blocks.mapInArrow(_survivors, _ROW))
        if not dealt.filter("n_blocks > 1").take(1):
            break
        before, n_left = n_left, left.count()
        if n_left > before / 2:  # more rounds would not help
            left = _against_all(left)
            break
    found = left.select(F.col("group").alias("_group"), F.col("values").alias("_values"))
    return whole.join(found, (F.col(group) == F.col("_group")) & (values == F.col("_values"))).drop("_group", "_values")


def _against_all(left: DataFrame) -> DataFrame:
    """Rows of every block that no other block of their group dominates."""
    blocks = kept(_blocks(left))
    others = blocks.select("group", F.col("block").alias("other"), F.col("rows").alias("others"))
    held = blocks.join(others, "group").filter("block != other").select("group", "block", "rows", "others")
    n_others = blocks.groupBy("group").agg((F.count(F.lit(1)) - 1).alias("n_others"))
    passed = held.mapInArrow(_survivors, _ROW).groupBy("group", "values").agg(F.count(F.lit(1)).alias("n_passed"))
    more = passed.join(n_others, "group").filter("n_passed = n_others").select("group", "values")
    single = left.join(n_others.filter("n_others = 0"), "group", "left_semi").select("group", "values")
    return more.unionByName(single)
