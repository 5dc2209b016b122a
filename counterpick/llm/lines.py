"""Drop lines that an earlier document already holds.

Line keys are hashed, spread by ranges of (hash, document) and sorted by document and position inside each range.
One stream over a range then sees every key's first document before the others. A frequent line spans several
ranges, so that no task holds all its copies; the first document of such a line is handed on from the range where it
begins, one row per range. The result is a compressed bitmap of kept lines per document; texts are joined to it last.

A null or empty text is one empty line. Rows with equal ids count as one document: repeated rows are alike in the
result, and rows with other texts keep the lines that no earlier document holds. A null id is a document of its own that
comes after all others.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from counterpick.llm.text import SPACES, checkpointed, lower_ascii

#: Shorter keys, such as list marks and blank lines, are never duplicates.
MIN_KEY_CHARS = 10
_LAST_ID = (1 << 63) - 1
#: A line's place is its number in the text, below this bit, and part of the text's hash, which tells rows of one id apart.
_VERSION_BIT, _VERSIONS = 32, (1 << 24) - 1


def text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """A line without white space at its ends, in lower case."""
    return lower_ascii(F.btrim(line, F.lit(SPACES)))


def _version(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit(""))).bitwiseAND(F.lit(_VERSIONS))


def hashed_lines(docs: DataFrame, doc_id: str, text: str, min_chars: int) -> DataFrame:
    """(h1, h2, doc, place) of every line long enough to count; both hashes together make 96 bits."""
    key = line_key(F.col("line"))
    return (
        docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(_LAST_ID)).alias("doc"),
                    _version(F.col(text)).alias("version"), F.posexplode(text_lines(F.col(text))).alias("pos", "line"))
        .select("doc", (F.shiftleft("version", _VERSION_BIT) + F.col("pos")).alias("place"), key.alias("key"))
        .filter(F.length("key") >= min_chars)
        .select(F.xxhash64("key").alias("h1"), F.shiftrightunsigned(F.xxhash64(F.lit(1), "key"), 32).alias("h2"), "doc", "place")
    )


def _columns(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)]


def _last_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The key that a range ends with, and the first document that holds it there."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        h1, h2, doc, _ = _columns(batch)
        changes = np.flatnonzero((h1 != h1[-1]) | (h2 != h2[-1]))
        start = changes[-1] + 1 if changes.size else 0
        if start or last is None or last[:2] != (h1[-1], h2[-1]):
            last = (h1[-1], h2[-1], doc[start])
    if last is not None:
        yield pa.RecordBatch.from_arrays([pa.array([int(x)]) for x in last], names=["h1", "h2", "doc"])


def _later_copies(first_of: dict[tuple[int, int], int]):
    """Stream a range and return (doc, place) of lines whose key an earlier document holds."""

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, first = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            h1, h2, doc, place = _columns(batch)
            starts = np.r_[True, (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])]
            firsts = doc[starts]
            head = (int(h1[0]), int(h2[0]))
            if head == key:
                firsts[0] = first
            elif key is None:
                firsts[0] = min(first_of.get(head, firsts[0]), firsts[0])
            later = doc != firsts[np.cumsum(starts) - 1]
            key, first = (int(h1[-1]), int(h2[-1])), firsts[-1]
            yield pa.RecordBatch.from_arrays([pa.array(doc[later]), pa.array(place[later])], names=["doc", "place"])

    return stream


@F.pandas_udf(BinaryType())
def _bitmap(dropped: pd.Series) -> pd.Series:
    """A compressed bit per line up to the last dropped one, set for lines that stay."""

    def pack(places: np.ndarray) -> bytes:
        keep = np.ones(-(-(int(places.max()) + 1) // 8) * 8, dtype=bool)
        keep[places] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return dropped.map(pack)


@F.pandas_udf(StringType())
def _keep_lines(text: pd.Series, bitmap: pd.Series) -> pd.Series:
    def keep(whole: str | None, packed: bytes | None) -> str | None:
        if packed is None:
            return None
        bits = np.unpackbits(np.frombuffer(zlib.decompress(packed), dtype=np.uint8)).tolist()
        split = whole.split("\n")
        return "\n".join([line for line, bit in zip(split, bits, strict=False) if bit] + split[len(bits):])

    return pd.Series([keep(*x) for x in zip(text, bitmap, strict=True)], dtype=object)


@F.pandas_udf(StringType())
def _lost_lines(text: pd.Series, bitmap: pd.Series) -> pd.Series:
    def lost(whole: str, packed: bytes) -> str:
        bits = np.unpackbits(np.frombuffer(zlib.decompress(packed), dtype=np.uint8)).tolist()
        return "\n".join(line for line, bit in zip(whole.split("\n"), bits, strict=False) if not bit)

    return pd.Series([lost(*x) for x in zip(text, bitmap, strict=True)], dtype=object)


def keep_bitmaps(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """(doc, version, n_dropped, bitmap) of each text that loses lines."""
    order = ["h1", "h2", "doc"]
    ranges = hashed_lines(docs, doc_id, text, min_chars).repartitionByRange(*order).sortWithinPartitions(*order, "place")
    ranges = checkpointed(ranges)  # both passes below must see the same ranges
    ends = ranges.mapInArrow(_last_keys, "h1 long, h2 long, doc long").collect()  # one row per range
    first_of: dict[tuple[int, int], int] = {}
    for end in ends:
        key = (end["h1"], end["h2"])
        first_of[key] = min(end["doc"], first_of.get(key, end["doc"]))
    dropped = ranges.mapInArrow(_later_copies(first_of), "doc long, place long").distinct()
    per_text = dropped.groupBy("doc", F.shiftright("place", _VERSION_BIT).alias("version")).agg(
        F.count("*").alias("n_dropped"), F.collect_list(F.col("place").bitwiseAND(F.lit((1 << _VERSION_BIT) - 1)).cast("int")).alias("places"))
    return per_text.select("doc", "version", "n_dropped", _bitmap("places").alias("bitmap"))


def _loses(row: Column, doc_id: str, text: str) -> Column:
    """Whether a bitmap is that of a row."""
    return (F.coalesce(row[doc_id].cast("long"), F.lit(_LAST_ID)) == F.col("doc")) & (_version(row[text]) == F.col("version"))


def deduplicated(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """All documents with the lines that stay, and two more columns: n_lines (before) and n_dropped."""
    bitmaps = keep_bitmaps(docs, doc_id, text, min_chars)
    joined = docs.select(F.struct("*").alias("row")).join(
        bitmaps, _loses(F.col("row"), doc_id, text), "left")
    whole = F.coalesce(F.col("row")[text], F.lit(""))
    # Only texts that change go through Python.
    changed = _keep_lines(F.when(F.col("bitmap").isNotNull(), whole), "bitmap")
    others = [F.col("row")[c].alias(c) for c in docs.columns if c not in (text, "n_lines", "n_dropped")]
    return joined.select(
        *others, F.coalesce(changed, whole).alias(text), F.size(text_lines(whole)).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"))


def removed(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """The documents that lose lines, with only these lines as their text."""
    bitmaps = keep_bitmaps(docs, doc_id, text, min_chars)
    joined = docs.select(F.struct("*").alias("row")).join(
        bitmaps, _loses(F.col("row"), doc_id, text))
    others = [F.col("row")[c].alias(c) for c in docs.columns if c != text]
    return joined.select(*others, _lost_lines(F.coalesce(F.col("row")[text], F.lit("")), "bitmap").alias(text))
