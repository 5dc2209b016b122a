"""Stretches of text that repeat with a period: a phrase said over and over, as loops of a generator leave it.

A run is a stretch of consecutive words in which words one period apart are the same, that spans at least four periods
and six words, and that no neighbouring word extends. Its period is the smallest one.

Runs are found in the suffix array of a document's words. Where a run ends, the squares inside it (a stretch said twice
in a row) stop: the last square's two halves share exactly one period of words and then differ. So two suffixes one period
apart part company at the foot of an interval of the longest-common-prefix array whose depth is that period. For every such
interval the suffixes of its smaller side are tried: is the suffix one depth before or after it on the other side? The
inverse suffix array answers at once. Each square found is rotated to the left as far as it goes, and squares of one run,
which end at the same word, become one. All of it takes n log n steps for n words.

A word of a run occurs four times at least in the document, and a pair of neighbours three times. Stretches without such
pairs are left out before suffixes are sorted, which changes no result.

A null or empty text has no words and no runs. Rows are looked at one by one, so repeated rows and ids give equal results.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MIN_WORDS = 6
MIN_PERIODS = 4


def _suffixes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The suffix array, its inverse, and the common prefix of each suffix with the one before it.

    Suffixes are ranked by their first 1, 2, 4, ... words. The ranks of all passes stay until the common prefixes are
    measured with them, longest pass first.
    """
    n = len(codes)
    rank = np.unique(codes, return_inverse=True)[1].astype(np.int64)
    passes = [rank]
    width = 1
    while rank.max() < n - 1:
        behind = np.zeros(n, dtype=np.int64)
        behind[:n - width] = rank[width:] + 1
        key = rank * (n + 1) + behind
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.cumsum(np.r_[False, ordered[1:] != ordered[:-1]])
        passes.append(rank)
        width *= 2
    order = np.empty(n, dtype=np.int64)
    order[rank] = np.arange(n)
    one, other = order[:-1].copy(), order[1:].copy()
    for level in range(len(passes) - 2, -1, -1):
        ranks = np.append(passes[level], -1)  # past the end nothing is equal
        same = (ranks[np.minimum(one, n)] == ranks[np.minimum(other, n)]) & (one < n) & (other < n)
        one[same] += 1 << level
        other[same] += 1 << level
    return order, rank, np.r_[0, one - order[:-1]]


def _sides(common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place in the common prefixes, how far the interval of that depth reaches to the left and to the right.

    Of equal places in an interval the leftmost counts first, so that each pair of suffixes belongs to one place.
    """
    depths = [*common.tolist(), -1]
    left, right = [0] * len(depths), [0] * len(depths)
    open_places: list[int] = []
    for place, depth in enumerate(depths):
        while open_places and depths[open_places[-1]] > depth:
            right[open_places.pop()] = place
        left[place] = open_places[-1] if open_places else 0
        open_places.append(place)
    return np.array(left[:-1]), np.array(right[:-1])


def _squares(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(end, period) of every square whose two halves are followed by different words."""
    order, place_of, common = _suffixes(codes)
    left, right = _sides(common)
    inner = np.flatnonzero(common > 0)
    left, right, depth = left[inner], right[inner], common[inner]
    small_left = inner - left <= right - inner
    first = np.where(small_left, left, inner)  # the smaller side, then the other one
    size = np.where(small_left, inner - left, right - inner)
    other_first, other_end = np.where(small_left, inner, left), np.where(small_left, right, inner)
    of = np.repeat(np.arange(len(inner)), size)
    starts = order[first[of] + np.arange(len(of)) - np.repeat(np.cumsum(size) - size, size)]
    ends, periods = [], []
    for step in (1, -1):
        partner = starts + step * depth[of]
        inside = (partner >= 0) & (partner < len(codes))
        place = place_of[np.where(inside, partner, 0)]
        hit = inside & (place >= other_first[of]) & (place < other_end[of])
        ends.append(np.minimum(starts, partner)[hit] + 2 * depth[of][hit])
        periods.append(depth[of][hit])
    return np.concatenate(ends), np.concatenate(periods)


def _rotated(codes: np.ndarray, start: int, period: int) -> int:
    """Where a square's run begins: rotate it to the left while the word before it is also one period on."""
    step = 16
    while start > 0:
        low = max(0, start - step)
        differ = np.flatnonzero(codes[low:start] != codes[low + period:start + period])
        if len(differ):
            return low + int(differ[-1]) + 1
        start, step = low, step * 2
    return start


def _merged(codes: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run."""
    ends, periods = _squares(codes)
    begin = ends - MIN_PERIODS * periods
    long = begin >= 0
    long[long] = codes[begin[long]] == codes[begin[long] + periods[long]]  # spares most squares the rotation
    runs, here, found = [], -1, []
    for end, period in sorted(zip(ends[long].tolist(), periods[long].tolist(), strict=True)):
        if end != here:
            here, found = end, []
        if any(period % shorter == 0 and period <= length for shorter, length in found):
            continue  # several periods of a run that is known
        start = _rotated(codes, end - 2 * period, period)
        found.append((period, end - start))
        if end - start >= max(MIN_WORDS, MIN_PERIODS * period):
            runs.append((start, end - start, period))
    return runs


def _dense_stretches(codes: np.ndarray, n_codes: int) -> list[tuple[int, int]]:
    """(first, end) of the stretches whose words and neighbouring pairs are frequent enough to lie in a run."""
    frequent = np.bincount(codes, minlength=n_codes)[codes] >= MIN_PERIODS
    pairs = np.flatnonzero(frequent[:-1] & frequent[1:])
    if len(pairs) < MIN_WORDS - 1:
        return []
    _, which, times = np.unique(codes[pairs] * n_codes + codes[pairs + 1], return_inverse=True, return_counts=True)
    pairs = pairs[times[which] >= MIN_PERIODS - 1]
    if len(pairs) < MIN_WORDS - 1:
        return []
    breaks = np.flatnonzero(np.diff(pairs) > 1) + 1
    firsts, lasts = pairs[np.r_[0, breaks]], pairs[np.r_[breaks - 1, len(pairs) - 1]]
    return [(a, b + 2) for a, b in zip(firsts.tolist(), lasts.tolist(), strict=True) if b + 2 - a >= MIN_WORDS]


def word_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of a document's words, by start, then period."""
    if len(words) < MIN_WORDS:
        return []
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    codes = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    stretches = _dense_stretches(codes, len(numbers))
    if not stretches:
        return []
    # One suffix array for all stretches; a mark of its own ends each, so that nothing is equal across them.
    parts, origin = [], []
    for i, (first, end) in enumerate(stretches):
        parts.append(np.append(codes[first:end], len(numbers) + i))
        origin.append(np.arange(first, end + 1))
    place = np.concatenate(origin)
    return sorted((int(place[start]), length, period) for start, length, period in _merged(np.concatenate(parts)))


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that only repeat the first period of a run."""
    if not runs:
        return words
    keep = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(keep)]


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, texts = [], []
        for text in batch.column(1):
            words = (text.as_py() or b"").split()  # bytes split at ASCII white space only
            runs = word_runs(words)
            rows.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in runs])
            texts.append(b" ".join(collapsed(words, runs)))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, _RUNS), pa.array(texts, pa.string())],
                                         names=["row", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row of `docs` with its runs by start and period, and its words without the repetitions, joined by spaces.

    All columns of `docs` but the text come back in the struct `row`, so that no name can clash.
    """
    others = [name for name in docs.columns if name != text]
    row = F.struct(*others) if others else F.struct(F.lit(0).alias("none"))
    given = docs.select(row.alias("row"), F.col(text).cast("binary").alias("text"))
    found = StructType([given.schema["row"], *StructType.fromDDL(
        "runs array<struct<start:long,length:long,period:long>>, collapsed string")])
    return given.mapInArrow(_found, found)
