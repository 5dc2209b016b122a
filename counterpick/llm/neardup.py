"""Find near-copies of documents by order MinHash and banded alignment.

Documents are compared by their runs of five words, each labelled with how often it has occurred before. A sketch
takes the few runs with the smallest hashes and keeps them in text order, so that two documents share a sketch only if
they hold the same runs in the same order, as edited copies do. Many independent sketches make it very likely that
similar documents share at least one. Candidates are then aligned run by run within the band that the required
similarity leaves.

Texts with the same words stand for each other from the start. Every other text is first compared with the most
typical text of each of its buckets, which joins large families by few comparisons; only texts that are still in
different classes are then compared with each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterpick.llm.links import components
from counterpick.llm.text import stored

RUN = 5
SIMILARITY = 0.8
#: Runs in a sketch, and sketches of a document: two documents of similarity 0.8 share none in 1 of 1,500 cases.
ORDERED, SKETCHES = 8, 40
#: Few runs are less likely to be the same ones: texts below each number of runs get as many more sketches of fewer runs.
SHORTER = ((400, 4, 12), (32, 2, 12))
#: Parts of the hash range by which similarity is estimated.
LOW_BITS = 9
#: Standard deviations by which an estimate may fall short: it leaves out fewer than 1 in 100,000 pairs of similarity 0.8.
DEVIATIONS = 4.5
#: Texts of up to this many runs also bring a short hash of every run, so that their common runs can be counted.
COUNTED = 1024
#: Members of a bucket that are compared with each other before the whole bucket is.
BLOCK = 64
#: Members of a bucket that travel together when the whole bucket is compared: about 5 MB, as each brings up to 2.6 KB.
STRETCH = 2048
_LAST_ID = (1 << 63) - 1
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SPACES = str.maketrans("\t\n\x0b\x0c\r", "     ")


def split_words(text: str | None) -> list[str]:
    return [word for word in (text or "").lower().translate(_SPACES).split(" ") if word]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(max(n - 1, 0), base, dtype=np.uint64)])[:n]


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word of a text whose words are set apart by single spaces."""
    data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    space = data == 32
    starts = np.r_[0, np.flatnonzero(space) + 1]
    # A polynomial over each word: letters times powers that count from the word's start.
    place = np.arange(data.size) - np.repeat(starts, np.diff(np.r_[starts, data.size]))
    terms = _mixed((data.astype(np.uint64) + np.uint64(1)) * _ODD + _mixed(place.astype(np.uint64) * _ODD))
    terms[space] = 0
    return _mixed(np.add.reduceat(terms, starts))


def run_hashes(words: np.ndarray) -> np.ndarray:
    """A hash of each run of words, labelled by how often the run has occurred before."""
    n = words.size - RUN + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    runs = np.zeros(n, dtype=np.uint64)
    for i in range(RUN):
        runs = _mixed(runs * _ODD + words[i : i + n])
    order = np.argsort(runs, kind="stable")
    new = np.r_[True, runs[order][1:] != runs[order][:-1]]
    if not new.all():
        at = np.arange(n)
        seen = np.empty(n, dtype=np.uint64)
        seen[order] = (at - np.maximum.accumulate(np.where(new, at, 0))).astype(np.uint64)
        runs = _mixed(runs + seen * _ODD)
    return runs


def _sketch(runs: np.ndarray, seeds: np.ndarray, ordered: int) -> np.ndarray:
    """For each seed, a hash of the runs with the smallest hashes in text order."""
    ordered = min(ordered, runs.size)
    hashes = _mixed(runs[None, :] * _ODD + seeds[:, None])
    places = np.sort(np.argpartition(hashes, ordered - 1, axis=1)[:, :ordered], axis=1)
    value = seeds.copy()
    for i in range(ordered):
        value = _mixed(value * _ODD + runs[places[:, i]])
    return value


def _low(runs: np.ndarray) -> bytes:
    """One byte for each part of the hash range, of the smallest hash there or 0 for none, and four of the number of runs."""
    ordered = np.sort(_mixed(runs * _ODD))
    part = (ordered >> np.uint64(64 - LOW_BITS)).astype(np.int64)
    first = np.r_[True, part[1:] != part[:-1]]
    low = np.zeros(1 << LOW_BITS, dtype=np.uint8)
    low[part[first]] = (ordered[first] % np.uint64(255)).astype(np.uint8) + 1
    return low.tobytes() + np.uint32(runs.size).tobytes()


def _short(runs: np.ndarray) -> bytes:
    """Two bytes of the hash of each run, in ascending order; nothing for longer texts."""
    return np.sort((_mixed(runs * _ODD) >> np.uint64(48)).astype(np.uint16)).tobytes() if runs.size <= COUNTED else b""


def _numbered(short: bytes) -> frozenset[int]:
    """The short hashes as a set in which equal ones are told apart by number."""
    values = np.frombuffer(short, dtype=np.uint16).astype(np.int64)
    at = np.arange(values.size)
    new = np.r_[True, values[1:] != values[:-1]][: values.size]
    return frozenset((values + ((at - np.maximum.accumulate(np.where(new, at, 0))) << 16)).tolist())


def may_align(one: frozenset[int], other: frozenset[int], similarity: float) -> bool:
    """Whether two texts have enough runs in common, in any order.

    Different runs may share a short hash, but equal ones always do. So the count is never too low, and no pair is lost.
    Texts without short hashes may always be similar.
    """
    least = similarity * (len(one) + len(other)) / (1 + similarity)
    return not one or not other or len(one & other) >= least - 1e-9


_SEEDS = _mixed(np.arange(1, SKETCHES + sum(n for _, _, n in SHORTER) + 1, dtype=np.uint64) * _ODD)


def sketches(runs: np.ndarray) -> tuple[np.ndarray, bytes, bytes]:
    """A document's sketches, the bytes by which similarity can be estimated, and the short hashes of its runs."""
    if not runs.size:
        return np.empty(0, dtype=np.int64), b"", b""
    step = max(1, 2_000_000 // runs.size)
    values = [_sketch(runs, _SEEDS[i : min(i + step, SKETCHES)], ORDERED) for i in range(0, SKETCHES, step)]
    at = SKETCHES
    for below, ordered, n in SHORTER:
        if runs.size < below:
            values.append(_sketch(runs, _SEEDS[at : at + n], ordered))
        at += n
    return np.concatenate(values).view(np.int64), _low(runs), _short(runs)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, found, lows, shorts = [], [], [], []
        for text in batch.column(1).to_pylist():
            plain = " ".join(split_words(text))
            values, low, short = sketches(run_hashes(word_hashes(plain))) if plain else sketches(np.empty(0))
            digests.append(hashlib.md5(plain.encode("utf-8", "replace"), usedforsecurity=False).digest())
            found.append(values)
            lows.append(low)
            shorts.append(short)
        columns = [batch.column(0), pa.array(digests, pa.binary()), pa.array(found, pa.list_(pa.int64())), pa.array(lows, pa.binary()),
                   pa.array(shorts, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc", "digest", "sketches", "low", "short"])


def aligned_share(a: list[int], b: list[int], similarity: float) -> float:
    """Runs that two documents share in order, among all their runs; 0 where it is below `similarity`.

    Only places within a band around the diagonal are aligned: farther ones would cost more runs than the similarity
    allows. Each row of the alignment is one integer with a bit per run.
    """
    total = len(a) + len(b)
    least = similarity * total / (1 + similarity)
    common = len(set(a).intersection(b))  # labelled runs are distinct within a document
    if not total or common < least - 1e-9:
        return 0.0
    head = 0
    while head < min(len(a), len(b)) and a[head] == b[head]:
        head += 1
    tail = 0
    while tail < min(len(a), len(b)) - head and a[-1 - tail] == b[-1 - tail]:
        tail += 1
    a, b = a[head : len(a) - tail], b[head : len(b) - tail]
    band = int(total - 2 * least) + 1
    places: dict[int, int] = {}
    for i, run in enumerate(a):
        places[run] = places.get(run, 0) | 1 << i
    full = (1 << len(a)) - 1
    row, window = full, (1 << (2 * band + 1)) - 1
    for j, run in enumerate(b):
        near = window << (j - band) if j > band else window >> (band - j)
        match = row & places.get(run, 0) & near
        row = ((row + match) | (row - match)) & full
    matched = head + tail + len(a) - row.bit_count()
    share = matched / (total - matched)
    return share if share >= similarity - 1e-9 else 0.0


def _aligned(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def runs(text: str) -> list[int]:
            words = split_words(text)
            return run_hashes(word_hashes(" ".join(words))).tolist() if len(words) >= RUN else []

        known: dict[int, list[int]] = {}

        def runs_of(doc: int, text: str) -> list[int]:
            if doc not in known:
                if len(known) == 2000:
                    known.clear()
                known[doc] = runs(text)
            return known[doc]

        for batch in batches:
            kept = []
            rows = zip(*[batch.column(i).to_pylist() for i in range(4)], strict=True)
            for i, (a, b, text, other) in enumerate(rows):
                if aligned_share(runs_of(a, text), runs_of(b, other), similarity):
                    kept.append(i)
            yield pa.RecordBatch.from_arrays([batch.column(i).take(pa.array(kept, pa.int64())) for i in (0, 1)], names=["a", "b"])

    return run


def _linked(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough."""
    with_a = pairs.join(texts.select(F.col("doc").alias("a"), F.col("text").alias("text_a")), "a")
    with_b = with_a.join(texts.select(F.col("doc").alias("b"), F.col("text").alias("text_b")), "b")
    return with_b.select("a", "b", "text_a", "text_b").mapInArrow(_aligned(similarity), "a long, b long")


def _maybe_similar(one: np.ndarray, others: np.ndarray, similarity: float) -> np.ndarray:
    """Which of `others` may be similar enough to `one`, by the bytes of their sketches.

    Each part in use shows one run of the two texts together, drawn without repeats. So the estimate is the surer the
    more of their runs are seen, and nearly exact for texts of fewer runs than parts.
    """
    parts = 1 << LOW_BITS
    sizes = np.ascontiguousarray(others[:, parts:]).view(np.uint32)[:, 0].astype(np.float64)
    size = float(np.ascontiguousarray(one[parts:]).view(np.uint32)[0])
    fits = np.minimum(sizes, size) >= similarity * np.maximum(sizes, size) - 1e-6
    low = others[:, :parts]
    used = (low != 0) | (one[:parts] != 0)
    n = used.sum(axis=1)
    equal = ((low == one[:parts]) & used).sum(axis=1)
    runs = np.maximum((sizes + size) / (1 + similarity), n)  # in both texts together, at the least similarity
    deviation = np.sqrt(n * similarity * (1 - similarity) * (1 - n / runs))
    return fits & (equal >= n * similarity - DEVIATIONS * deviation - 1)


def _apart(between: bool, similarity: float):
    """Pairs of a bucket's stretches that are in different classes and whose runs may be similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[np.ndarray] = []
            for row in range(batch.num_rows):
                members = batch.column("members")[row].values
                same = batch.column("one")[row] == batch.column("other")[row]
                part = members.field("component").to_numpy()
                # The largest class comes last: others are compared with its members, which needn't be with each other.
                _, which, sizes = np.unique(part, return_inverse=True, return_counts=True)
                order = np.argsort(which == sizes.argmax(), kind="stable")
                doc, part, block, stretch = (members.field(name).to_numpy()[order] for name in ("doc", "component", "block", "stretch"))
                low = np.frombuffer(b"".join(members.field("low").to_pylist()), dtype=np.uint8).reshape(doc.size, -1)[order]
                short = members.field("short")
                runs: dict[int, frozenset[int]] = {}  # of those members that the estimate lets through
                for i in range(doc.size - int(sizes.max())):
                    fits = part[i + 1 :] != part[i]
                    if between:  # blocks have been compared before
                        fits &= block[i + 1 :] != block[i]
                    if not same:  # and each stretch is compared with itself where it meets itself
                        fits &= stretch[i + 1 :] != stretch[i]
                    near = np.flatnonzero(fits) + i + 1
                    near = near[_maybe_similar(low[i], low[near], similarity)]
                    if near.size:
                        for j in {i, *near.tolist()} - runs.keys():
                            runs[j] = _numbered(short[int(order[j])].as_py())
                        near = near[[may_align(runs[i], runs[j], similarity) for j in near.tolist()]]
                    found.append(np.stack([np.minimum(doc[near], doc[i]), np.maximum(doc[near], doc[i])]))
            pairs = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.empty((2, 0), dtype=np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])

    return run


def _still_apart(buckets: DataFrame, low: DataFrame, joined: DataFrame, between: bool, similarity: float) -> DataFrame:
    """Pairs (a, b) of a bucket that may be similar and are in different classes, within its blocks or between them."""
    labelled = (low.join(joined.withColumnRenamed("id", "doc"), "doc", "left")
                .select("doc", "low", "short", F.coalesce("component", "doc").alias("component")))
    open_rows = (buckets.filter(F.col("size") > BLOCK) if between else buckets).join(labelled, "doc")
    mixed = open_rows.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x != y")
    def dealt(members: int):
        return F.pmod(F.xxhash64("doc"), F.ceil(F.col("size") / members)).cast("int")

    # Stretches of a bucket meet in pairs. Few buckets have more than one, so hardly any row is sent twice.
    stretches = F.sequence(F.lit(0), F.ceil(F.col("size") / STRETCH).cast("int") - 1)
    spread = (
        open_rows.join(mixed.select("bucket"), "bucket", "left_semi")
        .withColumn("block", dealt(BLOCK)).withColumn("stretch", dealt(STRETCH) if between else F.col("block"))
        .withColumn("with", F.explode(stretches) if between else F.col("block"))
        .groupBy("bucket", F.least("stretch", "with").alias("one"), F.greatest("stretch", "with").alias("other"))
        .agg(F.collect_list(F.struct("doc", "component", "block", "stretch", "low", "short")).alias("members"))
    )
    return spread.mapInArrow(_apart(between, similarity), "a long, b long").distinct()


def classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id) of every document; a class is named by its smallest id.

    Texts with the same words in the same order are copies, also where they are too short for a run of words or have
    no word at all (null, empty or only white space). Case is ignored. A null id is one document after all others.
    """
    ids = F.coalesce(F.col(doc_id).cast("long"), F.lit(_LAST_ID)).alias("doc")
    plain = docs.select(ids, F.col(text).alias("text"))
    found = stored(plain.mapInArrow(_sketched, "doc long, digest binary, sketches array<long>, low binary, short binary"), "sketches")
    copies = found.groupBy("digest").agg(F.min("doc").alias("first"), F.min_by(F.struct("sketches", "low", "short"), "doc").alias("s"))
    texts_once = copies.select(F.col("first").alias("doc"), "s.sketches", "s.low", "s.short")

    members = texts_once.select("doc", F.explode("sketches").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    buckets = stored(members.join(shared, "bucket"), "buckets")
    candidates = buckets.groupBy("doc").agg(F.sum("size").alias("typical"))
    texts = stored(plain.join(candidates, "doc", "left_semi").dropDuplicates(["doc"]), "texts")

    # First every text with the most typical one of its buckets: the one whose sketches most others share.
    ranked = buckets.join(candidates, "doc")
    centres = ranked.groupBy("bucket").agg(F.max_by("doc", F.struct("typical", -F.col("doc"))).alias("centre"))
    stars = (buckets.join(centres, "bucket").filter("doc != centre")
             .select(F.col("centre").alias("a"), F.col("doc").alias("b")).distinct())
    links = stored(_linked(stars, texts, similarity), "links")

    # Then the texts of a bucket that are still apart: first within blocks, which joins most of a large family, and
    # after that between blocks.
    low = texts_once.join(candidates, "doc", "left_semi").select("doc", "low", "short")
    for between in (False, True):
        rest = _still_apart(buckets, low, components(links), between, similarity)
        more = _linked(rest.join(stars, ["a", "b"], "left_anti"), texts, similarity)
        links = stored(links.unionByName(more), "links")
    final = components(links)
    named = (copies.select("digest", "first").join(final, F.col("first") == F.col("id"), "left")
             .select("digest", F.coalesce("component", "first").alias("class_id")))
    real = F.when(F.col("doc") != _LAST_ID, F.col("doc"))
    return found.select("doc", "digest").join(named, "digest").select(
        real.alias("doc_id"), F.when(F.col("class_id") != _LAST_ID, F.col("class_id")).alias("class_id"))


def one_per_class(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """The documents that name their class; rows that repeat an id stay or go together."""
    first = classes(docs, doc_id, text, similarity).filter(F.col("doc_id").eqNullSafe(F.col("class_id"))).select(F.col("doc_id").alias("first"))
    rows = docs.select(F.struct("*").alias("row"))
    return rows.join(first, F.col("row")[doc_id].eqNullSafe(F.col("first")), "left_semi").select("row.*")
