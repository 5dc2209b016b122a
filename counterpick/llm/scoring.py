"""Score texts by logistic mixing of context predictors.

A text is a sequence of tokens: its words in lower case and one end. Frequent tokens have a binary code of their own
(short for common ones); other words are an escape code and their letters, each with a binary code. Every bit is
predicted from counts in three contexts: for tokens nothing, the last word and the last two; for letters the last
three, the last five and the word so far. A gate, which knows how much each context has seen, picks the weights by
which the three predictions are added in the logistic domain, and a last table corrects the mix by how often such
mixes were right. Weights and table start from all training texts and go on learning every few tokens of a text, always
from what lies before the tokens that they predict. So a text's score is a real probability of the whole text.

Every context that occurs has counts of its own, however many there are. Codes are cut into steps of up to four bits;
an entry is a context, the place in the code and the bits taken there. Texts are read in chunks. Each chunk lists its
distinct entries, these are dealt by their hashes to parts that grow in number with the input, and each part adds up its
counts and answers the chunks. Only the codes and the weights at the start are broadcast.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from counterpick.llm.neardup import word_hashes
from counterpick.llm.text import stored

#: Words with codes of their own; the others are spelled, but are contexts like any word.
FREQUENT = 1 << 16
#: Rarer words than this are spelled, which also teaches how unknown words are built.
MIN_COUNT = 4
CONTEXTS = 3
#: Tokens after which weights go on learning within a text, and bits after which they do while the start is learnt.
STEP, START_STEP = 32, 4096
#: Bytes of text in a chunk, and bytes of text for each part of the entries.
CHUNK, PART = 1_500_000, 1_000_000
#: What the weights and the corrections at the start count for, in squared inputs and in bits, against a text's own.
WEIGHTS_PRIOR, SEEN_PRIOR = 20_000.0, 200.0
GATES, BUCKETS = 32, 48
_ODD = np.uint64(0x9E3779B97F4A7C15)
_END_OF_WORD = 0xFF  # no byte of UTF-8
_SALTS = np.arange(1, 7, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407)
_LAST_ID = (1 << 63) - 1
#: The lowest bits of an entry are the bits taken, after a leading 1.
_PATH = np.uint64(31)
#: For each path and each of its bits: the bit (-1 for none), and the path up to there with a zero.
_BIT, _ZERO = np.full((32, 4), -1, dtype=np.int8), np.zeros((32, 4), dtype=np.int64)
for _path in range(2, 32):
    for _i in range(_path.bit_length() - 1):
        _upto = _path >> (_path.bit_length() - 2 - _i)
        _BIT[_path, _i], _ZERO[_path, _i] = _upto & 1, _upto & ~1


def tokens(text: str | None) -> list[bytes]:
    """Words with A to Z in lower case, split at ASCII white space, and the end, which is an empty word."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), b""]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Codes:
    """Binary codes as paths through two trees, one for tokens (its last symbol is the escape) and one for letters."""

    def __init__(self, frequent: list[tuple[bytes, int]], rare: int):
        self.index = {word: i for i, (word, _) in enumerate(frequent)}
        self.escape = len(frequent)
        letters = np.ones(256)
        for word, n in frequent:
            np.add.at(letters, np.frombuffer(word + b"\xff", dtype=np.uint8), min(n, 100))
        trees = [self._tree([n for _, n in frequent] + [rare + 1], 0), self._tree(letters.tolist(), 1 << 24)]
        codes = [code for tree in trees for code in tree]
        steps = [[self._step(code[i : i + 4]) for i in range(0, len(code), 4)] for code in codes]
        self.length = np.array([len(code) for code in steps])
        self.start = np.cumsum(self.length) - self.length
        flat = np.array([step for code in steps for step in code], dtype=np.uint64).reshape(-1, 2)
        self.node, self.path = flat[:, 0].copy(), flat[:, 1].copy()

    @staticmethod
    def _step(bits: list[tuple[int, int]]) -> tuple[int, int]:
        """The node where up to four bits begin, and these bits after a leading 1."""
        path = 1
        for _, bit in bits:
            path = path << 1 | bit
        return bits[0][0], path

    @staticmethod
    def _tree(counts: list[float], first_node: int) -> list[list[tuple[int, int]]]:
        """For each symbol the (node, bit) steps that lead to it; common symbols lie near the root."""
        heap = [(n, i) for i, n in enumerate(counts)]
        heapq.heapify(heap)
        above: dict[int, tuple[int, int]] = {}
        node = len(counts)
        while len(heap) > 1:
            (n, a), (m, b) = heapq.heappop(heap), heapq.heappop(heap)
            above[a], above[b] = (node, 0), (node, 1)
            heapq.heappush(heap, (n + m, node))
            node += 1
        codes = []
        for symbol in range(len(counts)):
            code = []
            while symbol in above:
                symbol, bit = above[symbol]
                code.append((first_node + symbol, bit))
            codes.append(code[::-1])
        return codes

    def entries(self, texts: list[list[bytes]]) -> tuple[np.ndarray, ...]:
        """The entries of several texts, by context; whether each is of a letter, its text and its token's place there."""
        sizes = np.array([len(words) for words in texts])
        unit = np.array([self.index.get(word, self.escape) for words in texts for word in words])
        owner = np.repeat(np.arange(sizes.size), sizes)
        place = np.arange(unit.size) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        hashes = np.zeros(unit.size + 2, dtype=np.uint64)
        plain = b" ".join(word for words in texts for word in words[:-1])
        if plain:
            hashes[2:][place < sizes[owner] - 1] = word_hashes(plain.decode())
        last, second = np.where(place < 1, np.uint64(0), hashes[1:-1]), np.where(place < 2, np.uint64(0), hashes[:-2])
        contexts = [np.zeros_like(last), last * _ODD, _mixed(last * _ODD) + second * _ODD]
        letter = np.zeros(unit.size, dtype=bool)
        spelled = np.flatnonzero(unit == self.escape)
        if spelled.size:
            rare = [word for words in texts for word in words if word not in self.index]
            data = np.frombuffer(b"\xff".join(rare) + b"\xff", dtype=np.uint8)
            ends = np.flatnonzero(data == _END_OF_WORD)
            starts = np.r_[0, ends[:-1] + 1]
            lengths = ends - starts + 1
            letter_place = np.arange(data.size) - np.repeat(starts, lengths)
            value = data.astype(np.uint64) + np.uint64(1)

            def ago(k: int) -> np.ndarray:
                out = np.zeros_like(value)
                out[k:] = value[:-k] if k < value.size else 0
                out[letter_place < k] = 0
                return out

            near = ago(1) | ago(2) << np.uint64(9) | ago(3) << np.uint64(18)
            wide = near | ago(4) << np.uint64(27) | ago(5) << np.uint64(36)
            terms = np.cumsum(_mixed(value * _ODD + letter_place.astype(np.uint64)))
            so_far = np.r_[np.uint64(0), terms[:-1]]
            so_far -= np.repeat(so_far[starts], lengths)
            contexts = [np.concatenate([c, x]) for c, x in zip(contexts, (near * _ODD, wide * _ODD, so_far), strict=True)]
            of_word = np.repeat(spelled, lengths)
            unit = np.concatenate([unit, data.astype(np.int64) + self.escape + 1])
            owner, place = np.concatenate([owner, owner[of_word]]), np.concatenate([place, place[of_word]])
            letter = np.concatenate([letter, np.ones(data.size, dtype=bool)])
        length = self.length[unit]
        of = np.repeat(np.arange(unit.size), length)
        at = np.arange(of.size) + np.repeat(self.start[unit] - (np.cumsum(length) - length), length)
        node, path = self.node[at] * _ODD, self.path[at]
        found = np.empty((CONTEXTS, of.size), dtype=np.uint64)
        for k, context in enumerate(contexts):
            found[k] = _mixed(_mixed(context + np.where(letter, _SALTS[k], _SALTS[k + 3])).take(of) + node) & ~_PATH | path
        return found, letter[of], owner[of], place[of]


def _inputs(zeros: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A context's prediction in the logistic domain, and how much it has seen, from 0 to 3."""
    seen = zeros + ones
    half = np.float32(0.3)
    return np.log((ones + half) / (zeros + half)), (seen > 0).astype(np.int8) + (seen > 4) + (seen > 40)


class Start:
    """The weights and corrections that every text starts with."""

    def __init__(self) -> None:
        self.weights = np.full((GATES, CONTEXTS), 0.4)
        middle = (np.arange(BUCKETS) - BUCKETS / 2 + 0.5) / 2
        self.chance = np.tile(1 / (1 + np.exp(-middle)), 2)


class Mixers:
    """For each of several texts, gated weights and a table that corrects their result."""

    def __init__(self, start: Start, n: int, weights_prior: float, seen_prior: float):
        self.weights = np.tile(start.weights, (n, 1))
        self.size = np.full(n * GATES, weights_prior)
        self.seen = np.full(n * 2 * BUCKETS, seen_prior)
        self.ones = np.tile(start.chance * seen_prior, n)

    def chances(self, zeros: np.ndarray, ones: np.ndarray, bit: np.ndarray, letter: np.ndarray, owner: np.ndarray,
                step: np.ndarray) -> np.ndarray:
        """The chance that each bit is set. Steps follow each other, and each text learns from its earlier ones.

        Longer texts have smaller numbers, so that the first ones are those that still go on.
        """
        x, levels = _inputs(zeros, ones)
        gates = owner * GATES + letter * 16 + levels[2] * 4 + levels[1]
        corrections = (owner * 2 + letter) * BUCKETS
        out = np.empty(bit.size)
        order = np.argsort(step, kind="stable")
        for now in np.split(order, np.flatnonzero(np.diff(step[order])) + 1):
            inputs, gate = x[:, now], gates[now]
            total = np.clip((self.weights[gate].T * inputs).sum(axis=0), -11.9, 11.9)
            mix = 1 / (1 + np.exp(-total))
            bucket = corrections[now] + (total * 2 + BUCKETS / 2).astype(np.int64)
            out[now] = 0.75 * mix + 0.25 * np.clip(self.ones[bucket] / self.seen[bucket], 1e-5, 1 - 1e-5)
            n = int(owner[now].max()) + 1
            self.size[: n * GATES] += np.bincount(gate, (inputs * inputs).sum(axis=0), n * GATES)
            error = bit[now] - mix
            for k in range(CONTEXTS):
                self.weights[: n * GATES, k] += 4 * np.bincount(gate, error * inputs[k], n * GATES) / self.size[: n * GATES]
            self.seen[: n * 2 * BUCKETS] += np.bincount(bucket, minlength=n * 2 * BUCKETS)
            self.ones[: n * 2 * BUCKETS] += np.bincount(bucket, bit[now], n * 2 * BUCKETS)
        return out


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    for batch in batches:
        for text in batch.column(0).to_pylist():
            counts.update(tokens(text))
        if len(counts) > 400_000:
            yield rows()
            counts.clear()
    yield rows()


def _listed(kept, parts: int):
    """The distinct entries of a chunk and how often its training texts hold each, by part."""

    def run(chunk: pa.Table) -> pa.Table:
        found, _, owner, _ = kept.value["codes"].entries([tokens(text) for text in chunk["text"].to_pylist()])
        training = np.array(chunk["training"].to_pylist(), dtype=np.float64)
        entries, inverse = np.unique(found.ravel(), return_inverse=True)
        counts = np.bincount(inverse, np.tile(training[owner], CONTEXTS), entries.size).astype(np.uint32)
        part = (entries >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        return pa.table({
            "chunk": pa.array([chunk["chunk"][0].as_py()] * starts.size, pa.int64()), "part": pa.array(part[starts].astype(np.int64)),
            "entries": pa.array([x.tobytes() for x in np.split(entries, starts[1:])], pa.binary()),
            "counts": pa.array([x.tobytes() for x in np.split(counts, starts[1:])], pa.binary())})

    return run


def _answered(part: pa.Table) -> pa.Table:
    """For each entry that a chunk lists, zeros and ones that training texts have at each of its bits."""
    listed = [np.frombuffer(x, dtype=np.uint64) for x in part["entries"].to_pylist()]
    counts = np.concatenate([np.frombuffer(x, dtype=np.uint32) for x in part["counts"].to_pylist()])
    entries, inverse = np.unique(np.concatenate(listed), return_inverse=True)
    place, path = entries & ~_PATH, (entries & _PATH).astype(np.int64)
    of = np.cumsum(np.r_[False, place[1:] != place[:-1]])
    seen = np.zeros((of[-1] + 1, 32))
    seen[of, path] = np.bincount(inverse, counts, entries.size)
    for n in (16, 8, 4):  # what was seen after some bits was seen after all but the last of them
        seen[:, n // 2 : n] += seen[:, n : 2 * n].reshape(-1, n // 2, 2).sum(axis=2)
    zero = _ZERO[path]
    one = zero + (zero > 0)
    found = np.stack([seen[of[:, None], zero], seen[of[:, None], one]], axis=2).astype(np.float32)
    ends = np.cumsum([x.size for x in listed])
    # Equal bytes of all numbers lie together, which compresses well.
    answers = [found[x].view(np.uint8).reshape(-1, 4).T.tobytes() for x in np.split(inverse, ends[:-1])]
    return pa.table({"chunk": part["chunk"], "part": part["part"], "answers": pa.array(answers, pa.binary())})


def _bits(codes: Codes, texts: list[list[bytes]], answers: pa.Table) -> tuple[np.ndarray, ...]:
    """Zeros and ones by context for each bit of the texts; the bits, whether each is of a letter, its text and place."""
    found, letter, owner, place = codes.entries(texts)
    _, inverse = np.unique(found.ravel(), return_inverse=True)
    by_part = sorted(zip(answers["part"].to_pylist(), answers["answers"].to_pylist(), strict=True))
    seen = np.concatenate([np.frombuffer(x, dtype=np.uint8).reshape(4, -1).T.copy().view(np.float32).reshape(-1, 4, 2) for _, x in by_part])
    bit = _BIT[(found[0] & _PATH).astype(np.int64)]
    of, at = np.nonzero(bit >= 0)
    inverse = inverse.reshape(CONTEXTS, -1)
    both = [seen[inverse[k][of], at] for k in range(CONTEXTS)]
    return np.stack([x[:, 0] for x in both]), np.stack([x[:, 1] for x in both]), bit[of, at], letter[of], owner[of], place[of]


def _learnt(kept):
    """Sums over a chunk's training texts, from which the start is averaged over all chunks."""

    def run(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        texts = [tokens(text) for text in chunk["text"].to_pylist()]
        zeros, ones, bit, letter, owner, _ = _bits(kept.value["codes"], texts, answers)
        mine = np.array(chunk["training"].to_pylist(), dtype=bool)[owner]
        bit, letter = bit[mine], letter[mine]
        mixers = Mixers(Start(), 1, 50.0, 0.0)
        mixers.seen += 20.0
        mixers.ones += 20.0 * Start().chance
        if bit.size:
            # Each bit's own count is taken out, as texts to be scored have none.
            mixers.chances(np.maximum(zeros[:, mine] - (bit == 0), 0), np.maximum(ones[:, mine] - (bit == 1), 0), bit, letter,
                           np.zeros(bit.size, dtype=np.int64), np.arange(bit.size) // START_STEP)
        size = mixers.size - 50.0
        sums = np.concatenate([(mixers.weights * size[:, None]).ravel(), size, mixers.seen - 20.0, mixers.ones - 20.0 * Start().chance])
        return pa.table({"i": pa.array(np.arange(sums.size)), "x": pa.array(sums)})

    return run


def _start(sums: dict[int, float]) -> Start:
    start = Start()
    if sums:
        x = np.array([sums[i] for i in range(len(sums))])
        weights, size, seen, ones = np.split(x, np.cumsum([GATES * CONTEXTS, GATES, 2 * BUCKETS]))
        start.weights = (weights.reshape(GATES, CONTEXTS) + 50.0 * start.weights) / (size + 50.0)[:, None]
        start.chance = (ones + 20.0 * start.chance) / (seen + 20.0)
    return start


def _scores(codes: Codes, start: Start, texts: list[list[bytes]], answers: pa.Table) -> np.ndarray:
    """log10 of each text's probability."""
    longest = np.argsort([-len(words) for words in texts], kind="stable")
    rank = np.argsort(longest)
    zeros, ones, bit, letter, owner, place = _bits(codes, texts, answers)
    chance = Mixers(start, len(texts), WEIGHTS_PRIOR, SEEN_PRIOR).chances(zeros, ones, bit, letter, rank[owner], place // STEP)
    return np.bincount(owner, np.log10(np.where(bit, chance, 1 - chance)), len(texts))


def _scored(kept):
    def run(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        codes, known = kept.value["codes"], kept.value["counts"]
        index = codes.index
        texts = [tokens(text) for text in chunk["text"].to_pylist()]
        rare = [Counter(word for word in words if word not in index) for words in texts]
        n_frequent = [len(words) - r.total() for words, r in zip(texts, rare, strict=True)]
        logs = [float(known[[index[word] for word in words if word in index]].sum()) for words in texts]
        columns = [
            chunk["doc"], chunk["training"], pa.array([len(words) for words in texts], pa.int64()),
            pa.array([sum(map(len, words)) + len(words) - 1 for words in texts], pa.int64()),
            pa.array(n_frequent, pa.int64()), pa.array(logs, pa.float64()),
            pa.array(_scores(codes, kept.value["start"], texts, answers), pa.float64()),
            pa.array([list(r) for r in rare], pa.list_(pa.binary())), pa.array([list(r.values()) for r in rare], pa.list_(pa.int64())),
        ]
        return pa.table(columns, names=_SCORED_NAMES)

    return run


_SCORED = ("doc long, training boolean, n_tokens long, n_bytes long, n_frequent long, frequent_log double, score double, "
           "rare array<binary>, times array<long>")
_SCORED_NAMES = [column.split()[0] for column in _SCORED.split(", ")]


def scored(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score all documents by a model of those for which `training` holds.

    Columns: doc_id, training, n_tokens, n_known (tokens that the training documents hold), train_tokens, base_score (by
    token counts alone, plus one), score (both log10 of the text's probability) and bits_per_byte. Null texts are empty
    ones, of which only the end is scored. Repeated ids are scored together, as one document. Without any training
    document, all tokens are unknown and every bit is even.
    """
    plain = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(_LAST_ID)).alias("doc"),
                        F.coalesce(training, F.lit(False)).alias("training"), F.col(text).alias("text"))
    learnt = plain.filter("training").select("text")
    spark = docs.sparkSession
    counts = stored(learnt.mapInArrow(_word_counts, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    n_all, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = [(bytes(row.word), row.n) for row in counts.filter((F.length("word") > 0) & (F.col("n") >= MIN_COUNT)).orderBy(F.desc("n"), "word").limit(FREQUENT).collect()]
    end = counts.filter("length(word) = 0").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = [(b"", end), *top]
    codes = Codes(frequent, n_all - sum(n for _, n in frequent))

    size = plain.agg(F.sum(F.octet_length("text") + F.lit(1))).first()[0] or 0
    chunk = F.pmod(F.xxhash64("doc", "text"), F.lit(1 + size // CHUNK)).alias("chunk")
    chunks = plain.select(chunk, "*").groupBy("chunk")
    of_codes = spark.sparkContext.broadcast(Shipped({"codes": codes}))
    listed = chunks.applyInArrow(_listed(of_codes, 1 + size // PART), "chunk long, part long, entries binary, counts binary")
    answers = stored(listed.groupBy("part").applyInArrow(_answered, "chunk long, part long, answers binary"), "answers").groupBy("chunk")
    sums = chunks.cogroup(answers).applyInArrow(_learnt(of_codes), "i long, x double").groupBy("i").agg(F.sum("x").alias("x"))
    start = _start({row.i: row.x for row in sums.collect()})  # a few hundred numbers

    divisor = float(n_all + n_distinct + 1)
    logs = np.log10((np.array([n for _, n in frequent]) + 1) / divisor)
    of_model = spark.sparkContext.broadcast(Shipped({"codes": codes, "start": start, "counts": logs}))
    found = stored(chunks.cogroup(answers).applyInArrow(_scored(of_model), _SCORED), "scores")
    pairs = found.select("doc", F.explode(F.arrays_zip("rare", "times")).alias("x")).select("doc", "x.rare", "x.times")
    n = F.coalesce("n", F.lit(0))
    others = (
        pairs.join(counts, pairs["rare"] == counts["word"], "left")
        .groupBy("doc").agg(F.sum(F.col("times") * F.log10((n + 1) / divisor)).alias("rare_log"),
                            F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("rare_known"))
    )
    return found.drop("rare", "times").join(others, "doc", "left").select(
        F.when(F.col("doc") != _LAST_ID, F.col("doc")).alias("doc_id"), "training", "n_tokens",
        (F.when(F.lit(n_all > 0), F.col("n_frequent")).otherwise(0) + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(n_all).cast("long").alias("train_tokens"),
        (F.col("frequent_log") + F.coalesce("rare_log", F.lit(0.0))).alias("base_score"), "score",
        (F.col("score") / -np.log10(2.0) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"))


class Shipped(dict):
    """Values for tasks; classes of this package travel with them, so workers need no copy of it."""

    def __reduce__(self):
        from pyspark import cloudpickle

        return cloudpickle.loads, (cloudpickle.dumps(dict(self)),)
