"""Byte-pair encoding by an automaton instead of repeated merging.

The automaton reads tokens. Its state is the last token read, and an arc tells whether another token may follow it.
It starts out accepting every sequence of single symbols; each merge (a, b) -> ab then adds one gadget, in merge
order: the arc b leaves the state of a, and a new arc ab leads to a state that behaves as b's did at that time. What
is left after the last merge are exactly the sequences that merging would give, so each word has one path.

Arcs are derived from the gadgets when they are first used and kept in a table. A word is encoded by one pass over
its symbols: for every prefix the one token that ends its path is found from the table. Decoding emits the labels of
the arcs.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

WORD_END = "</w>"
#: Encoded words that a worker remembers; beyond it, words are encoded anew each time, with equal results.
REMEMBERED = 600_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself where it is visible, else one from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(256, 512))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class Automaton:
    """The merge automaton of a vocabulary; `merges` are pairs of token texts in merge order."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.ids = vocabulary
        self.labels = {i: text for text, i in vocabulary.items()}
        self.longest = max(map(len, vocabulary), default=1)
        self.removed: dict[tuple[int, int], int] = {}
        self.made_of: dict[int, tuple[int, int, int]] = {}
        self.arcs: dict[tuple[int, int], bool] = {}
        self.unreachable: set[int] = set()
        for time, (left, right) in enumerate(merges):
            self._add_gadget(time, left, right)

    def _add_gadget(self, time: int, left: str, right: str) -> None:
        a, b, joined = self.ids[left], self.ids[right], self.ids[left + right]
        if a in self.unreachable or b in self.unreachable or not self._derive(a, b):
            # The two never meet, so there is no arc to move.
            if joined not in self.made_of:
                self.unreachable.add(joined)
            return
        self.removed[a, b] = time
        self.made_of.setdefault(joined, (time, a, b))
        self.unreachable.discard(joined)

    def may_follow(self, state: int, token: int) -> bool:
        """Whether the arc `token` leaves `state`."""
        arc = self.arcs.get((state, token))
        if arc is None:
            arc = self._derive(state, token)
            if len(self.arcs) < REMEMBERED:
                self.arcs[state, token] = arc
        return arc

    def _derive(self, state: int, token: int) -> bool:
        """Go back through the gadgets that made the state and the token to the arc they stem from."""
        before = 1 << 60
        single = (-1, 0, 0)
        while True:
            gone = self.removed.get((state, token))
            if gone is not None and gone < before:
                return False
            state_time, _, state_end = self.made_of.get(state, single)
            token_time, token_start, _ = self.made_of.get(token, single)
            if state_time < 0 and token_time < 0:
                return True
            if token_time > state_time:
                # The leftmost of overlapping merges comes first, so a merge of the same time already counts.
                token, before = token_start, token_time + 1
            elif state_time > token_time:
                state, before = state_end, state_time
            else:
                state, token, before = state_end, token_start, state_time

    def encode(self, symbols: list[str]) -> list[int]:
        """The path of one word; `last[i]` is the token that ends the path of its first i symbols.

        Symbols that the vocabulary lacks give no token, and the path goes on behind them.
        """
        ids, follow, unreachable = self.ids, self.may_follow, self.unreachable
        last: list[int | None] = [None]
        start = [0]
        for end in range(1, len(symbols) + 1):
            text, token_here, begin_here = "", None, end - 1
            for begin in range(end - 1, -1, -1):
                text = symbols[begin] + text
                if len(text) > self.longest:
                    break
                token = ids.get(text)
                if token is None or token in unreachable:
                    continue
                if last[begin] is None or follow(last[begin], token):
                    token_here, begin_here = token, begin
                    break
            last.append(token_here)
            start.append(begin_here)
        path, end = [], len(symbols)
        while end:
            if last[end] is not None:
                path.append(last[end])
            end = start[end]
        return path[::-1]


class WordBpe:
    """Encodes whole texts with a tokenizer file whose words end in `</w>`: lower case, white space dropped."""

    def __init__(self, description: str):
        spec = json.loads(description)
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
        self.automaton = Automaton(spec["model"]["vocab"], merges)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels = self.automaton.labels | {i: text for text, i in self.special.items()}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"])
        self.symbols = byte_symbols()
        self.memory = _Memory(self.encode_chunk)
        self.counts = _Memory(lambda chunk: len(self.encode_chunk(chunk)) // 4)  # much smaller than the ids

    @classmethod
    def load(cls, path: str) -> WordBpe:
        with open(path, encoding="utf-8") as file:
            return cls(file.read())

    def encode_chunk(self, chunk: str) -> bytes:
        """Ids of a stretch without white space, as little-endian unsigned 32-bit integers."""
        ids: list[int] = []
        for piece in self.pieces.findall(chunk):
            symbols = [self.symbols[b] for b in piece.encode("utf-8", "replace")]
            symbols[-1] += WORD_END
            ids += self.automaton.encode(symbols)
        return np.array(ids, dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if "<|" not in text:
            return self._plain(text)
        parts = self.special_split.split(text)
        return b"".join(int(self.special[p]).to_bytes(4, "little") if p in self.special else self._plain(p) for p in parts)

    def n_tokens(self, text: str) -> int:
        """How many ids `encode` gives. No word reaches over a line's end, so counts of lines add up to that of a text."""
        if "<|" in text:
            return len(self.encode(text)) // 4
        return sum(map(self.counts.__getitem__, self._chunks(text)))

    def _plain(self, text: str) -> bytes:
        return b"".join(map(self.memory.__getitem__, self._chunks(text)))

    def _chunks(self, text: str) -> list[str]:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
        return _split(_lower(text))

    def decode(self, ids: bytes) -> str:
        """The arcs' labels, set apart by spaces as the vocabulary has no other rule for joining them."""
        return " ".join(map(self.labels.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


class _Memory(dict):
    """What a function gives for stretches of text, kept for up to a fixed number of them."""

    def __init__(self, function: Callable[[str], bytes | int]):
        super().__init__()
        self.function = function

    def __missing__(self, chunk: str) -> bytes | int:
        found = self.function(chunk)
        if len(self) < REMEMBERED and len(chunk) < 100:
            self[chunk] = found
        return found


_SEPARATORS = regex.compile("[\x1c-\x1f]")
_SPACES = regex.compile(r"\s+")


def _split(text: str) -> list[str]:
    """Stretches without white space; str.split also cuts at four control characters that are none."""
    if _SEPARATORS.search(text):
        return [x for x in _SPACES.split(text) if x]
    return text.split()


def _lower(text: str) -> str:
    """Lower case of every character by itself: a sigma at the end of a word is not special."""
    return "".join(map(str.lower, text)) if "Σ" in text else text.lower()


def shipped(spark: SparkSession, tokenizer: str):
    """A function for tasks that gives the encoder of a tokenizer file, which the driver reads.

    Each worker compiles it once and keeps it, with the words it remembers, for its later tasks.
    """
    with open(tokenizer, encoding="utf-8") as file:
        kept = spark.sparkContext.broadcast({"description": file.read()})

    def encoder() -> WordBpe:
        if "encoder" not in kept.value:
            kept.value["encoder"] = WordBpe(kept.value["description"])
        return kept.value["encoder"]

    return encoder


def encoded(docs: DataFrame, tokenizer: str, key: list[str], text: str = "text") -> DataFrame:
    """The columns `key` of every document with `ids` (binary, 32-bit little-endian) and `decoded`, read back from them.

    Null and empty texts have no ids and decode to an empty text.
    """
    encoder = shipped(docs.sparkSession, tokenizer)
    columns = docs.select(*key)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.schema), "ids binary, decoded string"])
    names = [*columns.columns, "ids", "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder()
        for batch in batches:
            ids = [bpe.encode(text or "") for text in batch.column(len(key)).to_pylist()]
            made = [pa.array(ids, pa.binary()), pa.array([bpe.decode(x) for x in ids], pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(key)], *made], names=names)

    return docs.select(*key, text).mapInArrow(run, schema)
