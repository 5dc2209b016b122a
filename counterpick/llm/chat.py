"""Format conversations of typed content parts as training text with a loss mask.

A message is a list of parts: text, image, audio, or a document, which holds further text and attachments. A visitor
walks the parts in order and flattens them: text is escaped, and every attachment leaves a placeholder in its place,
while its reference and the number of tokens that it expands to are recorded.

Each message reads `<|turn|>role<|text|>...<|end|>`. Control strings inside roles and texts get a backslash behind their
first character, one more than they had, so that no text can end a turn and every text can be read back unchanged.

Messages are formatted where they lie after a sort by conversation and turn. Stretches of one conversation are joined
within each range first, so a very long conversation reaches its last task as a few pieces, not as all its rows.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Strings that this or other common chat templates give a meaning to, as (first character, rest).
_CONTROL = r"\||/?s>|/?INST\]|/?SYS>"
_PLAIN = re.compile(rf"([<\[])(\\*)({_CONTROL})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)({_CONTROL})")
_MESSAGE = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)

PART = "struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double>"
PATCH_PIXELS = 28
AUDIO_TOKENS_PER_SECOND = 25


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


class PartVisitor:
    """Flattens parts in order; the n-th of `attachments` is what the n-th placeholder stands for.

    Texts that follow each other are escaped as one, as a control string may begin in one part and end in the next.
    """

    def __init__(self) -> None:
        self.attachments: list[dict[str, Any]] = []
        self.flat: list[str] = []
        self.texts: list[str] = []

    def flattened(self, parts: list[Any]) -> str:
        for part in parts:
            getattr(self, f"visit_{part['kind']}", self.visit_text)(part)
        self._end_text()
        return "".join(self.flat)

    def visit_text(self, part: Any) -> None:
        self.texts.append(part["text"] or "")

    def visit_image(self, part: Any) -> None:
        across, down = (math.ceil((part[side] or 0) / PATCH_PIXELS) for side in ("width", "height"))
        self._placeholder("image", part["ref"], across * down)

    def visit_audio(self, part: Any) -> None:
        self._placeholder("audio", part["ref"], math.ceil((part["seconds"] or 0) * AUDIO_TOKENS_PER_SECOND))

    def visit_document(self, part: Any) -> None:
        """A document's text follows its placeholder, which needs no tokens of its own."""
        self._placeholder("document", part["ref"], 0)
        self.visit_text(part)

    def _end_text(self) -> None:
        self.flat.append(escape("".join(self.texts)))
        self.texts = []

    def _placeholder(self, kind: str, ref: str | None, n_tokens: int) -> None:
        self._end_text()
        self.attachments.append({"kind": kind, "ref": ref, "n_tokens": n_tokens})
        self.flat.append(f"<|{kind}|>")


def text_part(text: Column) -> Column:
    """A message that is only text, as a list of one part."""
    nothing = [F.lit(None).cast(kind).alias(name) for name, kind in
               (("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"))]
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), *nothing))


_LONGS = pa.list_(pa.int64())
_RESULT = pa.schema([
    ("conv_id", pa.int64()), ("piece", pa.int32()), ("n_turns", pa.int64()), ("formatted", pa.string()),
    ("loss_starts", _LONGS), ("loss_ends", _LONGS),
    ("attachments", pa.list_(pa.struct([("kind", pa.string()), ("ref", pa.string()), ("n_tokens", pa.int32())]))),
])
_COLUMNS = ("conv_id long, piece int, n_turns long, formatted string, loss_starts array<long>, loss_ends array<long>, "
            "attachments array<struct<kind:string,ref:string,n_tokens:int>>")
#: Characters of finished conversations that a task holds before it hands them on.
_HELD = 4_000_000


class _Conversation:
    """Formatted text that grows at its end, with its loss spans and attachments."""

    def __init__(self, conv_id: int | None, piece: int = 0):
        self.conv_id, self.piece = conv_id, piece
        self.texts: list[str] = []
        self.length = self.n_turns = 0
        self.starts: list[int] = []
        self.ends: list[int] = []
        self.attachments: list[dict[str, Any]] = []

    def add(self, text: str) -> None:
        self.texts.append(text)
        self.length += len(text)

    def add_message(self, role: str | None, parts: list[Any] | None) -> None:
        visitor = PartVisitor()
        self.add(f"{TURN}{escape(role or '')}{TEXT}")
        start = self.length
        self.add(visitor.flattened(parts or []))
        if role == "assistant":
            self.starts.append(start)
            self.ends.append(self.length)
        self.add(END)
        self.n_turns += 1
        self.attachments += visitor.attachments

    def add_piece(self, piece: dict[str, Any]) -> None:
        self.starts += [self.length + x for x in piece["loss_starts"]]
        self.ends += [self.length + x for x in piece["loss_ends"]]
        self.attachments += piece["attachments"]
        self.n_turns += piece["n_turns"]
        self.add(piece["formatted"])

    def row(self) -> dict[str, Any]:
        return {"conv_id": self.conv_id, "piece": self.piece, "n_turns": self.n_turns, "formatted": "".join(self.texts),
                "loss_starts": self.starts, "loss_ends": self.ends, "attachments": self.attachments}


def _batched(conversations: Iterator[_Conversation]) -> Iterator[pa.RecordBatch]:
    rows, held = [], 0
    for conversation in conversations:
        rows.append(conversation.row())
        held += conversation.length
        if held > _HELD or len(rows) == 5000:
            yield pa.RecordBatch.from_pylist(rows, schema=_RESULT)
            rows, held = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema=_RESULT)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each stretch of a conversation in a sorted range."""

    def stretches() -> Iterator[_Conversation]:
        current = None
        for batch in batches:
            for row in batch.to_pylist():
                if current is None or row["conv_id"] != current.conv_id:
                    if current is not None:
                        yield current
                    current = _Conversation(row["conv_id"], TaskContext.get().partitionId())
                current.add_message(row["role"], row["parts"])
        if current is not None:
            yield current

    return _batched(stretches())


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def whole() -> Iterator[_Conversation]:
        for batch in batches:
            for row in batch.to_pylist():
                conversation = _Conversation(row["conv_id"])
                for piece in row["pieces"]:
                    conversation.add_piece(piece)
                yield conversation

    return _batched(whole())


def formatted(messages: DataFrame) -> DataFrame:
    """One row per conversation from rows of (conv_id, turn, role, parts).

    Turns are ordered by number, null first, and equal numbers by role and content. Null roles, texts and part lists are
    empty ones. Columns: conv_id, n_turns, formatted, loss_starts and loss_ends (code point offsets of what an assistant
    says), attachments (kind, ref, n_tokens).
    """
    columns = messages.select(F.col("conv_id").cast("long"), "turn", "role", "parts")
    order = ["conv_id", "turn", "role"]
    ranges = columns.repartitionByRange(*order).sortWithinPartitions(*order, "parts")
    pieces = ranges.select("conv_id", "role", "parts").mapInArrow(_pieces, _COLUMNS)
    fields = ["piece", "n_turns", "formatted", "loss_starts", "loss_ends", "attachments"]
    # A conversation has one piece in each range that it reaches, and ranges are numbered in order.
    grouped = pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("pieces"))
    return grouped.mapInArrow(_joined, _COLUMNS).drop("piece")


def parsed(text: str) -> list[tuple[str, str]]:
    """The (role, text) pairs that a formatted conversation was made from; placeholders stay in the texts."""
    return [(unescape(role), unescape(body)) for role, body in _MESSAGE.findall(text)]


def loss_text(text: str, starts: list[int], ends: list[int]) -> str:
    """All text that the loss covers, as its authors wrote it."""
    return "".join(unescape(text[start:end]) for start, end in zip(starts, ends, strict=True))
