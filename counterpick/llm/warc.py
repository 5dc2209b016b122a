"""Web archives (WARC 1.1) as a Spark data source.

`write` makes one record per page: a `response` with the payload, or a `revisit` that refers to the response with the same
payload. `read` plans partitions of whole files, reads the headers of a record first, and goes on to the next one if a
pushed-down filter rejects it. Payloads are unpacked only if they are asked for.

Each record is a gzip member of its own, as is usual. Its header names the packed length, so that a reader can step over
the rest of a record; members without it, from other writers, are unpacked up to their end. Files that aren't packed work
too. Records without an HTTP header, such as `warcinfo`, have their whole block as payload.

Tasks write files under a hidden name; they get their own when the whole job has ended, so that a lost or repeated task
leaves no record twice. Files are opened by their full name on any file system that pyarrow knows (`file:`, `hdfs:`, `s3:` ...).

A page without a payload has an empty one. Rows with equal ids and payloads are all responses. A null id is written as an
empty one, is never referred to and comes back as null. White space and control characters in an address are written as
`%` codes. No pages give a folder without records.
"""

from __future__ import annotations

import base64
import struct
import time
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition,
                                    IsNotNull, StringContains, StringEndsWith, StringStartsWith, WriterCommitMessage)
from pyspark.sql.types import StructType

from counterpick.llm.text import let, stored

COLUMNS = ("record_id string, record_type string, target_uri string, date string, refers_to string, payload_digest string, "
           "payload_bytes long, payload binary")
#: The columns that a header states as they are.
HEADER_OF = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri", "date": "warc-date",
             "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PARTITION_BYTES = 64 << 20
BATCH_BYTES = 8 << 20
_WINDOW = 256 << 10
_HIDDEN = ".open"
_END = b"\r\n\r\n"


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the path within it."""
    scheme, _, rest = path.partition(":/")
    return fs.FileSystem.from_uri(f"{scheme}:///{rest}" if rest and not rest.startswith("/") else path)


# ---- writing ---------------------------------------------------------------

def _member(record: bytes, level: int) -> bytes:
    """A record as a gzip member whose extra field `sl` holds its packed and its plain length."""
    packing = zlib.compressobj(level, zlib.DEFLATED, -zlib.MAX_WBITS)
    body = packing.compress(record) + packing.flush()
    tail = struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)
    packed = 24 + len(body) + len(tail)
    if max(packed, len(record)) >= 1 << 32:  # lengths that the field cannot hold
        return struct.pack("<4BIBB", 0x1F, 0x8B, 8, 0, 0, 0, 255) + body + tail
    head = struct.pack("<4BIBBH2sHII", 0x1F, 0x8B, 8, 4, 0, 0, 255, 12, b"sl", 8, packed, len(record))
    return head + body + tail


def _uri(text: str) -> str:
    return "".join(f"%{ord(c):02X}" if c <= " " or c == "\x7f" else c for c in text)


def _record(row: dict, now: str) -> bytes:
    """The bytes of one record; a revisit states the payload's length in its HTTP header and leaves the payload out."""
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    block = http if row["record_type"] == "revisit" else http + payload
    headers = {
        "WARC-Type": row["record_type"], "WARC-Record-ID": f"<{row['record_id']}>", "WARC-Date": now,
        "WARC-Target-URI": _uri(row["target_uri"]) if row["target_uri"] else None,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["sha1"])).decode(),
        "WARC-Refers-To": f"<{row['refers_to']}>" if row["refers_to"] else None,
        "WARC-Profile": SAME_PAYLOAD if row["refers_to"] else None,
        "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block)),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + _END


@dataclass
class WrittenFile(WriterCommitMessage):
    name: str | None


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str, level: int) -> None:
        self.path, self.level = path.rstrip("/"), level

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        system, folder = _opened(self.path)
        name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        now = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())
        out = None
        for batch in iterator:
            for i in range(batch.num_rows):
                if out is None:
                    system.create_dir(folder, recursive=True)
                    out = system.open_output_stream(f"{folder}/{name}{_HIDDEN}")
                row = {column: batch.column(k)[i].as_py() for k, column in enumerate(batch.schema.names)}
                out.write(_member(_record(row, now), self.level))
        if out is None:
            return WrittenFile(None)
        out.close()
        return WrittenFile(name)

    def commit(self, messages: list[WrittenFile | None]) -> None:
        system, folder = _opened(self.path)
        system.create_dir(folder, recursive=True)
        for message in messages:
            if message and message.name:
                system.move(f"{folder}/{message.name}{_HIDDEN}", f"{folder}/{message.name}")

    def abort(self, messages: list[WrittenFile | None]) -> None:
        system, folder = _opened(self.path)
        for message in messages:
            if message and message.name:
                system.delete_file(f"{folder}/{message.name}{_HIDDEN}")


# ---- reading ---------------------------------------------------------------

class _Window:
    """Bytes of a file by place, read in large pieces; short steps forward stay in the piece at hand."""

    def __init__(self, file: pa.NativeFile) -> None:
        self.file, self.size, self.start, self.held = file, file.size(), 0, b""

    def get(self, place: int, length: int) -> bytes:
        if not self.start <= place <= place + length <= self.start + len(self.held):
            self.start = place
            self.held = self.file.read_at(max(length, _WINDOW), place)
        return self.held[place - self.start:place - self.start + length]


class _Packed:
    """A gzip member, unpacked only as far as it is read."""

    def __init__(self, window: _Window, place: int) -> None:
        self.window, self.place, self.inflate = window, place, zlib.decompressobj(31)
        head = window.get(place, 24)
        has_length = len(head) == 24 and head[3] & 4 and head[12:16] == b"sl\x08\x00"
        self.next = place + struct.unpack("<I", head[16:20])[0] if has_length else None

    def more(self) -> bytes:
        while not self.inflate.eof:
            piece = self.window.get(self.place, 4096)
            if not piece:
                raise EOFError("the file ends inside a record")
            self.place += len(piece)
            plain = self.inflate.decompress(piece)
            if plain:
                return plain
        return b""

    def after(self, _: int) -> int:
        if self.next is None:
            while self.more():
                pass
            self.next = self.place - len(self.inflate.unused_data)
        return self.next


class _Plain:
    """A record that isn't packed."""

    def __init__(self, window: _Window, place: int) -> None:
        self.window, self.first, self.place = window, place, place

    def more(self) -> bytes:
        piece = self.window.get(self.place, 4096)
        self.place += len(piece)
        return piece

    def after(self, length: int) -> int:
        return self.first + length


def _headers(lines: bytes) -> dict[str, str]:
    found: dict[str, str] = {}
    for line in lines.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        found.setdefault(name.strip().lower(), value.strip())
    return found


def _stated(headers: dict[str, str], column: str) -> str | None:
    """A column's value as the record's header has it, without brackets and the name of the digest."""
    value = headers.get(HEADER_OF[column])
    if value is None:
        return None
    value = value[1:-1] if value.startswith("<") and value.endswith(">") else value
    return value.removeprefix("sha1:") if column == "payload_digest" else value


def _holds(test: Filter, headers: dict[str, str]) -> bool:
    value = _stated(headers, test.attribute[0])
    if value is None:
        return False
    match test:
        case EqualTo():
            return value == test.value
        case In():
            return value in test.value
        case StringStartsWith():
            return value.startswith(test.value)
        case StringEndsWith():
            return value.endswith(test.value)
        case StringContains():
            return test.value in value
    return True  # IsNotNull


def records(file: pa.NativeFile, columns: list[str], tests: list[Filter]) -> Iterator[tuple]:
    """The wanted columns of every record that passes all tests, which need the headers only."""
    window, place = _Window(file), 0
    while place < window.size:
        record = (_Packed if window.get(place, 2) == b"\x1f\x8b" else _Plain)(window, place)
        data = bytearray()

        def end_of(mark: bytes, start: int) -> int:
            while (at := data.find(mark, start)) < 0:
                piece = record.more()
                if not piece:
                    raise EOFError("a record ends inside its header")
                data.extend(piece)
            return at + len(mark)

        block = end_of(_END, 0)
        headers = _headers(data[:block])
        end = block + int(headers["content-length"])
        if all(_holds(test, headers) for test in tests):
            start, length = block, end - block
            if headers.get("content-type", "").startswith("application/http") and length:
                start = end_of(_END, block)
                stated = _headers(data[block:start]).get("content-length")
                length = int(stated) if headers["warc-type"] == "revisit" and stated else end - start
            values = {"payload_bytes": length}
            if "payload" in columns and headers["warc-type"] != "revisit":
                while len(data) < end:
                    data.extend(record.more())
                values["payload"] = bytes(data[start:end])
            yield tuple(_stated(headers, c) if c in HEADER_OF else values.get(c) for c in columns)
        place = record.after(end + len(_END))


@dataclass
class Files(InputPartition):
    names: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType) -> None:
        self.path, self.columns, self.tests = path.rstrip("/"), schema.names, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take the tests that a record's header can answer."""
        for test in filters:
            known = isinstance(test, (EqualTo, In, IsNotNull, StringStartsWith, StringEndsWith, StringContains))
            if known and test.attribute[0] in HEADER_OF:
                self.tests.append(test)
            else:
                yield test

    def partitions(self) -> list[Files]:
        """Whole files, small ones together."""
        system, folder = _opened(self.path)
        found = system.get_file_info(fs.FileSelector(folder, recursive=True))
        planned, room = [Files([])], PARTITION_BYTES
        for info in sorted(found, key=lambda x: x.path):
            if not info.is_file or not info.path.endswith((".warc", ".warc.gz")):
                continue
            if info.size > room and planned[-1].names:
                planned.append(Files([]))
                room = PARTITION_BYTES
            planned[-1].names.append(info.path)
            room -= info.size
        return planned

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        system, _ = _opened(self.path)
        kinds = {"payload": pa.binary(), "payload_bytes": pa.int64()}
        schema = pa.schema([(name, kinds.get(name, pa.string())) for name in self.columns])
        rows: list[tuple] = []
        held = 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(self.columns, row, strict=True)) for row in rows], schema=schema)

        for name in partition.names:
            with system.open_input_file(name) as file:
                for row in records(file, self.columns, self.tests):
                    rows.append(row)
                    held += 200 + sum(len(value) for value in row if isinstance(value, bytes))
                    if held > BATCH_BYTES:
                        yield batch()
                        rows, held = [], 0
        if rows:
            yield batch()


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return COLUMNS

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; write to a new folder instead")
        return WarcWriter(self.options["path"], int(self.options.get("level", 6)))


def register(spark: SparkSession) -> None:
    """Make the format `warc` known to the session and let it take filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def read(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """The records below `path`; without `payload` among the columns no payload is unpacked."""
    register(spark)
    fields = StructType.fromDDL(COLUMNS)
    return spark.read.format("warc").schema(StructType([fields[c] for c in columns or fields.names])).load(path)


def write(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html",
          min_revisit_bytes: int = 0) -> None:
    """Add a record for each page to the archives below `path`.

    Of pages with equal payloads of at least `min_revisit_bytes`, the one with the smallest id becomes the response that
    the others refer to. Record ids are `urn:page:` and the page's id.
    """
    register(pages.sparkSession)
    payload = F.coalesce(F.col(html).cast("binary"), F.lit("").cast("binary"))
    taken = pages.select(F.col(page_id).cast("long").alias("id"), F.col(url).alias("target_uri"), payload.alias("payload")).select(
        "*", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("sha1"))
    same = taken.filter(F.col("payload_bytes") >= min_revisit_bytes).groupBy(F.col("sha1").alias("of")).agg(
        F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1 and first is not null")
    same = stored(same, "equal-payloads")  # its size is known then, and it is small where few pages are copies
    urn = F.lit("urn:page:")
    revisits = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    rows = taken.join(same, (F.col("sha1") == F.col("of")) & (F.col("payload_bytes") >= min_revisit_bytes), "left").select(
        F.concat(urn, F.coalesce(F.col("id").cast("string"), F.lit(""))).alias("record_id"),
        F.when(revisits, "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.when(revisits, F.concat(urn, F.col("first").cast("string"))).alias("refers_to"), "sha1", "payload_bytes",
        F.when(~revisits, F.col("payload")).alias("payload"))
    rows.write.format("warc").mode("append").save(path)


def id_of(record_id: Column) -> Column:
    """The page's id in the id of its record."""
    return F.replace(record_id, F.lit("urn:page:")).try_cast("long")


def base32(digest: Column) -> Column:
    """A hexadecimal SHA-1 digest in the letters and digits that web archives use: five bits each."""
    digits = let(digest, lambda x: F.concat(*[F.lpad(F.conv(F.substring(x, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]))
    return F.translate(F.upper(digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
