"""Web archives: round trips, filters on headers, and files of other writers."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib

import pyarrow as pa
import pytest

from counterpick.llm import warc
from counterpick.llm.queries import web_archive

PAGES = "page_id long, url string, html string, payload int"


def digest(text: str) -> str:
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def test_every_page_comes_back(spark, tmp_path):
    long = "<p>é</p>" * 400_000
    rows = [(3, "http://a.example/ x\n", "same", 1), (1, None, "same", 1), (9, "http://b.example", "same", 1), (4, "u", None, 1), (2, "u", "", 1),
            (5, "u", long, 1), (7, "u", "twin", 1), (7, "u", "twin", 1), (None, "u", "same", 1), (8, "u", "WARC/1.1\r\n\r\n\r\n", 1)]
    (tmp_path / "in").mkdir()
    spark.createDataFrame(rows, PAGES).repartition(3).write.parquet(str(tmp_path / "in/pages.parquet"))
    got = sorted((tuple(r) for r in web_archive(spark, str(tmp_path / "in")).collect()), key=str)
    first = {"same": 1, "": 2}
    expected = []
    for page_id, _, html, _ in rows:
        text = html or ""
        refers_to = first.get(text) if first.get(text, page_id) != page_id else None
        expected.append((page_id, len(text.encode()), digest(text), "revisit" if refers_to else "response", refers_to))
    assert got == sorted(expected, key=str)


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], PAGES).write.parquet(str(tmp_path / "pages.parquet"))
    assert web_archive(spark, str(tmp_path)).collect() == []


def test_short_payloads_can_stay_whole(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab", 0), (2, "u", "ab", 0), (3, "u", "abc", 0), (4, "u", "abc", 0)], PAGES)
    warc.write(pages, str(tmp_path / "out"), min_revisit_bytes=3)
    kinds = {r.record_id: r.record_type for r in warc.read(spark, str(tmp_path / "out"), ["record_id", "record_type"]).collect()}
    assert kinds == {"urn:page:1": "response", "urn:page:2": "response", "urn:page:3": "response", "urn:page:4": "revisit"}


def plain_record(kind: str, uri: str, body: bytes) -> bytes:
    """A record as another writer would make it; its content is made up."""
    head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:{uri}>\r\nWARC-Target-URI: {uri}\r\nContent-Length: {len(body)}\r\n\r\n"
    return head.encode() + body + b"\r\n\r\n"


@pytest.mark.parametrize("packed", [True, False])
def test_files_of_other_writers(spark, tmp_path, packed):
    all_records = [plain_record("warcinfo", "info", b"software: none"), plain_record("resource", "long", b"x" * 100_000),
                   plain_record("resource", "empty", b""), plain_record("metadata", "last", b"\r\n\r\n")]
    name = "other.warc.gz" if packed else "other.warc"
    (tmp_path / name).write_bytes(b"".join(gzip.compress(r) if packed else r for r in all_records))
    found = warc.read(spark, str(tmp_path)).filter("record_type in ('resource', 'metadata')").collect()
    assert {r.target_uri: bytes(r.payload) for r in found} == {"long": b"x" * 100_000, "empty": b"", "last": b"\r\n\r\n"}


def test_filters_reach_the_source_and_unwanted_payloads_stay_packed(spark, tmp_path):
    texts = [f"page {i}" for i in range(9)] + ["".join(hashlib.sha1(bytes([i])).hexdigest() for i in range(255))]
    pages = spark.createDataFrame([(i, f"http://{'ab'[i % 2]}.example/{i}", texts[i], 0) for i in range(10)], PAGES)
    warc.write(pages.coalesce(1), str(tmp_path / "out"))
    (file,) = (tmp_path / "out").glob("*.warc.gz")
    damaged = bytearray(file.read_bytes())
    damaged[-8:-4] = b"\0\0\0\0"  # the checksum of the last record, which only a reader of its payload meets
    file.write_bytes(damaged)
    with pa.OSFile(str(file)) as opened:
        assert len(list(warc.records(opened, ["record_id"], []))) == 10
        with pytest.raises(zlib.error):
            list(warc.records(opened, ["payload"], []))
    read = warc.read(spark, str(tmp_path / "out")).filter("target_uri like 'http://a.%' and record_type = 'response'")
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "Filter (" not in plan  # Spark has nothing left to test
    assert sorted(r.record_id for r in read.collect()) == [f"urn:page:{i}" for i in range(0, 10, 2)]


def test_overwriting_is_refused(spark, tmp_path):
    warc.register(spark)
    with pytest.raises(Exception, match="only added to"):
        spark.createDataFrame([(1,)], "id long").write.format("warc").mode("overwrite").save(str(tmp_path))
