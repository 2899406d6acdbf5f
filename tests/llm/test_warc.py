import gzip
import hashlib
import io
import zipfile

import pyarrow as pa
import pytest

from sparkstats.llm import warc

DATE = "2026-01-31T00:00:00Z"
LONG = "<p>" + "same page é " * 20


def _read(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, key string")
    return {r.key: r for r in warc.archived_pages(pages, DATE).collect()}


def test_pages_come_back_and_equal_ones_are_revisits(spark):
    rows = [(3, "http://a/", LONG, "x"), (2, "http://b/ c\r\nd", LONG, None), (9, None, LONG, "x"), (4, "u", "short", "x"), (5, "u", "short", "x"), (6, "", None, "x"), (7, "u", "", "x")]
    got = _read(spark, rows)
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        "2": ("response", None), "3": ("revisit", "2"), "9": ("revisit", "2"), **{k: ("response", None) for k in "4567"},
    }
    for key, url, html, _ in rows:
        r, payload = got[str(key)], (html or "").encode()
        assert r.payload_bytes == len(payload) and r.payload_digest == hashlib.sha256(payload).hexdigest()
        assert r.payload == (payload if r.record_type == "response" else None)
    assert got["2"].url == "http://b/%20c%0D%0Ad"
    assert _read(spark, []) == {}


def _package(names, compression=zipfile.ZIP_STORED):
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w", compression) as z:
        for name in names:
            z.writestr(name, f"content of {name}")
        z.comment = b"a comment with PK in it"
    return data.getvalue()


@pytest.mark.parametrize("limit", [zipfile.ZIP64_LIMIT, 10])
def test_members_are_found_in_both_directories(monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)  # 10: every size and offset goes to ZIP64 fields
    data = _package(["a", "folder/é", "c"])
    found = warc.members(pa.BufferReader(data))
    assert [(m.name, data[m.offset : m.offset + m.size].decode()) for m in found] == [(n, f"content of {n}") for n in ("a", "folder/é", "c")]


def test_what_cannot_be_read_in_place_is_an_error():
    with pytest.raises(ValueError, match="compressed"):
        warc.members(pa.BufferReader(_package(["a"], zipfile.ZIP_DEFLATED)))
    with pytest.raises(ValueError, match="not a ZIP"):
        warc.members(pa.BufferReader(b"x" * 100))


def test_null_keys_are_responses(spark):
    rows = spark.createDataFrame([(None, "u", LONG, "x"), (1, "u", LONG, "x"), (2, "u", LONG, "x")], "page_id long, url string, html string, key string")
    got = sorted((r.key or "", r.record_type, r.refers_to) for r in warc.archived_pages(rows, DATE).collect())
    assert got == [("", "response", None), ("1", "response", None), ("2", "revisit", "1")]


def test_archives_of_other_tools(spark, scratch):
    # Made-up records as crawlers write them: other ids, record types without pages, and headers left out.
    http = "HTTP/1.1 200 OK\r\nServer: x\r\n\r\n"
    records = [
        "WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nab\r\n\r\n",
        f"WARC/1.0\r\nWARC-Type: request\r\nWARC-Record-ID: <urn:uuid:1>\r\n\r\nGET / HTTP/1.1\r\n\r\n\r\n\r\n",
        f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:2>\r\nWARC-Payload-Digest: sha1:ABC\r\n\r\n{http}hello\r\n\r\n",
        "WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Record-ID: <urn:uuid:3>\r\nWARC-Refers-To: <urn:uuid:2>\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
    ]
    packed, index, at = [gzip.compress(r.encode()) for r in records], ['!meta {"format": "cdxj-gzip-1.0"}'], 0
    for record in packed:
        index.append('com,a)/ 2026 {"filename": "x.warc.gz", "offset": "%d", "length": "%d"}' % (at, len(record)))
        at += len(record)
    with zipfile.ZipFile(f"{scratch}/a.wacz", "w") as z:
        z.writestr("archive/x.warc.gz", b"".join(packed))
        z.writestr("indexes/index.cdx.gz", gzip.compress("\n".join(index).encode()))
    rows = sorted(warc.read_packages(spark.createDataFrame([(f"{scratch}/a.wacz",)], "file string")).collect(), key=lambda r: r.key)
    assert [(r.key, r.record_type, r.refers_to, r.payload_bytes) for r in rows] == [("urn:uuid:2", "response", None, 5), ("urn:uuid:3", "revisit", "urn:uuid:2", None)]
    assert bytes(rows[0].payload) == b"hello" and rows[0].payload_digest == hashlib.sha256(b"hello").hexdigest()
