"""Archives round-trip, and broken ones are refused. All pages are made up."""

from __future__ import annotations

import struct

import hashlib

import pytest

import zstandard
from tryline.llm import warc

DATE = "2024-01-01T00:00:00Z"


def test_round_trip(spark):
    long = "<p>copied page</p>" * 20
    rows = [(5, "http://a/5", long), (2, "http://a b/%20é\r\nX: 1", long), (9, None, long), (None, "u", long), (3, "u", "short"), (4, "u", "short"), (6, "u", None), (7, "u", ""), (8, "u", "é" * 300000), (2, "twice", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = warc.write_archives(pages, warc.archive_folder(spark), DATE)
    got = sorted(((r.page_id, r.url, r.record_type, r.refers_to, r.payload_digest, r.payload_bytes, bytes(r.payload)) for r in warc.read_archives(archives).collect()), key=str)
    want = []
    for page, url, html in rows:
        raw = (html or "").encode()
        revisit = html == long and page != 2
        want.append((page, url, "revisit" if revisit else "response", 2 if revisit else None, hashlib.sha256(raw).hexdigest(), len(raw), b"" if revisit else raw))
    assert got == sorted(want, key=str)
    empty = warc.write_archives(pages.limit(0), warc.archive_folder(spark), DATE)
    assert warc.read_archives(empty).count() == 0


def test_broken_archives_are_refused(tmp_path):
    writer = warc.ArchiveWriter(f"file://{tmp_path}")
    records = [warc.encode_record(k, "u", f"payload {k}".encode() * 50, hashlib.sha256(f"payload {k}".encode() * 50).hexdigest(), None, DATE) for k in range(40)]
    for record in records:
        writer.add(record)
    path, count = writer.close()
    assert count == 40 and list(warc.read_archive(path)) == records
    whole = open(path.removeprefix("file://"), "rb").read()
    for name, content in {"cut": whole[:-9], "no-dictionary": whole[8:], "tail": whole + b"junk", "empty": b""}.items():
        (tmp_path / name).write_bytes(content)
        with pytest.raises(warc.WarcError):
            list(warc.read_archive(f"file://{tmp_path}/{name}"))
    for broken in (records[0][:-5], records[0].replace(b"payload 0", b"payload X", 1), records[0].replace(b"WARC-Date", b"Date"), b"HTTP/1.1\r\n\r\n"):
        with pytest.raises(warc.WarcError):
            warc.decode_record(broken)


def test_urls_stay_as_they_are():
    for url in ("http://a/%20b", "http://a/b c", "http://a/100%", "http://a/\u2028\r\n\u00e9", ""):
        record = warc.encode_record(1, url, b"x", hashlib.sha256(b"x").hexdigest(), None, "2024-01-01T00:00:00Z")
        assert warc.decode_record(record)[1] == url
    assert b"WARC-Target-URI: http://a/%20b\r\n" in warc.encode_record(1, "http://a/%20b", b"", "", None, "d")


def test_each_missing_header_is_an_error():
    record = warc.encode_record(1, "u", b"x", hashlib.sha256(b"x").hexdigest(), None, "2024-01-01T00:00:00Z")
    for name in (b"WARC-Type", b"WARC-Record-ID", b"WARC-Date", b"WARC-Payload-Digest", b"Content-Length"):
        start = record.index(name + b": ")
        with pytest.raises(warc.WarcError):
            warc.decode_record(record[:start] + record[record.index(b"\r\n", start) + 2 :])
    http = record.rindex(b"Content-Length")
    with pytest.raises(warc.WarcError):
        warc.decode_record(record[:http] + b"Content-Lengte" + record[http + 14 :])


def test_compressed_dictionary(tmp_path):
    words = [f"record {k} of the archive with some words {k * 7}".encode() for k in range(2000)]
    dictionary = zstandard.train_dictionary(2048, words)
    content = zstandard.ZstdCompressor().compress(dictionary.as_bytes())
    frames = [zstandard.ZstdCompressor(dict_data=dictionary).compress(w) for w in words[:5]]
    (tmp_path / "a.warc.zst").write_bytes(struct.pack("<II", warc.DICTIONARY_FRAME, len(content)) + content + b"".join(frames))
    assert list(warc.read_archive(f"file://{tmp_path}/a.warc.zst")) == words[:5]


def test_archives_on_disk_start_with_the_dictionary(tmp_path):
    writer = warc.ArchiveWriter(f"file://{tmp_path}")
    writer.add(b"record")
    path, records = writer.close()
    with open(path.removeprefix("file://"), "rb") as file:
        assert struct.unpack("<I", file.read(4))[0] == warc.DICTIONARY_FRAME and records == 1
    assert list(warc.read_archive(path)) == [b"record"]
