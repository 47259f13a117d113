"""Web pages as Zstandard-compressed WARC archives.

An archive starts with a skippable frame that holds a compression dictionary;
each record follows as a frame of its own, so a reader decodes one record at a
time. Archives are written by the executors to storage that all of them reach,
through the file system that the folder's address names.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tryline.session import run_path, stage

#: Magic number of the skippable frame with the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
RECORD_FRAME = b"\x28\xb5\x2f\xfd"
DICTIONARY_BYTES = 32 << 10
#: Payload bytes that an archive's dictionary is trained on, from its first records.
TRAINING_BYTES = 1 << 20
#: Payload bytes after which a new archive begins.
ARCHIVE_BYTES = 64 << 20
READ_BYTES = 1 << 20

RECORD = "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint, payload binary"


class WarcError(ValueError):
    """An archive or record that does not follow the format."""


#: Characters that end or blur a header line.
UNSAFE = re.compile(r"[\x00-\x20\x7f\x85\u2028\u2029]")


def _line_safe(url: str, more: str) -> str:
    return re.sub(f"{UNSAFE.pattern[:-1]}{more}]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url)


def encode_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit without."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest}')}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else _line_safe(url, ""),
        # A URL can hold what a header line cannot; this form can be undone.
        "X-Original-URI": _line_safe(url, "%") if url and UNSAFE.search(url) else None,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "X-Page-ID": page_id,
        "X-Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def decode_record(record: bytes) -> tuple:
    """The fields of RECORD; raises WarcError for a record that is not whole."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")
    if lines[0] != "WARC/1.1" or not gap or any(": " not in line for line in lines[1:]):
        raise WarcError(f"no WARC/1.1 header: {record[:60]!r}")
    fields = dict(line.split(": ", 1) for line in lines[1:])
    if missing := {"WARC-Type", "WARC-Record-ID", "WARC-Date", "WARC-Payload-Digest", "Content-Length"} - fields.keys():
        raise WarcError(f"missing header fields: {sorted(missing)}")
    if not fields["Content-Length"].isdecimal() or len(rest) != int(fields["Content-Length"]) + 4 or not rest.endswith(b"\r\n\r\n"):
        raise WarcError(f"{fields['WARC-Record-ID']}: block of {len(rest) - 4} bytes, {fields['Content-Length']} stated")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    stated = re.search(rb"\r\nContent-Length: (\d+)\r\n", http + b"\r\n")
    if not stated:
        raise WarcError(f"{fields['WARC-Record-ID']}: the response does not state the payload's length")
    size, digest = int(stated[1]), fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if fields["WARC-Type"] == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise WarcError(f"{fields['WARC-Record-ID']}: the payload differs from its length or digest")
    number = lambda name: int(fields[name]) if fields.get(name, "").lstrip("-").isdecimal() else None
    url = unquote(fields["X-Original-URI"]) if "X-Original-URI" in fields else fields.get("WARC-Target-URI")
    return number("X-Page-ID"), url, fields["WARC-Type"], number("X-Refers-To-Page-ID"), digest, size, payload


class ArchiveWriter:
    """Writes one archive; the dictionary comes from its first records."""

    def __init__(self, folder: str) -> None:
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.zst"  # each attempt at a task writes its own
        self.path, self.file = f"{folder}/{name}", system.open_output_stream(f"{path}/{name}", compression=None)
        self.waiting: list[bytes] = []
        self.size, self.records, self.compressor = 0, 0, None

    def add(self, record: bytes) -> None:
        self.size += len(record)
        self.records += 1
        if self.compressor:
            self.file.write(self.compressor.compress(record))
        else:
            self.waiting.append(record)
            if self.size >= TRAINING_BYTES:
                self._start()

    def _start(self) -> None:
        try:
            dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, self.waiting, k=1000, d=8)
        except zstandard.ZstdError:  # too little to learn from
            dictionary = zstandard.ZstdCompressionDict(b"".join(self.waiting)[:DICTIONARY_BYTES] or b"\0" * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content = dictionary.as_bytes()
        self.file.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
        self.compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
        for record in self.waiting:
            self.file.write(self.compressor.compress(record))
        self.waiting.clear()

    def close(self) -> tuple[str, int]:
        if not self.compressor:
            self._start()
        self.file.close()
        return self.path, self.records


def read_archive(path: str) -> Iterator[bytes]:
    """The records of one archive, one frame at a time."""
    system, place = fs.FileSystem.from_uri(path)
    with system.open_input_stream(place, compression=None) as file:
        start = file.read(8)
        if len(start) < 8 or struct.unpack("<I", start[:4])[0] != DICTIONARY_FRAME:
            raise WarcError(f"{path}: no dictionary frame at the start")
        size = struct.unpack("<I", start[4:])[0]
        content = file.read(size)
        if len(content) < size:
            raise WarcError(f"{path}: the dictionary is cut off")
        if content.startswith(RECORD_FRAME):  # the format allows a compressed one
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
        rest = b""
        while rest or (rest := file.read(READ_BYTES)):
            frame, record = decompressor.decompressobj(), []
            if len(rest) < 4:
                rest += file.read(READ_BYTES)
            if not rest.startswith(RECORD_FRAME):
                raise WarcError(f"{path}: no record frame: {rest[:8]!r}")
            while True:
                record.append(frame.decompress(rest))
                if frame.eof:
                    rest = frame.unused_data
                    break
                if not (rest := file.read(READ_BYTES)):
                    raise WarcError(f"{path}: a record is cut off")
            yield b"".join(record)


def write_archives(pages: DataFrame, folder: str, date: str, page: str = "html", url: str = "url", page_id: str = "page_id", least_bytes: int = 100) -> DataFrame:
    """Write a record per row to archives in ``folder``; returns a stored table
    of ``path`` and ``records``.

    Of equal payloads of ``least_bytes`` or more, the row with the smallest id
    is the response and others revisit it; rows that share that id are all
    responses. A null page has an empty payload; where all ids of a payload are
    null, all are responses. ``date`` is the records' WARC-Date. Archives of
    failed tasks are not in the table.
    """
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), F.encode(F.coalesce(F.col(page), F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    copied = F.octet_length("payload") >= least_bytes
    first = rows.where(copied).groupBy("digest").agg(F.count("*").alias("n"), F.min("page_id").alias("first")).where("n > 1").drop("n")
    refers = F.when(copied & ~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    rows = rows.join(first.hint("shuffle_hash"), "digest", "left").select("page_id", "url", "payload", "digest", refers.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, archive = [], None
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "digest", "refers_to"))):
                archive = archive or ArchiveWriter(folder)
                archive.add(encode_record(*row, date))
                if archive.size >= ARCHIVE_BYTES:
                    done.append(archive.close())
                    archive = None
        if archive:
            done.append(archive.close())
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())], ["path", "records"])

    return stage(rows.mapInArrow(write, "path string, records bigint"), "archives")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the archives in column ``path``, with the columns of
    RECORD. Every header, length and digest is checked; a broken archive or
    record fails the job with WarcError. Without ``payloads`` they are null."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
        names = [part.split()[0] for part in RECORD.split(", ")]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, size = [], 0
                for record in read_archive(path):
                    row = decode_record(record)
                    rows.append(row if payloads else (*row[:-1], None))
                    size += len(record) if payloads else 200
                    if size >= ARCHIVE_BYTES // 4:
                        yield batch_of(rows)
                        rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    paths = archives.select("path")
    return paths.repartition(max(1, paths.count()), "path").mapInArrow(read, RECORD)


def archive_folder(spark: SparkSession) -> str:
    """A new folder for archives under the shared checkpoint folder, as an address."""
    path = run_path(spark, "archives")
    return path if re.match(r"\w[\w+.-]*:", path) else f"file://{path}"
