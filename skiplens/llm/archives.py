"""Zstandard-compressed WARC archives: write pages to them and read them back.

An archive starts with a skippable frame that holds the compression dictionary,
followed by one frame per record, so that a reader can start at any record.
Pages with equal content are stored once; the others are ``revisit`` records
that point to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skiplens.llm.tasks import written
from skiplens.session import new_run_folder

#: Marks the skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: First bytes of an ordinary frame, for dictionaries that are themselves compressed.
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
#: Pages that the dictionary is trained on, the characters used of each, and its size in bytes.
SAMPLE_PAGES, SAMPLE_CHARS, DICTIONARY_BYTES = 200, 8192, 65536
LEVEL = 3
READ_BYTES = 1 << 16
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = ("page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, "
                 "refers_to bigint, payload binary")


class ArchiveError(ValueError):
    """An archive or record that breaks the format."""


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def open_folder(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """File system and inner path of a folder given as a plain path or URI, also under the names that Hadoop gives S3."""
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "file:///", path)))


def record_bytes(page_id: int | None, url: str | None, payload: bytes, original: int | None, revisit: bool, date: str) -> bytes:
    """One WARC record around an HTTP response; a revisit leaves out the payload."""
    name = "none" if page_id is None else page_id
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{name}")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{name}>",
               f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
               "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        headers += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{original}>"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(raw: bytes) -> tuple[str, dict[str, str]]:
    first, *lines = raw.decode("utf-8", "replace").split("\r\n")
    return first, {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _page(name: str) -> int | None:
    if not (found := re.fullmatch(r"<urn:page:(-?\d+|none)>", name)):
        raise ArchiveError(f"unknown record id {name!r}")
    return None if found[1] == "none" else int(found[1])


def parse_record(record: bytes) -> tuple:
    """Check one record's headers, lengths and digest; return it as a row of ``RECORD_SCHEMA``."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, headers = _headers(head)
    missing = [h for h in ("warc-type", "warc-record-id", "warc-date", "content-length") if not headers.get(h)]
    if not gap or not re.fullmatch(r"WARC/1\.[01]", version) or missing:
        raise ArchiveError(f"bad record head: {version[:20]!r}, missing {missing}")
    size = int(headers["content-length"])
    if rest[size:] != b"\r\n\r\n":
        raise ArchiveError(f"record {headers['warc-record-id']} does not have the {size} bytes it announces")
    http, gap, payload = rest[:size].partition(b"\r\n\r\n")
    length = int(_headers(http)[1].get("content-length", -1))
    kind, digest = headers["warc-type"], headers.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind == "response" and (length != len(payload) or digest != payload_digest(payload)):
        raise ArchiveError(f"payload of {headers['warc-record-id']} does not match its length or digest")
    original = _page(headers["warc-refers-to"]) if kind == "revisit" else None
    return (_page(headers["warc-record-id"]), headers.get("warc-target-uri"), length, digest, kind, original,
            payload if kind == "response" else None)


def dictionary_frame(dictionary: bytes) -> bytes:
    return struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary if dictionary else b""


def read_archive(file) -> Iterator[bytes]:
    """The decompressed records of an archive, one frame at a time, from an open binary file."""
    data, decoder = file.read(READ_BYTES), zstandard.ZstdDecompressor()
    while len(data) < 8 and (more := file.read(READ_BYTES)):
        data += more
    if len(data) >= 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_FRAME:
        size = struct.unpack("<I", data[4:8])[0]
        while len(data) < 8 + size:
            if not (more := file.read(READ_BYTES)):
                raise ArchiveError("the dictionary frame is cut off")
            data += more
        dictionary, data = data[8:8 + size], data[8 + size:]
        if dictionary[:4] == FRAME_MAGIC:
            dictionary = decoder.decompressobj().decompress(dictionary)
        decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    while data or (data := file.read(READ_BYTES)):
        frame, parts = decoder.decompressobj(), []
        while not frame.eof:
            if not data and not (data := file.read(READ_BYTES)):
                raise ArchiveError("the last record is cut off")
            parts.append(frame.decompress(data))
            data = frame.unused_data
        yield b"".join(parts)


def train_dictionary(pages: DataFrame) -> bytes:
    """A compression dictionary from the starts of at most ``SAMPLE_PAGES`` pages; empty if they are too few."""
    sample = pages.where(F.length("html") > 0).select(F.substring("html", 1, SAMPLE_CHARS)).limit(SAMPLE_PAGES).collect()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [row[0].encode() for row in sample]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write pages (page_id, url, html) to archives in ``folder``, one per task; return their paths and sizes.

    ``folder`` must be new and reachable by all executors.  Null html reads as
    empty.  Of pages with equal html, those with the smallest page_id are
    responses (more than one row only if the id itself is repeated) and the
    others revisit them; rows without page_id come last.  Only files that the
    returned table lists belong to the result: a task that ran twice leaves
    another file, which is ignored.
    """
    marked = pages.select("page_id", F.col("url").cast("string").alias("url"), F.coalesce("html", F.lit("")).alias("html")
                          ).withColumn("digest", F.sha1(F.col("html").cast("binary")))
    repeated = marked.groupBy("digest").agg(F.min("page_id").alias("original"), F.count(F.lit(1)).alias("rows")).where(
        "rows > 1 and original is not null").drop("rows")
    linked = marked.join(repeated, "digest", "left").drop("digest")
    dictionary = train_dictionary(pages)
    system, inner = open_folder(folder)
    system.create_dir(inner)

    def write(batches):
        files, inside = open_folder(folder)
        task = TaskContext.get()
        path = f"{inside}/pages-{task.partitionId():05d}-{uuid.uuid4().hex[:12]}.warc.zst"
        trained = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
        packer, file, records = zstandard.ZstdCompressor(level=LEVEL, **trained), None, 0
        for batch in batches:
            for page_id, url, html, original in zip(*[c for c in batch.columns]):
                page_id, original = page_id.as_py(), original.as_py()
                if file is None:
                    file = files.open_output_stream(path)
                    file.write(dictionary_frame(dictionary))
                revisit = original is not None and original != page_id
                payload = html.as_py().encode("utf-8", "replace")
                file.write(packer.compress(record_bytes(page_id, url.as_py(), payload, original, revisit, date)))
                records += 1
        if file is not None:
            size = file.tell()
            file.close()
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([records]), pa.array([size])],
                                             names=["path", "records", "bytes"])

    return written(linked.select("page_id", "url", "html", "original").mapInArrow(write, "path string, records bigint, bytes bigint"),
                   "archive-list")


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Read the archives that ``archives`` lists (column path): one row per record, as in ``RECORD_SCHEMA``.

    Raises ``ArchiveError`` on damaged records.  ``payloads=False`` leaves out
    the content after checking it.
    """
    def read(batches):
        files, _ = open_folder(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, held = [], 0
                with files.open_input_stream(path) as file:
                    for record in read_archive(file):
                        row = parse_record(record)
                        rows.append(row if payloads else (*row[:6], None))
                        held += len(record) if payloads else 200
                        if held > 4 << 20:
                            yield _record_batch(rows)
                            rows, held = [], 0
                if rows:
                    yield _record_batch(rows)

    tasks = max(archives.count(), 1)
    return archives.select("path").repartition(tasks, "path").mapInArrow(read, RECORD_SCHEMA)


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*rows), kinds)], names=names)


def run_archive_pages(spark, sf_dir: str) -> DataFrame:
    """Archive the stored pages and list what the archives hold."""
    folder = new_run_folder(spark, "archives")
    archives = write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    return read_archives(archives, folder, payloads=False).drop("url", "payload")
