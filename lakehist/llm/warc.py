"""Web archives (WARC) compressed with Zstandard and a dictionary of their own.

An archive begins with a skippable frame that holds the dictionary; every
record is one more frame.  Tasks write archives of a bounded size through the
file system of the target path, and list what they have written, so that files
of a task that was lost and run again are not read.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehist.llm.storage import stored
from lakehist.llm.words import slices

DICTIONARY_MAGIC = 0x184D2A5D
ARCHIVE_BYTES = 16 << 20
# Payloads below this size are always stored in full.
REVISIT_FROM = 1_000
DICTIONARY_BYTES = 16 << 10
_CHUNK = 32 << 10


def _record(page: str, url: str, digest: str, body: bytes, refers_to: str | None, date: str) -> bytes:
    """One record: a stored response, or a revisit that holds the response's headers only."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(body)
    block = http if refers_to is not None else http + body
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page}>", "WARC-Date": date,
              "WARC-Target-URI": re.sub(r"\s", "%20", url), "WARC-Payload-Digest": f"sha1:{digest}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def pack_archive(records: list[bytes]) -> bytes:
    """Compress records into one archive; few or tiny records need no dictionary."""
    import zstandard

    samples = [r[:8_192] for r in records[::max(1, len(records) // 200)]]
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        dictionary = None
    packer = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
    head = b"" if dictionary is None else struct.pack("<II", DICTIONARY_MAGIC, len(dictionary.as_bytes())) + dictionary.as_bytes()
    return head + b"".join(packer.compress(r) for r in records)


def frames(archive: bytes) -> Iterator[bytes]:
    """The records of an archive, one from each frame, after loading its dictionary."""
    import zstandard

    view, at, dictionary = memoryview(archive), 0, None
    if len(view) >= 8 and struct.unpack_from("<I", view)[0] == DICTIONARY_MAGIC:
        size = struct.unpack_from("<I", view, 4)[0]
        dictionary, at = zstandard.ZstdCompressionDict(view[8:8 + size].tobytes()), 8 + size
    reader = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
    while at < len(view):
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if at >= len(view):
                raise ValueError("the archive ends within a record")
            chunk = view[at:at + _CHUNK]
            parts.append(frame.decompress(chunk))
            at += len(chunk) - len(frame.unused_data)
        yield b"".join(parts)


def parse_record(record: bytes) -> dict:
    """Fields of a record after checking its version, lengths and digest; ValueError if one is wrong."""
    head, found, rest = record.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
    if not found or not lines[0].startswith("WARC/1."):
        raise ValueError("a record does not start with a WARC header")
    size = int(fields["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"record {fields['warc-record-id']} has a wrong length")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    length = int(re.search(rb"(?i)\r\nContent-Length: *(\d+)", http)[1])
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if fields["warc-type"] == "response" and (len(payload) != length or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"record {fields['warc-record-id']} has a wrong payload")
    page = lambda name: fields[name].removeprefix("<urn:page:").removesuffix(">") if name in fields else None
    return {"page": page("warc-record-id"), "url": fields["warc-target-uri"], "record_type": fields["warc-type"], "refers_to": page("warc-refers-to"),
            "payload_digest": digest, "payload_bytes": length, "payload": payload if fields["warc-type"] == "response" else None}


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html", date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page under ``folder`` and return the archives' names and record counts.

    Of equal payloads of at least 1,000 bytes only that with the largest page
    id is stored; the others refer to it.  Null html is an empty payload, a
    null url an empty one; repeated rows give a record each.
    """
    body = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(page_id).alias("page"), F.coalesce(F.col(url), F.lit("")).alias("url"), body.alias("html"), F.sha1(body.cast("binary")).alias("digest"))
    copies = (rows.where(F.octet_length("html") >= REVISIT_FROM).groupBy("digest").agg(F.max("page").alias("stored"), F.count("*").alias("n"))
              .where("n > 1").select("digest", "stored"))
    rows = rows.join(copies, "digest", "left").withColumn("refers_to", F.when(F.col("stored") != F.col("page"), F.col("stored")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        for batch in slices(batches, "html", ARCHIVE_BYTES):
            columns = [batch.column(c).to_pylist() for c in ("page", "url", "digest", "html", "refers_to")]
            records = [_record(str(p), u, d, h.encode(), None if r is None else str(r), date) for p, u, d, h, r in zip(*columns)]
            name = f"pages-{uuid.uuid4().hex}.warc.zst"
            with system.open_output_stream(f"{path}/{name}", compression=None) as out:
                out.write(pack_archive(records))
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([len(records)], pa.int64())], names=["name", "records"])

    columns = rows.select(F.col("page").cast("string"), "url", "digest", "html", F.col("refers_to").cast("string"))
    return stored(columns.mapInArrow(write, "name string, records long"), "archives")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """All records of the listed archives: page, url, record_type, refers_to, payload_digest, payload_bytes and payload.

    A record with a bad header, length or digest stops the job.
    """
    spark = archives.sparkSession
    schema = "page string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary"
    if archives.isEmpty():
        return spark.createDataFrame([], schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                found = []
                for record in frames(archive.as_buffer()):
                    found.append(parse_record(record))
                    if len(found) == 500:
                        yield pa.RecordBatch.from_pylist(found, made)
                        found = []
                yield pa.RecordBatch.from_pylist(found, made)

    made = pa.schema([(n, {"payload_bytes": pa.int64(), "payload": pa.binary()}.get(n, pa.string())) for n in
                      ("page", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload")])
    files = spark.read.format("binaryFile").load(folder).withColumn("name", F.element_at(F.split("path", "/"), -1))
    return files.join(archives.select("name"), "name", "left_semi").select("content").mapInArrow(read, schema)
