"""WARC archives whose records are compressed one by one with a shared dictionary.

Each archive is a valid ``.warc.zst`` file: a skippable frame with a Zstandard
dictionary built from the archive's own records, then a frame for each record.
Spark's writer commits the files, so lost tasks leave no half archive; an empty
skippable frame stands between records.

Records with equal payloads are stored once: the one with the largest id keeps
the payload and the others revisit it.  A null payload counts as empty, a null
address is left out, and every row gives one record, repeated rows included.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: An empty skippable frame, in characters of one byte each.
BETWEEN = "P*M\x18\0\0\0\0"
DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PAGE = "urn:page:"


def mark_revisits(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 1000) -> DataFrame:
    """Archive records of the pages: ``id``, ``url``, ``payload``, ``digest`` (hex SHA-1)
    and ``refers_to``, which is null for records that keep their payload."""
    records = pages.select(F.col(page_id).cast("bigint").alias("id"), F.col(url).cast("string").alias("url"),
                           F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload")).withColumn("digest", F.sha1("payload"))
    keepers = (records.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
               .agg(F.max("id").alias("keeper"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return (records.join(keepers, "digest", "left")
            .select("id", "url", "payload", "digest", F.when(~F.col("id").eqNullSafe(F.col("keeper")), F.col("keeper")).alias("refers_to")))


def _record(id_: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    revisit = refers_to is not None
    block = HTTP if revisit else HTTP + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{PAGE}{'' if id_ is None else id_}>",
        f"WARC-Date: {date}", "Content-Type: application/http;msgtype=response",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}", f"X-Payload-Length: {len(payload)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if revisit:
        head += [f"WARC-Refers-To: <{PAGE}{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(samples: list[bytes], size: int = 1 << 16) -> zstandard.ZstdCompressionDict:
    """A trained dictionary, or the samples themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples, k=512, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(samples)[-size:].rjust(8, b"\0"), dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_archives(records: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", sample_bytes: int = 1 << 21, level: int = 3) -> None:
    """Write records as :func:`mark_revisits` gives them, one archive for each task.

    The dictionary learns from the first ``sample_bytes`` of an archive's records.
    """
    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = lambda frames: pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])
        all_ = (_record(*r.values(), date) for b in batches for r in b.to_pylist())
        samples, held = [], 0
        for record in all_:
            samples.append(record)
            held += len(record)
            if held >= sample_bytes:
                break
        if not samples:
            return
        dictionary = build_dictionary(samples)
        raw = dictionary.as_bytes()
        yield rows([DICTIONARY_MAGIC + struct.pack("<I", len(raw)) + raw])
        packer = zstandard.ZstdCompressor(level=level, dict_data=dictionary)
        yield rows([packer.compress(r) for r in samples])
        del samples
        frames, held = [], 0
        for record in all_:
            frames.append(packer.compress(record))
            held += len(frames[-1])
            if held >= sample_bytes:
                yield rows(frames)
                frames, held = [], 0
        yield rows(frames)

    (records.select("id", "url", "payload", "digest", "refers_to").mapInArrow(compress, "frame binary")
     .select(F.col("frame").cast("string")).write.option("lineSep", BETWEEN).text(path))


def _parse(content: memoryview) -> Iterator[dict]:
    """The records of one archive, decompressed as a stream."""
    if not len(content):
        return
    if content[:4] != DICTIONARY_MAGIC:
        raise ValueError("the archive has no dictionary")
    end = 8 + struct.unpack("<I", content[4:8])[0]
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content[8:end]))
    stream = io.BufferedReader(unpacker.stream_reader(content[end:], read_across_frames=True), 1 << 16)
    while line := stream.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"no record starts with {line[:40]!r}")
        head = {}
        while (line := stream.readline()) != b"\r\n":
            name, _, value = line.decode().rstrip("\r\n").partition(": ")
            head[name] = value
        block = stream.read(int(head["Content-Length"]))
        stream.read(4)
        page = lambda name: int(x) if (x := head.get(name, "")[1 + len(PAGE):-1]) else None
        digest = base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        payload = None if head["WARC-Type"] == "revisit" else block.partition(b"\r\n\r\n")[2]
        if payload is not None and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"record {head['WARC-Record-ID']} is damaged")
        yield {"id": page("WARC-Record-ID"), "url": head.get("WARC-Target-URI"), "type": head["WARC-Type"], "digest": digest,
               "payload_bytes": int(head["X-Payload-Length"]), "refers_to": page("WARC-Refers-To"), "payload": payload}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``; those that revisit another have no payload."""
    schema = pa.schema([("id", pa.int64()), ("url", pa.string()), ("type", pa.string()), ("digest", pa.string()),
                        ("payload_bytes", pa.int64()), ("refers_to", pa.int64()), ("payload", pa.binary())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for record in _parse(memoryview(content.as_buffer())):
                    rows.append(record)
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    return (spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        parse, "id bigint, url string, type string, digest string, payload_bytes bigint, refers_to bigint, payload binary"))
