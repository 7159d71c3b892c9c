"""Token files: every document's ids in ascending document order, in packed blocks.

Texts are dealt to tasks by ranges of their document id, encoded there, and
written by Spark as files of segments.  A segment holds whole documents: their
ids and lengths, then all their tokens as patched frame-of-reference blocks.
Only one segment at a time is in a task's memory.

Segment layout, little-endian: ``TOKF``, document count (u32), count of leading
documents without an id (u32), size of the packed blocks (u64), document ids
(i64 each), token counts (u32 each), the blocks, and a line feed.

A null text counts as empty and holds just the end id.  Documents without an id
come first; rows that share an id stand together, in the order of their texts.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.llm.bpe_trie import byte_letters
from candela.llm.frames import decode_frames, encode_frames

MAGIC = b"TOKF"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(2)
def byte_encoder(source: str) -> tiktoken.Encoding:
    """The encoding of a byte-level BPE file, given as its JSON text.

    Its merges stand in the order of their ids, so ids serve as merge ranks.
    """
    spec = json.loads(source)
    codes = {letter: byte for byte, letter in byte_letters().items()}
    ranks = {bytes(codes[x] for x in token): k for token, k in spec["model"]["vocab"].items()}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={t["content"]: t["id"] for t in spec["added_tokens"]})


def _segment(ids: list[int | None], tokens: list[np.ndarray]) -> bytes:
    blocks = encode_frames(np.concatenate(tokens))
    return b"".join([MAGIC, np.array([len(ids), sum(i is None for i in ids)], "<u4").tobytes(),
                     np.array([len(blocks)], "<u8").tobytes(), np.array([i or 0 for i in ids], "<i8").tobytes(),
                     np.array([len(t) for t in tokens], "<u4").tobytes(), blocks])


def write_token_files(docs: DataFrame, path: str, source: str, end_id: int = 0, doc_id: str = "doc_id",
                      text: str = "text", segment_ids: int = 1 << 20) -> None:
    """Encode whole texts, end each with ``end_id`` and write them under ``path``."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, ids, tokens, held = byte_encoder(source), [], [], 0
        row = lambda: pa.RecordBatch.from_arrays([pa.array([_segment(ids, tokens)], pa.large_binary())], ["segment"])
        for batch in batches:
            for i, t in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = encoder.encode_to_numpy(t.as_py() or "", allowed_special="all")
                ids.append(i)
                tokens.append(np.append(found, np.uint32(end_id)))
                held += len(tokens[-1])
                if held >= segment_ids:
                    yield row()
                    ids, tokens, held = [], [], 0
        if ids:
            yield row()

    (docs.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id", "text")
     .mapInArrow(encode, "segment binary").select(F.col("segment").cast("string"))
     .write.option("lineSep", "\n").text(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document of the files: ``file``, ``doc_id``, ``start`` (ids before it in
    its file), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                data, at, start = memoryview(content.as_buffer()), 0, 0
                while at < len(data):
                    if data[at:at + 4] != MAGIC:
                        raise ValueError(f"{name} is damaged at byte {at}")
                    n, unknown = np.frombuffer(data, "<u4", 2, at + 4).tolist()
                    size = int(np.frombuffer(data, "<u8", 1, at + 12)[0])
                    at += 20
                    ids, counts = np.frombuffer(data, "<i8", n, at), np.frombuffer(data, "<u4", n, at + 8 * n)
                    at += 12 * n
                    tokens = decode_frames(data[at:at + size]).astype("<u4", copy=False)
                    at += size + 1
                    ends = np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))
                    packed = pa.Array.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(4 * ends), pa.py_buffer(tokens)])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * n), pa.array(ids, mask=np.arange(n) < unknown), pa.array(start + ends[:-1]),
                         pa.array(counts.astype(np.int64)), packed.cast(pa.binary())], ["file", "doc_id", "start", "n_tokens", "ids"])
                    start += int(ends[-1])

    return (spark.read.format("binaryFile").load(path).select("path", "content")
            .mapInArrow(decode, "file string, doc_id bigint, start bigint, n_tokens bigint, ids binary"))


def starts_overall(rows: DataFrame) -> DataFrame:
    """``rows`` (with ``file``, ``doc_id``, ``start`` and ``n_tokens``) with starts that
    count the ids of all files.  Only a row for each file is ordered in one task."""
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("held"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    before = Window.orderBy(F.asc_nulls_first("last"), F.asc_nulls_first("first"), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("earlier"))
    return rows.join(files, "file").withColumn("start", F.col("start") + F.col("earlier")).drop("earlier")
