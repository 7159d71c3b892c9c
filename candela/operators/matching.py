"""Literal substring joins: every (text row, needle row) pair where the needle
occurs as plain text in one of the row's text columns.

This is a theta join, so Spark cannot hash-partition it on the condition.  It becomes
an equi-join on groups of three neighbouring bytes.  A needle can occur only in texts that
hold all of its groups, so it is indexed under the one that the fewest texts hold, and
texts look their groups up in this index.  There are 2^24 groups at most, so tasks get
those that any needle has as a set of bounded size, and other groups are never sent.  A digest
stands for each text until the pairs are found.  Then these are tested literally.

A needle of one or two bytes is a group by itself.  An empty needle matches nothing.
"""

from __future__ import annotations

from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.functions.text import literal_contains
from candela.session import materialize

#: Bytes of text whose groups are found at once.  The groups need about a hundred times as much memory.
SLICE_BYTES = 1 << 19


def contains_any(text_cols: list[str], needle: str) -> Column:
    """True when the needle occurs literally in any of ``text_cols``."""
    return reduce(lambda a, b: a | b,
                  [F.coalesce(literal_contains(F.col(c), F.col(needle)), F.lit(False))
                   for c in text_cols])


def byte_groups(texts: pa.Array, sizes: tuple[int, ...], wanted: np.ndarray | None = None) -> pa.Array:
    """Per text, its distinct groups of as many neighbouring bytes as ``sizes`` name, as numbers.

    A group's number is its bytes behind a leading 1.  ``wanted`` tells by number which to keep.
    """
    column = texts.cast(pa.large_string()).fill_null("")
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    letters = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]].astype(np.int64)
    offsets, found = offsets - offsets[0], []
    for size in sizes:
        codes = np.ones(max(0, len(letters) - size + 1), np.int64)
        for k in range(size):
            codes = codes << 8 | letters[k:k + len(codes)]
        at = np.arange(len(codes)) if wanted is None else np.flatnonzero(wanted[codes])
        rows = np.searchsorted(offsets, at, "right") - 1
        inside = at + size <= offsets[rows + 1]
        found.append(rows[inside] << 25 | codes[at[inside]])
    pairs = np.unique(np.concatenate(found))
    cuts = np.searchsorted(pairs, np.arange(len(column) + 1) << 25)
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array((pairs & (1 << 25) - 1).astype(np.int32)))


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> list[pa.Array]:
    """``texts`` in order, cut between texts into slices of about ``size`` bytes."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), len(texts)]
    return [texts.slice(a, b - a) for a, b in pairwise(cuts)]


def substring_pairs(texts: DataFrame, text_cols: list[str], needles: DataFrame, needle: str) -> DataFrame:
    """Rows of ``texts`` joined with the rows of ``needles`` whose ``needle``
    column occurs in one of ``text_cols``."""
    @F.arrow_udf("array<int>")
    def own_groups(column: pa.Array) -> pa.Array:
        lengths = np.array([len((n or "").encode()) for n in column.to_pylist()])
        groups = [byte_groups(column, (size,)).to_pylist() for size in (1, 2, 3)]
        return pa.array([groups[min(n, 3) - 1][k] if n else [] for k, n in enumerate(lengths)], pa.list_(pa.int32()))

    needles = needles.filter(F.length(needle) > 0)
    groups = needles.select(F.col(needle).alias("_sought")).distinct().withColumn("_group", F.explode(own_groups("_sought")))
    wanted = np.zeros(1 << 25, bool)
    wanted[groups.select("_group").distinct().toArrow()["_group"].to_numpy()] = True
    packed = np.packbits(wanted)

    @F.arrow_udf("array<int>")
    def held_groups(column: pa.Array) -> pa.Array:
        known = np.unpackbits(packed).view(bool)
        return pa.concat_arrays([byte_groups(part, (1, 2, 3), known) for part in slices(column)])

    # The separator keeps groups from spanning two columns.
    haystack = F.concat_ws("\u0000", *text_cols)
    keyed = texts.withColumn("_digest", F.md5(haystack.cast("binary")))
    held = materialize(keyed.select("_digest", F.explode(held_groups(haystack)).alias("_group")), "text-groups")
    counts = held.groupBy("_group").agg(F.count("*").alias("_texts"))
    index = groups.join(counts, "_group").groupBy("_sought").agg(F.min_by("_group", F.struct("_texts", "_group")).alias("_group"))
    found = held.join(index, "_group").select("_digest", "_sought").distinct()
    return (keyed.join(found, "_digest").join(needles, F.col("_sought") == F.col(needle)).drop("_digest", "_sought")
            .filter(contains_any(text_cols, needle)))
