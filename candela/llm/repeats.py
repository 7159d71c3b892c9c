"""Remove passages that stand earlier in the corpus, by bucketed sorting of suffixes.

A passage repeats if its first 100 bytes (``size``) equal those of an earlier
suffix.  Sorting every suffix would take many times the corpus's size, so a cover
sample of suffixes is ranked first: each suffix of 100 bytes holds one sampled
position, the one with the least hashed code among its 32-byte strings.  Equal
suffixes are sampled alike.  Neighbours that share a sampled position form a run,
and one record settles a whole run where its common bytes are unique, or where all
its bytes stand earlier.  Runs that this leaves open are cut into shorter ones
for the next pass, down to single suffixes.

Each pass deals its records to buckets by hashed code and sorts one bucket at a
time, which bounds memory.  Each task first settles repeats among its own texts,
so a passage that very many documents share reaches its bucket once for each task.

"Earlier" means a smaller document id, or an earlier start in the same document.
A null text counts as empty, a null id comes first, and rows that agree in id and
text count as one document whose result they share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.llm.storage import stored
from candela.llm.textbytes import CODES, PIECE, mix, text_bytes, windows, word_hashes

SAMPLE = 32
BUCKET_BYTES = 8 << 20
FIELDS = {"code": "<u8", "rest": "<u8", "doc": "<i8", "twin": "<i8", "at": "<i4", "n": "<i2", "lead": "<i2"}
MARKS = "doc bigint, twin bigint, at int, n int, lead int, repeated boolean"
#: Suffixes in a run of each later pass.
SHORTER = (16, 4, 1)
OTHER_CODES = mix(CODES)


def sampled_runs(text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of suffixes that share a sampled position: the first suffix, their number,
    and how far the sampled position is ahead of the first."""
    codes, width = windows(text, SAMPLE), size - SAMPLE + 1
    if len(codes) < width:
        return (np.zeros(0, np.int64),) * 3
    places = np.uint64((1 << 24) - 1)
    least, reach = (codes & ~places) | np.arange(len(codes), dtype=np.uint64), 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if width > reach:
        least = np.minimum(least[:reach - width], least[width - reach:])
    place = (least & places).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
    return first, np.diff(np.append(first, len(place))), place[first] - first


def run_records(text: np.ndarray, at: np.ndarray, n: np.ndarray, lead: np.ndarray, step: int, size: int) -> dict[str, np.ndarray]:
    """Cut runs so that each part has at most ``step`` suffixes, at the same distances
    from the sampled position everywhere.  ``code`` stands for the bytes that all
    suffixes at a part's distances share, ``rest`` for all bytes of the part."""
    most, least = lead // step, (lead - n + 1) // step
    run = np.repeat(np.arange(len(at)), most - least + 1)
    group = most[run] - (np.arange(len(run)) - np.repeat(np.cumsum(most - least + 1) - (most - least + 1), most - least + 1))
    sample = (at + lead)[run]
    ahead = np.minimum(lead[run], group * step + step - 1)
    first, last = sample - ahead, sample - np.maximum((lead - n + 1)[run], group * step)
    core = sample - group * step
    order = np.argsort(core, kind="stable")
    code = np.empty(len(run), np.uint64)
    code[order] = word_hashes(text, core[order], core[order] + size - step + 1, CODES)
    rest = mix(word_hashes(text, first, last + size, OTHER_CODES) + (128 * ahead + last - first).astype(np.uint64))
    return {"code": mix(code + group.astype(np.uint64)), "rest": rest, "at": first, "n": last - first + 1, "lead": ahead}


def settle(rows: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort records by code and place.  Gives the indexes of the first of each kind, of
    those that repeat one, and of first ones whose sample also stands elsewhere."""
    code = rows["code"]
    order = np.argsort(code)
    same = code[order[1:]] == code[order[:-1]]
    several = np.concatenate((same, [False])) | np.concatenate(([False], same))
    alone, shared = order[~several], order[several]
    if not len(shared):
        return alone, shared, shared
    part = {k: v[shared] for k, v in rows.items()}
    order = np.lexsort([part[k] for k in ("at", "twin", "doc", "rest", "code")])
    shared, part = shared[order], {k: v[order] for k, v in part.items()}
    new = lambda *names: np.concatenate(([True], np.any([part[k][1:] != part[k][:-1] for k in names], axis=0)))
    kind, place, sample = new("code", "rest"), new("code", "rest", "doc", "twin", "at"), new("code")
    # A row that is in the table twice has its records twice: they don't repeat each other.
    leader = np.flatnonzero(kind)[np.cumsum(kind) - 1]
    other = np.any([part[k] != part[k][leader] for k in ("doc", "twin", "at")], axis=0)
    kinds = np.bincount(np.cumsum(sample) - 1, kind)[np.cumsum(sample) - 1]
    return np.concatenate((alone, shared[kind])), shared[place & other], shared[kind & (kinds > 1)]


def _table(rows: dict[str, np.ndarray], chosen: np.ndarray, repeated: bool) -> pa.RecordBatch:
    kinds = {"doc": np.int64, "twin": np.int64, "at": np.int32, "n": np.int32, "lead": np.int32}
    columns = [pa.array(rows[k][chosen].astype(kind)) for k, kind in kinds.items()]
    return pa.RecordBatch.from_arrays([*columns, pa.array(np.full(len(chosen), repeated))], [*kinds, "repeated"])


def repeated_places(texts: DataFrame, records_of, buckets: int, most: int = 1 << 20) -> DataFrame:
    """Places of repeated and of undecided records.

    ``records_of`` turns a batch of ``texts`` into arrays named as FIELDS.  Up to
    ``most`` records are settled within a task before they are sent.
    """
    def send(held: list[dict]) -> Iterator[pa.RecordBatch]:
        rows = {k: np.concatenate([h[k] for h in held]) for k in FIELDS}
        first, again, _ = settle(rows)
        parts = [(first, (rows["code"][first] >> np.uint64(20)) % np.uint64(buckets), False),
                 (again, mix(rows["doc"][again].astype(np.uint64)) % np.uint64(buckets), True)]
        for chosen, bucket, done in parts:
            order = np.lexsort((chosen, bucket))
            chosen, bucket = chosen[order], bucket[order]
            cuts = np.concatenate(([0], np.flatnonzero(bucket[1:] != bucket[:-1]) + 1, [len(bucket)])).tolist()
            if len(bucket):
                packed = [[rows[k][chosen[a:z]].astype(kind).tobytes() for a, z in zip(cuts, cuts[1:])] for k, kind in FIELDS.items()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket[cuts[:-1]].astype(np.int32)), pa.array([done] * (len(cuts) - 1)), *(pa.array(p, pa.binary()) for p in packed)],
                    ["bucket", "done", *FIELDS])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            for rows in records_of(batch):
                held.append(rows)
                count += len(rows["code"])
                if count >= most:
                    yield from send(held)
                    held, count = [], 0
        if count:
            yield from send(held)

    def sort_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            parts = {k: batch.column(k) for k in FIELDS}
            for i, done in enumerate(batch.column("done").to_pylist()):
                rows = {k: np.frombuffer(parts[k][i].as_buffer(), kind) for k, kind in FIELDS.items()}
                if done:
                    yield _table(rows, np.arange(len(rows["at"])), True)
                else:
                    held.append(rows)
        if held:
            rows = {k: np.concatenate([h[k] for h in held]) for k in FIELDS}
            _, again, open_ = settle(rows)
            yield _table(rows, again, True)
            yield _table(rows, open_, False)

    sent = texts.mapInArrow(scan, "bucket int, done boolean, " + ", ".join(f"{k} binary" for k in FIELDS))
    return sent.groupBy("bucket").applyInArrow(sort_bucket, MARKS)


def _runs_of(size: int, step: int | None = None):
    """Turn texts into records: of their sampled runs, or of shorter parts of the column ``runs``."""
    def records(batch: pa.RecordBatch) -> Iterator[dict]:
        text, offsets = text_bytes(batch.column("text"))
        docs, twins = (batch.column(k).to_numpy() for k in ("doc", "twin"))
        if step is not None:
            lists = batch.column("runs")
            ends, runs = lists.offsets.to_numpy() - lists.offsets[0].as_py(), lists.flatten()
            runs = {k: runs.field(k).to_numpy().astype(np.int64) for k in ("at", "n", "lead")}
        for i, (start, stop) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            if step is None:
                found = []
                for at in range(0, stop - start - size + 1, PIECE):
                    first, n, lead = sampled_runs(text[start + at:min(stop, start + at + PIECE + size - 1)], size)
                    found.append((first + at, n, lead))
                if not found:
                    continue
                own = [np.concatenate(x) for x in zip(*found)]
            else:
                own = [runs[k][ends[i]:ends[i + 1]] for k in ("at", "n", "lead")]
                order = np.argsort(own[0])
                own = [x[order] for x in own]
            rows = run_records(text[start:stop], *own, step or size - SAMPLE + 1, size)
            yield rows | {"doc": np.full(len(rows["at"]), docs[i]), "twin": np.full(len(rows["at"]), twins[i])}
    return records


def _cut(size: int, whole_characters: bool) -> Column:
    @F.arrow_udf("struct<kept:binary,n_bytes:bigint,n_removed:bigint,n_spans:bigint>")
    def cut(column: pa.Array, runs: pa.Array) -> pa.Array:
        text, offsets = text_bytes(column)
        out = []
        for start, stop, own in zip(offsets[:-1].tolist(), offsets[1:].tolist(), runs.to_pylist()):
            part = text[start:stop]
            if own:
                edge = np.zeros(len(part) + 1, np.int64)
                np.add.at(edge, [r["at"] for r in own], 1)
                np.add.at(edge, [r["at"] + r["n"] + size - 1 for r in own], -1)
                gone = np.cumsum(edge[:-1]) > 0
                if whole_characters:
                    starts = np.flatnonzero((part & 0xC0) != 0x80)
                    gone = np.repeat(np.logical_or.reduceat(gone, starts), np.diff(np.append(starts, len(part))))
                spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
                out.append((part[~gone].tobytes(), len(part), int(gone.sum()), spans))
            else:
                out.append((part.tobytes(), len(part), 0, 0))
        names = ["kept", "n_bytes", "n_removed", "n_spans"]
        return pa.StructArray.from_arrays([pa.array([r[k] for r in out], pa.int64() if k else pa.binary()) for k in range(4)], names)
    return cut


def remove_repeats(docs: DataFrame, size: int = 100, doc_id: str = "doc_id", text: str = "text", into: str = "repeats",
                   whole_characters: bool = False) -> DataFrame:
    """``docs`` with the struct ``into``: the bytes ``kept``, ``n_bytes``, ``n_removed`` and ``n_spans``.

    With ``whole_characters`` a character goes as soon as one of its bytes does, so
    that what is kept is text.
    """
    texts = docs.select(F.coalesce(F.col(doc_id).cast("bigint"), F.lit(-2 ** 63)).alias("doc"),
                        F.xxhash64(F.col(text)).alias("twin"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    held = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + held // BUCKET_BYTES
    grouped = lambda marks: marks.groupBy("doc", "twin").agg(F.collect_list(F.struct("at", "n", "lead")).alias("runs"))
    marks = stored(repeated_places(texts, _runs_of(size), buckets), "repeated-runs")
    found = marks.where("repeated")
    for step in SHORTER:
        open_ = texts.join(grouped(marks.where("not repeated")), ["doc", "twin"])
        marks = stored(repeated_places(open_, _runs_of(size, step), buckets), "repeated-runs")
        found = found.union(marks.where("repeated"))
    found = grouped(found).withColumnsRenamed({"doc": "_doc", "twin": "_twin", "runs": "_runs"})
    return (docs.join(found, (F.coalesce(docs[doc_id].cast("bigint"), F.lit(-2 ** 63)) == F.col("_doc")) & (F.xxhash64(docs[text]) == F.col("_twin")), "left")
            .withColumn(into, _cut(size, whole_characters)(F.col(text), F.col("_runs"))).drop("_doc", "_twin", "_runs"))
