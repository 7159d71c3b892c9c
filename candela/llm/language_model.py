"""Score texts with a weighted backoff automaton of word n-grams.

States are histories of up to two words.  Every n-gram of the training texts is an arc from
the state of its history, with its smoothed log-probability.  A word without an arc
takes the state's failure arc, at its weight, to the state of a history one word
shorter, down to the root, which knows every word.  One walk from left to right carries
the state from word to word and adds up what it passes.

A word's probability after a history is what the history's counts give, as if PRIOR more
words had followed it as they follow the shorter history.  So the probabilities after
each history sum to one, and a failure arc's weight follows from the history's count alone.

The automaton grows with the corpus, so no task holds all of it.  Texts are dealt to
chunks.  A chunk tells the buckets of its n-grams, by hash, how often it holds each one, and
gets back how often all training texts do.  From these it builds the states and arcs
that its own texts can reach, and walks them.  An n-gram that is everywhere is asked for once by
each chunk.  One range of hashes is asked for after the other, and one part of the chunks is
walked after the other, which bounds the disk that this needs.  A very long text is walked in pieces: two words before a piece lead to its state.

Tokens are runs of other than ASCII white space, A-Z lower-cased, and one end token
for each text, which also stands before its first word.  A null text counts as empty.
Every row gives one row.  Words and n-grams go by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.llm.storage import batches_of_bytes, stored
from candela.llm.textbytes import slices, text_bytes, word_hashes, words

ADDED = 0.1
#: Words that the shorter history lends to one of one word and of two.
PRIOR = (100.0, 10.0)
CHUNK_BYTES = 2 << 20
PIECE_TOKENS = 1 << 18
#: Tokens of all texts for each bucket of n-grams, and the ranges of buckets and of chunks.
BUCKET_TOKENS = 1 << 19
RANGES = 4
#: Stands for the log-probability of an n-gram that has no arc.
MISSING = 1.0
END = np.uint64(0x5851F42D4C957F2D)
STEP = np.uint64(0x9E3779B97F4A7C15)
CHUNKS = ("chunk bigint, piece bigint, id binary, twin binary, trained binary, size binary, word binary, token binary, "
          "n_tokens bigint, n_trained bigint")
RESULTS = "id bigint, twin bigint, piece bigint, n_tokens bigint, n_known bigint, base_score double, score double"


class Texts(NamedTuple):
    """Texts as numbers of their different words, each text between two end tokens."""
    size: np.ndarray   # tokens of each text, with those before it
    word: np.ndarray   # hashes of the different words
    token: np.ndarray
    before: int = 1    # tokens of each text that only lead to its first state

    def within(self) -> np.ndarray:
        """Each token's place in its text."""
        return np.arange(len(self.token)) - np.repeat(np.cumsum(self.size) - self.size, self.size)


def numbered(text: np.ndarray, offsets: np.ndarray) -> Texts:
    starts, ends, first = words(text, offsets)
    size = np.diff(first) + 2
    hashes = np.full(int(size.sum()), END)
    hashes[np.arange(len(starts)) + 2 * np.repeat(np.arange(len(size)), np.diff(first)) + 1] = word_hashes(text, starts, ends)
    word, token = np.unique(hashes, return_inverse=True)
    return Texts(size, word, token.astype(np.uint32))


def pieces(texts: Texts, most: int) -> Iterator[Texts]:
    """Cut one text into pieces of at most ``most`` tokens, beside the two before each."""
    yield texts if len(texts.token) <= most + 1 else _piece(texts, 0, most + 1, 1)
    for at in range(most + 1, len(texts.token), most):
        yield _piece(texts, at - 2, at + most, 2)


def _piece(texts: Texts, start: int, stop: int, before: int) -> Texts:
    used, token = np.unique(texts.token[start:stop], return_inverse=True)
    return Texts(np.array([len(token)]), texts.word[used], token.astype(np.uint32), before)


def gram_keys(texts: Texts) -> list[np.ndarray]:
    """Hashes of the one, two and three words that end at each token; odd for single words,
    and 0 where the text has fewer words so far."""
    hashes, within = texts.word[texts.token], texts.within()
    keys, key = [hashes | np.uint64(1)], hashes
    for length in (2, 3):
        key = np.append(key[:1], key[:-1]) * STEP + hashes
        keys.append(np.where(within >= length - 1, key & ~np.uint64(1), np.uint64(0)))
    return keys


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets are equal ranges of hashes, so keys in order are in the order of their buckets."""
    return (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)


def counted_grams(texts: Texts, trained: np.ndarray, first: int, last: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The different n-grams in some buckets, and how often they stand in texts that are ``trained``."""
    learned, keys, counted = np.repeat(trained, texts.size) & (texts.within() >= texts.before), [], []
    for key in gram_keys(texts):
        bucket = bucket_of(key, buckets)
        own = (key > 0) & (bucket >= first) & (bucket < last)
        keys.append(key[own])
        counted.append(learned[own])
    distinct, number = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(number, np.concatenate(counted), len(distinct)).astype(np.int64)


class Automaton:
    """The states that texts run through, and the arcs between them.

    ``n`` has the training counts of the texts' different n-grams, by ascending hash.  An
    n-gram's arc leads from the state of its history to that of its last two words.  So at each token
    there is one arc at most from a state of no, one or two words.
    """

    def __init__(self, texts: Texts, n: np.ndarray, scale: float) -> None:
        keys = gram_keys(texts)
        _, number = np.unique(np.concatenate(keys), return_inverse=True)
        # Number 0 is that of the missing n-grams; there is at least one.
        self.counts = [np.append(0, n)[part] for part in np.split(number, 3)]
        one = self.counts[0]
        chance = (one + ADDED) / scale
        self.base = np.log10(chance)
        arcs, leave = [self.base], [np.zeros(len(one))]
        for prior, history, count in zip(PRIOR, self.counts, self.counts[1:]):
            seen = np.append(0, history[:-1])
            chance = (count + prior * chance) / (seen + prior)
            arcs.append(np.where(count > 0, np.log10(chance), MISSING))
            leave.append(np.log10(prior / (seen + prior)))
        self.arcs, self.leave, self.known = arcs, leave, one > 0

    def walk(self, start: int, stop: int, state: int = 0) -> tuple[int, float]:
        """Read tokens from left to right: the words of the last state, and the log10 probability."""
        arcs, leave, (known,) = ([values[start:stop].tolist() for values in part] for part in (self.arcs, self.leave, [self.known]))
        total = 0.0
        for at in range(stop - start):
            arc = arcs[state][at]
            while arc == MISSING:
                total += leave[state][at]
                state -= 1
                arc = arcs[state][at]
            total += arc
            state = (state + 1 if state < 2 else 2) if known[at] else 0
        return state, total


def _blob(values: np.ndarray) -> bytes:
    return values.astype(np.min_scalar_type(int(values.max(initial=0)))).tobytes()


def _counts(blob: bytes, size: int) -> np.ndarray:
    return np.frombuffer(blob, f"u{len(blob) // size}").astype(np.int64)


def _chunks(texts: DataFrame) -> DataFrame:
    """Texts (``id``, ``twin``, ``trained``, ``text``) as one row for some megabytes of them."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            text, offsets = text_bytes(batch.column("text"))
            marks = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "twin", "trained")]
            for a, z in slices(offsets, CHUNK_BYTES):
                whole, own = numbered(text[offsets[a]:offsets[z]], offsets[a:z + 1] - offsets[a]), [m[a:z] for m in marks]
                for piece, found in enumerate(pieces(whole, PIECE_TOKENS) if z - a == 1 else [whole]):
                    size = found.size - found.before
                    blobs = zip(("id", "twin", "trained", "size", "word", "token"), (*own, *found[:3]))
                    yield pa.RecordBatch.from_pydict({"chunk": [chunk], "piece": [piece]} | {k: [v.tobytes()] for k, v in blobs}
                                                     | {"n_tokens": [int(size.sum())], "n_trained": [int(size[own[2]].sum())]})
                    chunk += 1

    return texts.mapInArrow(deal, CHUNKS)


def _texts(row: dict) -> tuple[Texts, np.ndarray]:
    kinds = {"size": np.int64, "word": np.uint64, "token": np.uint32}
    return Texts(*[np.frombuffer(row[k], kind) for k, kind in kinds.items()], 2 if row["piece"] else 1), np.frombuffer(row["trained"], bool)


def _corpus_counts(chunks: DataFrame, first: int, last: int, buckets: int) -> DataFrame:
    """For each chunk and bucket, the counts ``n`` of the chunk's n-grams in all training texts,
    and once for each bucket its different training words, ``n_words``."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1).to_pylist()[0]
                keys, n = counted_grams(*_texts(row), first, last, buckets)
                at = np.searchsorted(bucket_of(keys, buckets), np.arange(first, last + 1)).tolist()
                parts = [(b, a, z) for b, a, z in zip(range(first, last), at, at[1:]) if a < z]
                yield pa.RecordBatch.from_pydict({"chunk": pa.array([row["chunk"]] * len(parts), pa.int64()), "bucket": pa.array([b for b, _, _ in parts], pa.int64()),
                                                  "key": pa.array([keys[a:z].tobytes() for _, a, z in parts], pa.binary()),
                                                  "n": pa.array([_blob(n[a:z]) for _, a, z in parts], pa.binary())})

    def add(asked: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k, np.uint64) for k in asked["key"].to_pylist()]
        distinct, number = np.unique(np.concatenate(keys), return_inverse=True)
        n = np.bincount(number, np.concatenate([_counts(b, len(k)) for b, k in zip(asked["n"].to_pylist(), keys)])).astype(np.int64)
        parts = np.split(n[number], np.cumsum([len(k) for k in keys])[:-1])
        known = int(np.count_nonzero(n[(distinct & np.uint64(1)) > 0]))
        return pa.table({"chunk": asked["chunk"], "bucket": asked["bucket"], "n": pa.array([_blob(p) for p in parts], pa.binary()),
                         "size": pa.array([len(p) for p in parts], pa.int64()), "n_words": pa.array([known] + [0] * (len(parts) - 1), pa.int64())})

    asked = chunks.mapInArrow(ask, "chunk bigint, bucket bigint, key binary, n binary")
    return asked.groupBy("bucket").applyInArrow(add, "chunk bigint, bucket bigint, n binary, size bigint, n_words bigint")


def _walked(chunks: DataFrame, counts: DataFrame, scale: float) -> DataFrame:
    """Scores of each chunk's texts, by the automaton of its own n-grams."""
    def score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        row = chunk.to_pylist()[0]
        texts, _ = _texts(row)
        n = np.concatenate([_counts(r["n"], r["size"]) for r in answers.sort_by("bucket").to_pylist()])
        automaton = Automaton(texts, n, scale)
        stop, counted = np.cumsum(texts.size), texts.within() >= texts.before
        first = stop - texts.size
        known, base = (np.add.reduceat(values * counted, first) for values in (automaton.counts[0] > 0, automaton.base))
        scores = []
        for a, z in zip(first.tolist(), stop.tolist()):
            state, _ = automaton.walk(a, a + texts.before)
            scores.append(automaton.walk(a + texts.before, z, state)[1])
        marks = [np.frombuffer(row[k], np.int64) for k in ("id", "twin")]
        return pa.table({"id": marks[0], "twin": marks[1], "piece": np.full(len(first), row["piece"]), "n_tokens": texts.size - texts.before,
                         "n_known": known.astype(np.int64), "base_score": base, "score": pa.array(scores, pa.float64())})

    return chunks.groupBy("chunk").cogroup(counts.groupBy("chunk")).applyInArrow(score, RESULTS)


def _scores(texts: DataFrame) -> tuple[DataFrame, int]:
    """Scores of all texts, piece by piece, and the number of training tokens."""
    chunks = stored(_chunks(texts), "text-chunks")
    tokens, total = chunks.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)), F.coalesce(F.sum("n_trained"), F.lit(0))).first()
    each = 1 + tokens // BUCKET_TOKENS // RANGES
    counts = reduce(DataFrame.union, [stored(_corpus_counts(chunks, k * each, (k + 1) * each, RANGES * each), "n-gram-counts") for k in range(RANGES)])
    distinct = counts.agg(F.coalesce(F.sum("n_words"), F.lit(0))).first()[0]
    scale, own = float(total + ADDED * (distinct + 1)), F.pmod(F.xxhash64("chunk"), F.lit(RANGES))
    parts = [_walked(chunks.where(own == k), counts.where(own == k).drop("n_words"), scale) for k in range(RANGES)]
    return reduce(DataFrame.union, [stored(part, "text-scores") for part in parts]), total


def score_texts(docs: DataFrame, training: Column, text: str = "text", into: str = "model") -> DataFrame:
    """``docs`` without the text and with the struct ``into``: ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score`` (single words alone) and ``score``.

    The model learns from the rows where ``training`` is true.
    """
    # Rows with equal texts have equal scores, so a text's hashes stand for its rows.
    marks = [F.xxhash64(F.col(text)).alias("id"), F.xxhash64(F.lit(1), F.col(text)).alias("twin")]
    with batches_of_bytes(docs.sparkSession):
        found, total = _scores(docs.select(*marks, F.coalesce(training, F.lit(False)).alias("trained"), F.col(text).alias("text")))
    names = ["n_tokens", "n_known", "base_score", "score"]
    found = (found.groupBy("id", "twin", "piece").agg(*[F.first(c).alias(c) for c in names])
             .groupBy(F.col("id").alias("_id"), F.col("twin").alias("_twin")).agg(*[F.sum(c).alias(f"_{c}") for c in names]))
    model = F.struct("_n_tokens", "_n_known", F.lit(total).cast("bigint").alias("_train_tokens"), "_base_score", "_score").cast(
        "struct<n_tokens:bigint,n_known:bigint,train_tokens:bigint,base_score:double,score:double>")
    return (docs.withColumns({"_id": marks[0], "_twin": marks[1]}).drop(text).join(found, ["_id", "_twin"], "left")
            .withColumn(into, model).drop("_id", "_twin", *(f"_{c}" for c in names)))
