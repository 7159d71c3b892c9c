"""Word-level BPE by a prefix-sharing trie, for tokenizer files with a word-end mark.

A text falls into words, its runs of letters, digits or signs, so each distinct word is
encoded once, whatever its case and whatever stands beside it.
The distinct words are walked in sorted order, which is the depth-first order of
their trie.  Every trie node keeps the last token of its prefix's encoding.  A
longer prefix ends in the one token that fits behind the last token of what
precedes it, so words with a common prefix share that work.

A null text counts as empty and has no tokens.  Texts of any length are encoded
whole, special tokens written out in a text become their ids, and every row
gives one row.
"""

from __future__ import annotations

import json
import re
import struct
import sys
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Distinct words whose ids a worker remembers; more are encoded again.
WORDS_KEPT = 1 << 19
#: Pairs of tokens of which a worker remembers whether BPE keeps the border between them.
PAIRS_KEPT = 1 << 17
#: Texts whose new words are encoded together.
TEXTS_AT_ONCE = 1000


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies:
    printable Latin-1 letters stand for themselves, the rest follow from 256."""
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in kept]
    return {b: chr(b) for b in kept} | {b: chr(256 + k) for k, b in enumerate(rest)}


def _latin(kind: str) -> str:
    """The Latin characters up to U+024F of a Unicode category, for a pattern's class."""
    return "".join(re.escape(chr(c)) for c in range(0x250) if unicodedata.category(chr(c))[0] == kind)


#: Characters whose case, composition and class all Unicode versions share.  Some capitals
#: among them have a small letter beyond U+024F, which PIECES doesn't know.
PLAIN = re.compile("[{}]*".format("".join(
    re.escape(chr(c)) for c in [*range(9, 14), *range(32, 127), 0x85, *range(0xA0, 0x250)] if max(chr(c).lower()) < "\u0250")))
PIECES = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_latin('L')}]+|[{_latin('N')}]|[^\s{_latin('L')}{_latin('N')}]+")


def pack(ids: list[int]) -> bytes:
    """Little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class TrieBpe:
    """Encodes and decodes with one tokenizer file, given as its JSON text."""

    def __init__(self, source: str):
        spec = json.loads(source)
        model = spec["model"]
        self.library = Tokenizer.from_str(source)
        self.end = model["end_of_word_suffix"] or ""
        self.ids = model["vocab"]
        merges = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {tuple(m): k for k, m in enumerate(merges)}
        self.longest = max(map(len, self.ids))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.marks = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        names = self.ids | self.special
        self.names = [""] * (max(names.values()) + 1)
        for name, k in names.items():
            self.names[k] = name
        self.letters = str.maketrans({chr(b): x for b, x in byte_letters().items()})
        self.fitting: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}

    def merged(self, letters: list[str]) -> list[str]:
        """Plain BPE: merge the pair of the lowest rank, leftmost first, while there is one."""
        while len(letters) > 1:
            rank, at = min((self.ranks.get(pair, sys.maxsize), i) for i, pair in enumerate(zip(letters, letters[1:])))
            if rank == sys.maxsize:
                break
            letters = [*letters[:at], letters[at] + letters[at + 1], *letters[at + 2:]]
        return letters

    def fits(self, before: str, token: str) -> bool:
        """Whether BPE keeps the border between two neighbouring tokens."""
        found = self.fitting.get((before, token))
        if found is None:
            stem = token.removesuffix(self.end) if self.end else token
            letters = [*before, *stem]
            if stem != token:
                letters[-1] += self.end
            found = self.merged(letters) == ([before, token] if before else [token])
            if len(self.fitting) > PAIRS_KEPT:
                self.fitting.clear()
            self.fitting[before, token] = found
        return found

    def last_token(self, prefix: str, end: int, last: list[str], mark: str = "") -> str:
        """The last token of the first ``end`` letters, from those of the shorter prefixes.

        Only one token fits, so the likely ones are tried first: the last one grown by a letter, then short ones.
        """
        fitting, ids, before = self.fitting, self.ids, last[end - 1]
        token = before + prefix[end - 1] + mark
        if token in ids and fitting.get((last[end - 1 - len(before)], token)):
            return token
        for start in range(end - 1, max(end - self.longest, 0) - 1, -1):
            token = prefix[start:end] + mark
            if token in ids:
                found = fitting.get((last[start], token))
                if found or found is None and self.fits(last[start], token):
                    return token
        raise ValueError(f"no token for {prefix[end - 1]!r}")

    def encode_words(self, words: set[str]) -> dict[str, list[int]]:
        """The ids of distinct words, written in byte letters."""
        out, last, path, numbers, marked = {}, [""], "", self.ids, len(self.end)
        for word in sorted(words):
            stem = word[:-1] if marked else word
            same = min(len(path), len(stem))
            if path[:same] != stem[:same]:
                same = next(k for k, (a, b) in enumerate(zip(path, stem)) if a != b)
            del last[same + 1:]
            for k in range(same + 1, len(stem) + 1):
                last.append(self.last_token(stem, k, last))
            path, at, ids = stem, len(word), []
            if marked:
                token = self.last_token(word, at, last, self.end)
                ids.append(numbers[token])
                at -= len(token) - marked
            while at:
                ids.append(numbers[last[at]])
                at -= len(last[at])
            ids.reverse()
            out[word] = ids
        return out

    def learn(self, words: set[str]) -> None:
        """Encode words of plain small characters, for later look-ups."""
        spelled = {w: w.encode().decode("latin-1").translate(self.letters) for w in words}
        ids = self.encode_words(set(spelled.values()))
        self.known.update((w, pack(ids[letters])) for w, letters in spelled.items())

    def encode_odd(self, text: str) -> bytes:
        """A text with special tokens or rare characters: the library finds its words."""
        out, at = [], 0
        for mark in [*self.marks.finditer(text), None]:
            part = text[at:mark.start() if mark else None]
            pieces = [p for p, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(part))] if part else []
            ids = self.encode_words(set(pieces))
            out += [k for p in pieces for k in ids[p]]
            if mark:
                out.append(self.special[mark[0]])
                at = mark.end()
        return pack(out)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        out: list[bytes] = []
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            split = [PIECES.findall(t.lower()) if PLAIN.fullmatch(t) and not self.marks.search(t) else None for t in texts[at:at + TEXTS_AT_ONCE]]
            if len(self.known) > WORDS_KEPT:
                self.known.clear()
            new = set()
            for words in split:
                new.update(words or ())
            self.learn(new - self.known.keys())
            known = self.known.__getitem__
            out += [b"".join(map(known, words)) if words is not None else self.encode_odd(texts[at + k]) for k, words in enumerate(split)]
        return out

    def decode(self, ids: bytes) -> str:
        """The tokens with a space between each two, as the file names no decoder."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(2)
def encoder(source: str) -> TrieBpe:
    return TrieBpe(source)


def encoded(text: Column, source: str) -> Column:
    """A struct of a text's ``ids`` (little-endian unsigned 32-bit integers) and
    their ``decoded`` text.  ``source`` is the tokenizer file's JSON text."""
    @F.arrow_udf("struct<ids:binary,decoded:string>")
    def encode_batch(column: pa.Array) -> pa.Array:
        bpe, parts = encoder(source), []
        # Each part goes to Arrow at once, so few texts and ids are held as Python objects.
        for at in range(0, max(len(column), 1), TEXTS_AT_ONCE):
            ids = bpe.encode([t or "" for t in column.slice(at, TEXTS_AT_ONCE).to_pylist()])
            parts.append(pa.StructArray.from_arrays(
                [pa.array(ids, pa.binary()), pa.array(map(bpe.decode, ids), pa.string())], ["ids", "decoded"]))
        return pa.concat_arrays(parts)

    return encode_batch(text)
