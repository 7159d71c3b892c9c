"""Find documents that hold passages of test items word for word.

Documents are searched shard by shard.  A shard is some megabytes of whole documents, and
its suffix array lists all its word positions in the order of the words that follow them.
Every suffix of every test item is binary-searched there, one word deeper at a time, so
its range shrinks to the places that agree longest.  The ranges at the depth of a window
are all places of that window.  What leaves a range later has its longest match there.

A window is ``size`` consecutive words of an item; an item with fewer words is one window.
Words are runs of ASCII letters, digits and all characters beyond ASCII, and A-Z counts as a-z.
Words are compared by 64-bit hashes.  A null text has no words.  An item without words is
found nowhere, and one without an id marks words but isn't listed.  Items that share an
id are listed once.

The items are held by every task, so they are searched in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.llm.storage import stored
from candela.llm.textbytes import CODES, slices, text_bytes, word_hashes, words

SHARD_BYTES = 4 << 20
BLOCK_BYTES = 64 << 20
OVERLAP = ("struct<n_words:bigint,n_hit:bigint,spans:array<struct<start:bigint,stop:bigint>>,items:array<string>,"
           "longest:struct<words:bigint,start:bigint,item:string,item_start:bigint>>")
SPACES = np.full(256, 32, np.uint8)
for _first, _last, _to in ((48, 57, 48), (65, 90, 97), (97, 122, 97), (128, 255, 128)):
    SPACES[_first:_last + 1] = np.arange(_to, _to + _last - _first + 1)


class Items(NamedTuple):
    """Test items as word numbers (each item ends in 0), and the windows that start in them."""
    known: np.ndarray    # sorted hashes of their words; word k has number k + 1
    numbers: np.ndarray
    starts: np.ndarray   # where a window starts
    sizes: np.ndarray    # its words
    owners: np.ndarray   # its item
    firsts: np.ndarray   # each item's first word
    names: list[str | None]


def _hashed(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    text = SPACES[text]
    starts, ends, first = words(text, offsets)
    return word_hashes(text, starts, ends, CODES), first


def _ended(numbers: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put a 0 behind each text's numbers; also gives the texts' new first places."""
    return np.insert(numbers, first[1:], 0), first + np.arange(len(first))


def test_items(names: list[str | None], texts: pa.Array, size: int) -> Items:
    hashes, first = _hashed(*text_bytes(texts))
    known, numbers = np.unique(hashes, return_inverse=True)
    if not len(known):
        known = np.zeros(1, np.uint64)
    numbers, first = _ended(numbers + 1, first)
    held = np.diff(first) - 1
    sizes = np.minimum(held, size)
    windows = np.where(held > 0, held - sizes + 1, 0)
    owners = np.repeat(np.arange(len(held)), windows)
    starts = first[owners] + np.arange(len(owners)) - np.repeat(np.cumsum(windows) - windows, windows)
    return Items(known, numbers, starts, sizes[owners], owners, first, names)


def suffix_array(numbers: np.ndarray, depth: int) -> np.ndarray:
    """Places of all numbers but 0, in the order of the next ``depth`` numbers or more.

    The first sort takes as many numbers as fit into 62 bits.  Then only tied places are
    sorted again, by the rank of the place that many numbers ahead, twice as far each time.
    What follows a 0 doesn't matter.
    """
    n, at = len(numbers), np.flatnonzero(numbers)
    bits = int(numbers.max(initial=1)).bit_length()
    ahead = 62 // bits
    padded, key = np.append(numbers, np.zeros(ahead, np.int64)), np.zeros(len(at), np.int64)
    for k in range(ahead):
        key = key << bits | padded[at + k]
    order = np.argsort(key)
    at, key = at[order], key[order]
    rank, tied = np.arange(n + 1), np.arange(len(at))
    new = np.append(True, key[1:] != key[:-1])[:len(at)]
    while len(tied):
        rank[at[tied]] = n + 1 + np.maximum.accumulate(np.where(new, tied, 0))
        tied = tied[~new | np.append(~new[1:], False)]
        if ahead >= depth or not len(tied):
            break
        places = at[tied]
        group, then = rank[places], rank[np.minimum(places + ahead, n)]
        order = np.lexsort((then, group))
        at[tied], group, then = places[order], group[order], then[order]
        new = np.append(True, (group[1:] != group[:-1]) | (then[1:] != then[:-1]))
        ahead *= 2
    return at


def _bound(seen: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int, wanted: np.ndarray) -> np.ndarray:
    """In each range of ``order``, the first place whose number at ``depth`` is ``wanted`` or more."""
    low, high = low.copy(), high.copy()
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) >> 1
        less = seen[order[middle] + depth] < wanted[open_]
        low[open_[less]] = middle[less] + 1
        high[open_[~less]] = middle[~less]
        open_ = open_[low[open_] < high[open_]]
    return low


def _members(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All members of ranges, and the number of each one's range."""
    n = high - low
    owner = np.repeat(np.arange(len(n)), n)
    return np.arange(len(owner)) + np.repeat(low - (np.cumsum(n) - n), n), owner


class Found(NamedTuple):
    place: np.ndarray   # where a window stands in the shard
    size: np.ndarray
    kind: np.ndarray    # its number among the different windows found
    items: list[np.ndarray]  # by kind, the items that hold it
    matched: np.ndarray  # for every place of the shard, the words of its longest match
    partner: np.ndarray  # and where in the items it starts


def search(numbers: np.ndarray, items: Items) -> Found:
    """Binary-search all suffixes of the items that start a window."""
    order = suffix_array(numbers, int(np.diff(items.firsts).max(initial=1)))
    firsts = np.searchsorted(numbers[order], np.arange(len(items.known) + 2))
    word = items.numbers[items.starts]
    low, high, suffix, depth = firsts[word], firsts[word + 1], np.arange(len(word)), 1
    matched, partner = np.zeros(len(numbers), np.int64), np.zeros(len(numbers), np.int64)
    places, sizes, kinds, holders, count = [], [], [], [], 0
    while True:
        held = low < high
        low, high, suffix = low[held], high[held], suffix[held]
        if not len(suffix):
            break
        whole = np.flatnonzero(items.sizes[suffix] == depth)
        if len(whole):
            ranges, first, kind = np.unique(low[whole], return_index=True, return_inverse=True)
            member, owner = _members(ranges, high[whole][first])
            places.append(order[member])
            sizes.append(np.full(len(member), depth))
            kinds.append(owner + count)
            by_kind = np.argsort(kind, kind="stable")
            holders += [np.unique(x) for x in np.split(items.owners[suffix[whole]][by_kind], np.flatnonzero(np.diff(kind[by_kind])) + 1)]
            count += len(ranges)
        wanted = items.numbers[items.starts[suffix] + depth]
        below = _bound(numbers, order, low, high, depth, wanted)
        above = _bound(numbers, order, below, high, depth, wanted + 1)
        # An item's end is wanted as 0, which stands behind documents too but matches nothing.
        above = np.where(wanted > 0, above, below)
        done = np.flatnonzero(items.sizes[suffix] <= depth)
        for a, z in ((low, below), (above, high)):
            a, z = a[done], z[done]
            _, one = np.unique(np.stack((a, z)), axis=1, return_index=True)
            member, owner = _members(a[one], z[one])
            matched[order[member]], partner[order[member]] = depth, items.starts[suffix[done][one][owner]]
        low, high, depth = below, above, depth + 1
    joined = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
    return Found(joined(places), joined(sizes), joined(kinds), holders, matched, partner)


def _judged(text: np.ndarray, offsets: np.ndarray, earlier: list[dict | None], items: Items) -> Iterator[dict]:
    """One shard's documents; ``earlier`` is what other blocks of items gave."""
    hashes, first = _hashed(text, offsets)
    at = np.minimum(np.searchsorted(items.known, hashes), len(items.known) - 1)
    numbers, first = _ended(np.where(items.known[at] == hashes, at + 1, 0), first)
    found = search(numbers, items)
    owner = np.searchsorted(first, found.place, "right") - 1
    pairs = np.unique(np.stack((owner, found.kind)), axis=1)
    cuts = np.searchsorted(pairs[0], np.arange(len(first)))
    edge = np.bincount(found.place, minlength=len(numbers) + 1) - np.bincount(found.place + found.size, minlength=len(numbers) + 1)
    hit = np.cumsum(edge) > 0
    for k, before in enumerate(earlier):
        start, stop = int(first[k]), int(first[k + 1]) - 1
        row = {"n_words": stop - start, "n_hit": 0, "spans": [], "items": [], "longest": None} if before is None else before
        if cuts[k] < cuts[k + 1]:
            own = hit[start:stop]
            for span in row["spans"]:
                own[span["start"]:span["stop"]] = True
            turns = np.flatnonzero(np.diff(own, prepend=False, append=False)).tolist()
            names = {items.names[i] for kind in pairs[1, cuts[k]:cuts[k + 1]].tolist() for i in found.items[kind].tolist()}
            best = start + int(np.argmax(found.matched[start:stop]))
            item = int(np.searchsorted(items.firsts, found.partner[best], "right")) - 1
            longest = {"words": int(found.matched[best]), "start": best - start, "item": items.names[item],
                       "item_start": int(found.partner[best] - items.firsts[item])}
            if row["longest"] and row["longest"]["words"] >= longest["words"]:
                longest = row["longest"]
            row = row | {"n_hit": int(own.sum()), "spans": [{"start": a, "stop": z} for a, z in zip(turns[::2], turns[1::2])],
                         "items": sorted((names | set(row["items"])) - {None}), "longest": longest}
        yield row


def _searched(items: Items) -> Column:
    kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                      ("items", pa.list_(pa.string())),
                      ("longest", pa.struct([("words", pa.int64()), ("start", pa.int64()), ("item", pa.string()), ("item_start", pa.int64())]))])

    @F.arrow_udf(OVERLAP)
    def searched(column: pa.Array, earlier: pa.Array) -> pa.Array:
        text, offsets = text_bytes(column)
        rows = []
        for a, z in slices(offsets, SHARD_BYTES):
            rows += _judged(text[offsets[a]:offsets[z]], offsets[a:z + 1] - offsets[a], earlier[a:z].to_pylist(), items)
        return pa.array(rows, kind)
    return searched


def find_overlaps(docs: DataFrame, items: DataFrame, size: int = 10, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", into: str = "overlap") -> DataFrame:
    """``docs`` with the struct ``into``: ``n_words``; ``n_hit``, the words inside windows of
    items; their ``spans``; the ids of these ``items``, sorted as text; and the ``longest``
    match of one item: its words, and where it starts in the document and in the item."""
    named = items.select(F.col(item_id).cast("string").alias("name"), F.col(item_text).alias("text")).where(F.octet_length("text") > 0)
    blocks = 1 + (named.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    found = docs.withColumn(into, F.lit(None).cast(OVERLAP))
    for block in range(blocks):
        part = named.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == block).toArrow()
        found = found.withColumn(into, _searched(test_items(part["name"].to_pylist(), part["text"], size))(F.col(text), F.col(into)))
        if block + 1 < blocks:
            found = stored(found, "overlaps")
    return found


def without_overlaps(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents that hold no window of any item, with the columns they came with."""
    return find_overlaps(docs, items, **{**options, "into": "_overlap"}).where("_overlap.n_hit = 0").select(*[F.col(f"`{c}`") for c in docs.columns])
