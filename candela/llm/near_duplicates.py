"""Group near-duplicate documents by the Jaccard similarity of their word n-grams.

Two documents link when their sets of n-grams are at least ``percent`` percent
alike.  Documents that alike share one of their rarest n-grams (their prefix), so:

1. Documents with equal sets become one, and those with equal prefixes and sizes a group.
2. Groups that share a prefix n-gram meet at one of them, the list's centre.  This
   replaces all pairs of a list by one row for each member.
3. Around each centre, members join a family unless small histograms of their sets rule
   out that they are alike.  Two documents that link are always in one family.
4. Each family is expanded to its members' whole sets, and those that are alike link.
   Components need only as many links as hold them together; to count each document's
   links, every two members are compared, in one place.

A star or family with many members is dealt out as pairs of blocks.  Words are runs of other
than ASCII white space, with A-Z lower-cased.  With fewer words than an n-gram has,
the whole sequence counts as one.  Documents without words, or with a null text,
link with nothing, and rows without an id belong to no component.  Rows that share
an id are one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.components import connected_components
from candela.llm.storage import stored
from candela.llm.textbytes import mix, shingles, slices, text_bytes, word_hashes, words

#: Bits of a hash that pick its counter among those that tell common n-grams.
COUNTERS = 18
BLOCK = 512
#: Members of a star that is compared together with others.
FEW = 16


def histogram_bins(percent: int) -> int:
    """Bins that tell unrelated sets of up to some 30,000 n-grams apart.  The less alike
    linked sets must be, the more bins that takes: 128 at 90 percent, 512 at 80."""
    gap = (100 - percent) / (100 + percent)
    return 1 << min(12, max(4, round(float(np.log2(46_900 * max(gap, 0.01) ** 2)))))


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    text, offsets = text_bytes(column)
    for a, z in slices(offsets):
        own = text[offsets[a]:offsets[z]]
        starts, ends, first = words(own, offsets[a:z + 1] - offsets[a])
        yield from shingles(word_hashes(own, starts, ends), first, size)


def common_counters(texts: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Counters that stand out, with their excess, of those that all n-grams share.

    There are 2 ** COUNTERS counters, whatever the size of the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(1 << COUNTERS, np.int64)
        for batch in batches:
            for own in shingle_sets(batch.column(0), size):
                np.add.at(held, (own >> np.uint64(64 - COUNTERS)).astype(np.int64), 1)
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(held[used])], ["counter", "n"])

    found = texts.select("text").mapInArrow(count, "counter int, n bigint").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    mean = found.n.sum() / (1 << COUNTERS)
    found = found[found.n > mean + 6 * mean ** 0.5 + 6]
    return found.counter.to_numpy(), (found.n - mean).to_numpy().astype(np.int64)


def _fingerprint(own: np.ndarray) -> tuple[int, int, int]:
    return len(own), int(own.sum().astype(np.int64)), int(mix(own).sum().astype(np.int64))


def _profiles(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """For each text its set's size, a fingerprint of the set, its prefix and its histogram."""
    counters, excess = common_counters(texts, size)
    width = histogram_bins(percent)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = np.zeros(1 << COUNTERS, np.int64)
        common[counters] = excess
        for batch in batches:
            rows = []
            for own in shingle_sets(batch.column("text"), size):
                n = len(own)
                kinds = common[(own >> np.uint64(64 - COUNTERS)).astype(np.int64)]
                rare = own[np.argsort(kinds, kind="stable")] if kinds.any() else own
                prefix = rare[:n - -(-n * percent // 100) + 1] if n else rare
                bins = np.minimum(np.bincount((own & np.uint64(width - 1)).astype(np.int64), minlength=width), 65535)
                rows.append((*_fingerprint(own), prefix.astype(np.int64), bins.astype("<u2").tobytes()))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *(pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds))],
                                             ["doc", "n", "print1", "print2", "prefix", "bins"])

    return texts.mapInArrow(profile, "doc bigint, n bigint, print1 bigint, print2 bigint, prefix array<bigint>, bins binary")


def _whole_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows of whole star blocks, from batches that are sorted by them, with the places where
    each block begins and the last one ends."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        if rest is not None:
            rows = pa.concat_tables([rest, rows])
        keys = np.column_stack([rows[k].to_numpy() for k in ("centre", "one", "two")])
        cuts = np.concatenate(([0], np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1))
        if len(cuts) > 1:
            yield rows.slice(0, cuts[-1]), cuts
        rest = rows.slice(cuts[-1])
    if rest is not None:
        yield rest, np.array([0, rest.num_rows])


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one star block at a time."""
    for rows, cuts in _whole_stars(batches):
        for a, z in zip(cuts, cuts[1:]):
            yield rows.slice(a, z - a)


def _joined(count: int, linked) -> np.ndarray:
    """For each member the index of the first one that it is linked with, directly or not.
    ``linked`` tells for one member which others it has a link with."""
    root = np.full(count, -1)
    for k in range(count):
        if root[k] < 0:
            root[k], front = k, [k]
            while front and (root < 0).any():
                new = np.flatnonzero((root < 0) & linked(front.pop()))
                root[new] = k
                front += new.tolist()
    return root


def _histograms(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(len(column), -1).astype(np.int32)


def _maybe_alike(apart: np.ndarray, sizes: np.ndarray, others: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets that differ in ``apart`` n-grams at least can be alike: those that are differ
    in no more than a share of their sizes."""
    return apart * (100 + percent) <= (sizes + others) * (100 - percent)


def _maybe_linked(sizes: np.ndarray, bins: np.ndarray, percent: int) -> np.ndarray:
    """Join members whose histograms don't rule out a link: they differ by no more than the sets do."""
    return _joined(len(sizes), lambda x: _maybe_alike(np.abs(bins - bins[x]).sum(axis=1), sizes, sizes[x], percent))


def _pairs_of_few(rows: pa.Table, cuts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of rows in stars of up to ``FEW`` members whose histograms don't rule out a link.

    Looked at alone, a small star takes more calls than work.  All are compared together, and
    pairs whose sizes rule out a link need no histogram.
    """
    count, sizes = np.diff(cuts), rows["n"].to_numpy()
    star = np.repeat(np.where(count <= FEW, np.arange(len(count)), -1), count)
    one = [np.flatnonzero((star[gap:] == star[:-gap]) & (star[gap:] >= 0)) for gap in range(1, min(FEW, len(star)))]
    two = np.concatenate([first + gap for gap, first in enumerate(one, 1)] or [np.zeros(0, np.int64)])
    one = np.concatenate(one or [np.zeros(0, np.int64)])
    near = _maybe_alike(np.abs(sizes[one] - sizes[two]), sizes[one], sizes[two], percent)
    one, two = one[near], two[near]
    linked = np.zeros(len(one), bool)
    for at in range(0, len(one), BLOCK):
        a, b = one[at:at + BLOCK], two[at:at + BLOCK]
        apart = np.abs(_histograms(rows["bins"].take(pa.array(a))) - _histograms(rows["bins"].take(pa.array(b)))).sum(axis=1)
        linked[at:at + BLOCK] = _maybe_alike(apart, sizes[a], sizes[b], percent)
    return one[linked], two[linked]


def _alike(sets: list[np.ndarray], percent: int):
    """A function that tells for one member which sets are like its own."""
    sizes = np.array([len(s) for s in sets])
    _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    mark = np.zeros(tokens.max() + 1, np.int64)

    def linked(x: int) -> np.ndarray:
        own = tokens[starts[x]:starts[x] + sizes[x]]
        mark[own] = 1
        shared = np.add.reduceat(mark[tokens], starts)
        mark[own] = 0
        return 100 * shared >= percent * (sizes + sizes[x] - shared)

    return linked


def _link_counts(linked: np.ndarray, copies: np.ndarray, own: np.ndarray, across: bool) -> np.ndarray:
    """For each member the number of documents in others that it links with.  Two members
    of one block meet in several places, and count only in that block's own."""
    counted = linked & (own[:, None] != own) if across else linked & ~np.eye(len(own), dtype=bool)
    return counted @ copies


def _links(ids: np.ndarray, root: np.ndarray) -> pa.RecordBatch:
    joined = root != np.arange(len(ids))
    return pa.RecordBatch.from_arrays([pa.array(ids[joined]), pa.array(ids[root[joined]])], ["a", "b"])


def _blocks(stars: DataFrame) -> DataFrame:
    """Deal each star's members to pairs of blocks; every two members meet in one."""
    counts = stars.groupBy("centre").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc"), "blocks").cast("int")
    return (stars.join(counts, "centre").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("one", F.least("own", "other")).withColumn("two", F.greatest("own", "other")).drop("other", "blocks"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text",
                    count_links: bool = False) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links reach, for every row.

    With ``count_links`` also ``n_links``, the number of other documents that the row's text links
    with.  An id with several different texts counts once for each.
    """
    texts = docs.select(F.col(doc_id).cast("bigint").alias("doc"), F.col(text).alias("text"))
    profiles = stored(_profiles(texts, size, percent), "set-profiles")
    print_ = ["n", "print1", "print2"]
    extra = [*print_, "copies"] if count_links else []
    classes = profiles.where("n > 0 and doc is not null").groupBy(*print_).agg(
        F.min("doc").alias("first"), *([F.count_distinct("doc").alias("copies")] if count_links else []))
    members = stored(profiles.join(classes, print_).where("doc = first").dropDuplicates(["doc", *print_])
                     .select("doc", "n", "prefix", "bins", F.xxhash64("prefix").alias("start")), "set-members")
    groups = members.groupBy("n", "start").agg(F.min("doc").alias("group"), F.count("*").alias("size"))
    members = members.join(groups, ["n", "start"])
    postings = members.where("doc = group").select("group", F.explode("prefix").alias("token"))
    centres = (postings.groupBy("token").agg(F.min(F.struct(F.xxhash64("group"), "group")).alias("best"), F.count("*").alias("held"))
               .where("held > 1").select("token", F.col("best.group").alias("centre")))
    stars = postings.join(centres, "token").select("centre", "group").union(groups.where("size > 1").select("group", "group")).distinct()
    stars = stored(stars.join(members.select("group", "doc", "n", "bins"), "group").select("centre", "doc", "n", "bins"), "stars")

    def narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, cuts in _whole_stars(batches):
            docs = rows["doc"].to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(docs[k]) for k in _pairs_of_few(rows, cuts, percent)], ["a", "b"])
            for k in np.flatnonzero(np.diff(cuts) > FEW):
                star = rows.slice(cuts[k], cuts[k + 1] - cuts[k])
                yield _links(star["doc"].to_numpy(), _maybe_linked(star["n"].to_numpy(), _histograms(star["bins"]), percent))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column("text"), size))
            columns = [batch.column("doc"), batch.column("places"), pa.array([s.tobytes() for s in sets], pa.binary())]
            if count_links:
                prints = [_fingerprint(s) for s in sets]
                # A text that stands for others with its set has their number, and any other none.
                copies = [next((c["copies"] for c in own if (c["n"], c["print1"], c["print2"]) == p), 0) for p, own in zip(prints, batch.column("stands_for").to_pylist())]
                columns += [*(pa.array([p[k] for p in prints], pa.int64()) for k in range(3)), pa.array(copies, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "places", "members", *extra])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for star in _stars(batches):
            sets = [np.frombuffer(m, np.uint64) for m in star["members"].to_pylist()]
            full = np.flatnonzero([len(m) > 0 for m in sets])
            if len(full) < 2:
                continue
            linked = _alike([sets[k] for k in full], percent)
            if not count_links:
                yield _links(star["doc"].to_numpy()[full], _joined(len(full), linked))
                continue
            table = np.array([linked(k) for k in range(len(full))])
            pairs = _links(star["doc"].to_numpy()[full], _joined(len(full), table.__getitem__))
            prints, copies = np.column_stack([star[k].to_numpy()[full] for k in print_]), star["copies"].to_numpy()[full]
            chosen = np.flatnonzero(copies)
            chosen = chosen[np.unique(prints[chosen], axis=0, return_index=True)[1]]
            across = star["one"][0].as_py() != star["two"][0].as_py()
            n = _link_counts(table[np.ix_(chosen, chosen)], copies[chosen], star["own"].to_numpy()[full][chosen], across)
            chosen, n = chosen[n > 0], n[n > 0]
            none = lambda k: pa.nulls(k, pa.int64())
            yield pa.RecordBatch.from_arrays([*pairs.columns, *[none(len(pairs))] * 4], ["a", "b", *print_, "links"])
            yield pa.RecordBatch.from_arrays([none(len(n)), none(len(n)), *(pa.array(prints[chosen, k]) for k in range(3)), pa.array(n)], ["a", "b", *print_, "links"])

    by_star = lambda df: df.repartition("centre", "one", "two").sortWithinPartitions("centre", "one", "two")
    families = connected_components(by_star(_blocks(stars)).mapInArrow(narrow, "a bigint, b bigint"))
    families = families.select(F.col("root").alias("centre"), F.col("id").alias("doc")).union(families.select("root", "root").distinct())
    near = stored(_blocks(families).groupBy("doc").agg(F.collect_set(F.struct("centre", "one", "two", "own")).alias("places")), "near-members")
    if count_links:
        near = near.join(classes.groupBy(F.col("first").alias("doc")).agg(F.collect_list(F.struct(*print_, "copies")).alias("stands_for")), "doc")
    kinds = "".join(f", {k} bigint" for k in extra)
    sets = (texts.join(near, "doc").mapInArrow(expand, f"doc bigint, places array<struct<centre:bigint,one:int,two:int,own:int>>, members binary{kinds}")
            .select("doc", "members", *extra, F.explode("places").alias("place")).select("doc", "members", *extra, "place.*"))
    links = by_star(sets).mapInArrow(link, "a bigint, b bigint" + (", n bigint, print1 bigint, print2 bigint, links bigint" if count_links else ""))
    if count_links:
        links = stored(links, "counted-links")
        counts = links.where("links is not null").groupBy(*print_).agg(F.sum("links").alias("links"))
        classes = classes.join(counts, print_, "left")
    roots = connected_components(links.where("a is not null").select("a", "b") if count_links else links)
    rows = profiles.select("doc", *print_).join(classes, print_, "left").join(roots, F.col("first") == F.col("id"), "left")
    n_links = F.when(F.col("doc").isNotNull(), F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0))).alias("n_links") if count_links else None
    return rows.select(F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"),
                       F.when(F.col("doc").isNotNull(), F.coalesce("root", "first", "doc")).alias("component_id"), *([n_links] if count_links else []))
