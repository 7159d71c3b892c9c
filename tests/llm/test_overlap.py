"""Test passages in documents against a plain search, on small made-up texts."""

import random
import re

import numpy as np
import pyarrow as pa


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, size):
    """Per document its words, words in windows, items, and the words of its longest match."""
    rows, split = [], [(i, words_of(t)) for i, t in items]
    for _, text in docs:
        own, hit, names, longest = words_of(text), set(), set(), 0
        for name, words in split:
            need = min(size, len(words))
            for a in range(len(own) if need else 0):
                for b in range(len(words) - need + 1):
                    n = 0
                    while a + n < len(own) and b + n < len(words) and own[a + n] == words[b + n]:
                        n += 1
                    if n >= need:
                        hit.update(range(a, a + need))
                        names.add(name)
                        longest = max(longest, n)
        rows.append((len(own), len(hit), sorted(str(n) for n in names if n is not None), longest))
    return rows


def test_overlaps_equal_a_plain_search(spark, monkeypatch):
    from candela.llm import overlap
    draw = random.Random(4)
    text = lambda n: " ".join(draw.choice("the of und é b2 to in THAT was".split()) for _ in range(n))
    items = [(1, text(30)), (1, text(12)), (2, "Short, item"), (3, None), (4, " .. "), (None, text(15)), (10, text(5) + " rare " + text(9)), (11, text(30))]
    docs = [(k, text(draw.randrange(60))) for k in range(20)]
    docs += [(30, None), (31, ""), (32, items[0][1]), (32, items[0][1]), (33, f"{text(9)}\n{items[0][1].upper()}-{items[6][1]}"), (34, "a SHORT\tItem"), (35, text(4000)),
             (36, items[7][1][:60]), (None, items[5][1])]
    table = spark.createDataFrame([(*d, 7) for d in docs], "doc_id bigint, text string, item_id int").coalesce(1)
    test = spark.createDataFrame(items, "item_id bigint, text string")
    want = expected(docs, items, 4)
    for block in (overlap.BLOCK_BYTES, 150):
        monkeypatch.setattr(overlap, "BLOCK_BYTES", block)
        got = overlap.find_overlaps(table, test, 4).collect()
        assert sorted((str(r.doc_id), r.overlap.n_words, r.overlap.n_hit, r.overlap["items"], r.overlap.longest.words if r.overlap.longest else 0) for r in got) == \
            sorted((str(d[0]), *w) for d, w in zip(docs, want))
        for r in got:
            assert sum(s.stop - s.start for s in r.overlap.spans) == r.overlap.n_hit
            if r.overlap.longest and r.overlap.longest.item in ("2", "10", "11"):
                m, item = r.overlap.longest, words_of(dict(items)[int(r.overlap.longest.item)])
                assert words_of(r.text)[m.start:m.start + m.words] == item[m.item_start:m.item_start + m.words]
    kept = overlap.without_overlaps(table, test, size=4)
    assert kept.columns == table.columns and kept.count() == sum(not w[1] for w in want)
    assert overlap.find_overlaps(table.limit(0), test).count() == 0
    assert {r.overlap.n_hit for r in overlap.find_overlaps(table, test.limit(0)).collect()} == {0}


def test_suffix_array_sorts_what_follows_each_place():
    from candela.llm.overlap import suffix_array
    numbers = np.array([*[1, 2, 3] * 40, 0, *[1, 2, 3] * 30, 4, 0, 0, 3, 0] + [70000, 2, 0])
    until_end = lambda k: numbers[k:k + int(np.argmin(numbers[k:]))].tolist()
    order = [until_end(k) for k in suffix_array(numbers, 200)]
    assert order == sorted(order) and len(order) == np.count_nonzero(numbers)


def test_contaminated_documents_are_reported(spark, scratch):
    from candela.llm.jobs import benchmark_overlaps
    passage = " ".join(f"word{k}" for k in range(12))
    spark.createDataFrame([(1, f"so {passage}"), (2, "clean"), (3, None)], "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(9, passage), (10, passage)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    import hashlib
    got = sorted(tuple(r)[:6] for r in benchmark_overlaps(spark, scratch).collect())
    name = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert got == [(1, 13, 12, 2, name("10,9"), True), (2, 1, 0, 0, name(""), False), (3, 0, 0, 0, name(""), False)]
