"""Operators on document texts against brute-force versions, on small made-up tables.

All texts here are made up for the tests; some hold control strings on purpose.
"""

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

WORDS = "the of and to in that is was he for it with as his on be at by had not are but from or have".split()
SCHEMA = "doc_id bigint, text string, source string, quality_result int, model int, repeats int, copies int"


def sentence(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(400)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, a shared passage, ties, a repeated row, nulls, and empty and long texts."""
    base, passage = sentence(1, 120), sentence(2, 60)
    texts = [base, base, base.replace("the", "this", 1), base + " end", f"{sentence(3, 50)} {passage}", f"{passage}\n{sentence(4, 70)}",
             None, "", " \n ", "one", "One", "é" * 90 + " " + passage, sentence(5, 30000), "A line here\n" * 40, "<|endoftext|> it's 12 naïve 日本 \x1c x"]
    found = [(k, t, "ab"[k % 2] if k % 5 else None) for k, t in enumerate(texts)]
    return [*found, found[4], (None, "no id at all", "a")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, 7, 7, 7, 7) for r in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text):
    return (text or "").encode().lower().split()


def test_near_duplicates(docs, none, rows):
    from candela.llm.near_duplicates import near_duplicates
    sets = {}
    for i, text, _ in rows:
        w = split(text)
        sets[i] = {tuple(w[k:k + 3]) for k in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} - {()}
    root = {i: i for i in sets if i is not None}
    for _ in root:
        for a in root:
            for b in root:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = sorted((tuple(r) for r in near_duplicates(docs, 3, 90).collect()), key=str)
    assert got == sorted(((i, len(sets[i]), root.get(i)) for i, _, _ in rows), key=str)
    assert near_duplicates(none).count() == 0


def test_large_families_meet_in_blocks(spark, monkeypatch):
    from candela.llm import near_duplicates as module
    monkeypatch.setattr(module, "BLOCK", 4)
    words = sentence(9, 200).split()
    texts = [" ".join([*words[:5 * k], f"changed{k}", *words[5 * k + 1:]]) for k in range(30)]
    got = module.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), 3, 90).collect()
    assert {r.component_id for r in got} == {0}


def test_small_stars_are_compared_together():
    """The same members join as when each star is looked at alone, wherever batches end."""
    import pyarrow as pa

    from candela.llm import near_duplicates as module
    numbers = np.random.default_rng(3)
    centre = np.repeat(np.arange(60), numbers.integers(1, 6, 60))
    bins = numbers.integers(0, 9, (len(centre), 16)).astype("<u2")
    bins[1::3] = bins[::3][:len(bins[1::3])]
    one = np.zeros(len(centre), np.int32)
    stars = pa.table({"centre": centre, "one": one, "two": one, "n": bins.sum(axis=1).astype(np.int64),
                      "doc": np.arange(len(centre)), "bins": [b.tobytes() for b in bins]})
    want = []
    for star in module._stars(iter(stars.to_batches())):
        root = module._maybe_linked(star["n"].to_numpy(), module._histograms(star["bins"]), 90)
        want += star["doc"].to_numpy()[root].tolist()
    for size in (1, 7, 1000):
        root = list(range(len(centre)))
        for rows, cuts in module._whole_stars(iter([stars.to_batches()[0].slice(0, 0), *stars.to_batches(max_chunksize=size)])):
            docs = rows["doc"].to_numpy()
            for a, b in sorted(zip(*(docs[k].tolist() for k in module._pairs_of_few(rows, cuts, 90)))):
                root = [root[a] if r == root[b] else r for r in root]
        assert root == want != list(range(len(centre)))


def test_different_texts_under_one_id_both_stay(spark):
    from corpus_pipeline import keep_one_of_similar
    one, two, three = sentence(20, 80), sentence(21, 80), sentence(22, 80)
    rows = [(5, one), (5, two), (5, two), (3, one + " end"), (7, two + " end"), (8, three), (5, None), (None, three)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    got = [tuple(r) for r in keep_one_of_similar(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([(3, one + " end"), (5, two), (8, three), (5, None), (None, three)], key=str)


def test_every_link_counts_once(spark, monkeypatch):
    """Copies, a repeated row and an id with two texts, in families of several blocks."""
    from candela.llm import near_duplicates as module
    monkeypatch.setattr(module, "BLOCK", 4)
    words = sentence(9, 200).split()
    texts = [" ".join([*words[:5 * k], f"changed{k}", *words[5 * k + 1:]]) for k in range(30)]
    alike = [sentence(10, 100), sentence(10, 100) + " end", sentence(10, 100) + " stop"]
    rows = list(enumerate([*texts, *texts[:3], *alike, sentence(11, 50), None, ""]))
    rows += [rows[4], (5, sentence(12, 80)), (90, sentence(12, 80) + " end"), (None, texts[0])]
    sets = {r: {tuple(w[k:k + 3]) for k in range(len(w) - 2)} for r in set(rows) if (w := split(r[1])) is not None}
    linked = lambda a, b: a != b and sets[a] and b[0] is not None and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])
    want = [(i, len(sets[i, t]), None if i is None else sum(bool(linked((i, t), b)) for b in sets)) for i, t in rows]
    got = module.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), 3, 90, count_links=True).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.n_links) for r in got), key=str) == sorted(want, key=str)


def test_repeated_passages(docs, none, rows):
    from candela.llm.repeats import remove_repeats
    seen, want = set(), {}
    for i, text, _ in sorted(set(rows), key=lambda r: -1 if r[0] is None else r[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            gone[k:k + 100] |= data[k:k + 100] in seen
            seen.add(data[k:k + 100])
        want[i] = np.frombuffer(data, np.uint8)[~gone].tobytes()
    got = remove_repeats(docs).select("doc_id", "repeats.kept").collect()
    assert len(got) == len(rows) and all(bytes(r.kept) == want[r.doc_id] for r in got)
    assert remove_repeats(none).count() == 0
    for r in remove_repeats(docs, whole_characters=True).select("repeats.kept").collect():
        bytes(r.kept).decode()


def test_word_bpe_knows_every_latin_letter():
    from tokenizers import Tokenizer
    from candela.llm.bpe_trie import TrieBpe
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        source = file.read()
    trie, library = TrieBpe(source), Tokenizer.from_str(source)
    for c in map(chr, range(0x250)):
        text = f"{c}no ba{c} {c}{c}"
        assert np.frombuffer(trie.encode([text])[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, hex(ord(c))


def test_words_are_encoded_once_whatever_stands_beside_them(monkeypatch):
    from candela.llm.bpe_trie import TrieBpe
    from candela.llm.jobs import tokenizer_source
    trie, asked = TrieBpe(tokenizer_source("word_bpe_49k.json")), []
    encode_words = trie.encode_words
    monkeypatch.setattr(trie, "encode_words", lambda words: asked.append(words) or encode_words(words))
    first, second = trie.encode(["Over the hills"]), trie.encode(["(the HILLS, over!)"])
    assert [len(words) for words in asked] == [3, 3]
    assert [trie.decode(ids) for ids in first + second] == ["over</w> the</w> hills</w>", "(</w> the</w> hills</w> ,</w> over</w> !)</w>"]


def test_word_bpe_equals_the_library(docs, rows):
    from tokenizers import Tokenizer
    from candela.llm.bpe_trie import encoded
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, source = Tokenizer.from_file(path), open(path, encoding="utf-8").read()
    for r in docs.select("text", encoded(F.col("text"), source).alias("t")).collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.t.ids, "<u4").tolist() == ids
        assert r.t.decoded == library.decode(ids, skip_special_tokens=False)


def test_token_files_round_trip(spark, docs, none, rows, scratch):
    from tokenizers import Tokenizer
    from candela.llm.token_files import read_token_files, starts_overall, write_token_files
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, source = Tokenizer.from_file(path), open(path, encoding="utf-8").read()
    write_token_files(docs, f"{scratch}/files", source, segment_ids=500)
    got, at = starts_overall(read_token_files(spark, f"{scratch}/files")).orderBy("start").collect(), 0
    assert len(got) == len(rows)
    for r, (i, text, _) in zip(got, sorted(rows, key=lambda r: -1 if r[0] is None else r[0])):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) == (i, at, ids)
        at += len(ids)
    write_token_files(none, f"{scratch}/none", source)
    assert read_token_files(spark, f"{scratch}/none").count() == 0


def test_frames_keep_outliers():
    from candela.llm.frames import decode_frames, encode_frames
    draw = np.random.default_rng(0)
    for n in (0, 1, 127, 128, 129, 3000):
        for top in (1, 2, 50_000, 2 ** 32 - 1):
            values = draw.integers(0, top, n).astype(np.uint32)
            values[::50] = 2 ** 32 - 1
            assert (decode_frames(encode_frames(values)) == values).all()


def test_language_model(docs, none, rows):
    from candela.llm.language_model import score_texts
    count = Counter(w for i, t, _ in rows if i is not None and i % 2 for w in [*split(t), None])
    total, scale = sum(count.values()), sum(count.values()) + 0.1 * (len(count) + 1)
    got = score_texts(docs, F.coalesce(F.col("doc_id") % 2 == 1, F.lit(False))).select("doc_id", "model.*").collect()
    texts = {i: [*split(t), None] for i, t, _ in rows}
    assert len(got) == len(rows)
    for r in got:
        words = texts[r.doc_id]
        assert math.isclose(r.base_score, sum(math.log10((count[w] + 0.1) / scale) for w in words), rel_tol=1e-9)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(count[w] > 0 for w in words), total)
    assert score_texts(none, F.lit(True)).count() == 0


def backoff_model(texts):
    """Log10 probability of a word after a history, from the counts of every n-gram."""
    runs = [[None, *split(t), None] for t in texts]
    count = Counter(tuple(r[k:k + n]) for r in runs for n in (2, 3) for k in range(len(r) - n + 1))
    single = Counter(w for r in runs for w in r[1:])
    count.update({(w,): n for w, n in single.items()})
    scale = sum(single.values()) + 0.1 * (len(single) + 1)

    def chance(history, word):
        if not history:
            return (single[word] + 0.1) / scale
        lent = 100 if len(history) == 1 else 10
        return (count[*history, word] + lent * chance(history[1:], word)) / (count[history] + lent)
    return chance, single, count


def test_language_model_knows_every_n_gram(spark, monkeypatch):
    """Pairs of rare words that stand once or twice among very many tokens still count as pairs,
    also where a long text is walked in pieces."""
    from candela.llm import language_model as module
    monkeypatch.setattr(module, "BUCKET_TOKENS", 1 << 15)
    rare = [f"left{k} right{k} end{k}" for k in range(50)]
    texts = [*rare, *rare[:30], *(sentence(k, 6000) for k in range(100)), "left1 right1 end2", "right3 left3", rare[0]]
    table = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id bigint, text string").repartition(3)
    chance, single, count = backoff_model(texts[:-3])
    got = {r.doc_id: r.score for r in module.score_texts(table, F.col("doc_id") < len(texts) - 3).select("doc_id", "model.score").collect()}
    for k in [0, 7, 40, 60, 100, *range(len(texts) - 3, len(texts))]:
        run = [None, *split(texts[k]), None]
        want = sum(math.log10(chance(tuple(run[max(0, i - 2):i]), run[i])) for i in range(1, len(run)))
        assert math.isclose(got[k], want, rel_tol=1e-9), k
    # After every history the probabilities of all words, and of one unknown word, sum to one.
    for history in [(None,), (b"left1",), (b"left1", b"right1"), (None, b"left40"), (b"not", b"there")]:
        assert abs(sum(chance(history, w) for w in [*single, b"unknown"]) - 1) < 1e-9


def test_pieces_of_a_text_score_as_the_whole():
    from candela.llm.language_model import Automaton, counted_grams, numbered, pieces
    data, trained, scale = sentence(8, 3000).encode(), np.array([True]), 4000.0
    whole = numbered(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
    parts, counts = list(pieces(whole, 700)), lambda t: dict(zip(*map(np.ndarray.tolist, counted_grams(t, trained, 0, 1, 1))))
    known, total = counts(whole), Counter()

    def score(texts):
        automaton = Automaton(texts, np.array([known[k] for k in sorted(counts(texts))]), scale)
        return automaton.walk(texts.before, len(texts.token), automaton.walk(0, texts.before)[0])[1]
    for part in parts:
        total.update(counts(part))
    assert len(parts) == 5 and total == Counter(known)
    assert math.isclose(sum(map(score, parts)), score(whole), rel_tol=1e-9)


def test_mix_meets_targets(spark, docs, none, rows):
    from candela.llm.mixing import mix_sources, repeating_weights, source_targets, word_count
    many = spark.createDataFrame([(k, "xyz"[min(2, k % 7)], 1 + k * 37 % 900) for k in range(6000)], "doc_id bigint, source string, size bigint")
    got = mix_sources(many, {"x": 5, "y": 2, "z": 1})
    for r in got.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most")).collect():
        assert abs(r.taken - r.target) < 0.01 * r.target and r.most <= 2
    assert source_targets({"a": 10, "b": 100}, {"a": 1, "b": 1}, 100) == {"a": 20, "b": 80}
    sized = docs.withColumn("size", word_count(F.col("text")))
    assert mix_sources(sized, repeating_weights(sized, (5, 2, 1))).count() == len(rows)
    assert mix_sources(none.withColumn("size", F.lit(1)), {}).count() == 0


def test_quality_rules(spark, docs, none, rows):
    from candela.llm.quality import fit_quality_trees, judge_documents
    good, bad = [sentence(k, 90) for k in range(60)], [sentence(k, 90).replace(" ", "### ").upper() for k in range(60)]
    table = spark.createDataFrame(list(enumerate(good + bad)), "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, int(k < 60)) for k in range(120) if k % 2] + [(None, 1), (1, None)], "doc_id bigint, quality int")
    trees = fit_quality_trees(table, labels)
    assert all(r.quality_result.kept == (r.doc_id < 60) for r in judge_documents(table, trees).collect())
    found = {r.text: r.quality_result for r in judge_documents(docs, trees).collect()}
    lines = found["A line here\n" * 40]
    assert (lines.n_words, lines.n_dup_lines, lines.n_repeat_words, lines.kept) == (120, 39, 120, False)
    assert found[None].n_words == 0 and judge_documents(none, fit_quality_trees(none, labels)).count() == 0
