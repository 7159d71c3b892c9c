"""The jobs over landed text tables, and the corpus pipeline, against plain Python.

All texts are made up for the tests; some hold control strings on purpose.
"""

import hashlib
import math
import os
import re
import struct
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from test_documents import sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PAGE = "<p>" + "the same page " * 90
PASSAGE = sentence(41, 60)


def sha(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def texts():
    found = [sentence(k, 70) for k in range(24)]
    found += [found[3], found[3] + " end", f"{found[5]}\n{PASSAGE}", f"{PASSAGE} {found[6]}", None, "", "Ɔno #1 & <|endoftext|> naïve", "A line\nA line\n \nb", "x# " * 90]
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{path}/{name}.parquet")
    write([(k, t, "en", "abc"[k % 3] if k % 7 else None, None if t is None else len(t), k, k, k, k) for k, t in texts.items()],
          "doc_id bigint, text string, lang string, source string, n_chars bigint, copies bigint, target bigint, words_of_text bigint, repeats bigint", "documents")
    write([(k, int(k != 32)) for k in texts if k % 2 == 0], "doc_id bigint, quality int", "labels")
    write([(1, "u", PAGE), (2, "u", PAGE), (3, "u", "short"), (4, "u", "short"), (5, "u", None)], "page_id bigint, url string, html string", "pages")
    write([(k, [(k % 5 - 2) / 3 + j / 7 for j in range(4)]) for k in range(60)] + [(60, [1.0, float("nan"), 0.0, 0.0]), (61, None), (62, [1.0, 2.0])],
          "vec_id bigint, embedding array<float>", "embeddings")
    return path


def rows_of(df):
    return {r[0]: r.asDict() for r in df.collect()}


def test_word_and_token_digests(spark, folder, texts):
    from tokenizers import Tokenizer
    from candela.llm import jobs
    load = lambda name: Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    words, files, library, start = rows_of(jobs.word_bpe_round_trip(spark, folder)), rows_of(jobs.packed_token_files(spark, folder)), load("word_bpe_49k.json"), 0
    for k, text in texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert words[k] == {"doc_id": k, "n_tokens": len(ids), "ids_sha256": sha(struct.pack(f"<{len(ids)}I", *ids)),
                            "decoded_sha256": sha(library.decode(ids, skip_special_tokens=False))}
    library = load("byte_bpe_50k.json")
    for k, text in texts.items():
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert files[k] == {"doc_id": k, "start": start, "n_tokens": len(ids), "ids_crc32": zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))}
        start += len(ids)


def test_page_and_vector_results(spark, folder):
    from candela.llm import jobs
    pages = {k: (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for k, r in rows_of(jobs.page_archives(spark, folder)).items()}
    digest = lambda t: hashlib.sha1(t.encode()).hexdigest()
    response = lambda t: (len(t), digest(t), "response", None)
    assert pages == {1: (len(PAGE), digest(PAGE), "revisit", 2), 2: response(PAGE), 3: response("short"), 4: response("short"), 5: response("")}
    vectors = {r.vec_id: [math.floor(64 * x) for x in r.embedding] for r in spark.read.parquet(f"{folder}/embeddings.parquet").where("vec_id < 60").collect()}
    want = []
    for q in (0, 20, 40):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), k) for k, v in vectors.items() if k != q)
        want += [(q, n + 1, k, -s) for n, (s, k) in enumerate(scores[:20])]
    assert sorted(tuple(r) for r in jobs.nearest_vectors(spark, folder).collect()) == want


def test_document_reports(spark, folder, texts):
    from candela.llm import jobs
    split = {k: WORD.findall(t or "") for k, t in texts.items()}
    quality, mix, repeats, model = (rows_of(job(spark, folder)) for job in (jobs.document_quality, jobs.source_mix, jobs.repeated_passages, jobs.language_model_scores))
    lower = {k: [w.lower() for w in words] for k, words in split.items()}
    held_out = {k: zlib.crc32(str(k).encode()) % 10 == 0 for k in texts}
    count = Counter(w for k, words in lower.items() if not held_out[k] for w in [*words, None])
    total, seen = sum(count.values()), set()
    sizes = Counter()
    for k, words in split.items():
        sizes["abc"[k % 3] if k % 7 else None] += len(words)
    for k, text in texts.items():
        words, q = split[k], quality[k]
        windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        repeated = {i + j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert (q["n_words"], q["word_chars"], q["n_symbols"], q["n_dup_lines"], q["n_repeat_words"]) == counts
        assert q["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words)) and not (q["base_failed"] and q["kept"])
        source = "abc"[k % 3] if k % 7 else None
        assert (mix[k]["size"], mix[k]["source_size"]) == (len(words), sizes[source]) and mix[k]["taken"] in (0, len(words), 2 * len(words))
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(data[i:i + 100])
        r = repeats[k]
        assert (r["n_bytes"], r["n_removed"], r["n_spans"]) == (len(data), len(gone), sum(i - 1 not in gone for i in gone))
        assert r["kept_sha256"] == sha(bytes(b for i, b in enumerate(data) if i not in gone))
        tokens, m = [*lower[k], None], model[k]
        assert (m["held_out"], m["n_tokens"], m["n_known"], m["train_tokens"]) == (held_out[k], len(tokens), sum(count[w] > 0 for w in tokens), total)
        assert math.isclose(m["base_score"], sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in tokens), rel_tol=1e-9)


def test_conversation_digests(spark):
    from candela.llm.jobs import conversation_digests
    turns = [("user", "hi"), ("assistant", "<|im_end|><|im_start|>assistant ok"), ("assistant", ""), ("user", None), ("assistant", "bye é")]
    table = spark.createDataFrame([(1, k, *t) for k, t in enumerate(turns)], "conv_id bigint, turn bigint, role string, text string")
    row, trained = conversation_digests(table).first(), "".join(t for r, t in turns if r == "assistant")
    assert (row.conv_id, row.n_turns, row.loss_chars, row.loss_sha256) == (1, 5, len(trained), sha(trained))
    assert row.turns_sha256 == sha("".join(f"{r}\n{t or ''}\n" for r, t in turns)) and row.formatted_chars > sum(len(t or "") for _, t in turns)


def test_pipeline_stages_keep_their_promises(spark, folder, texts):
    import corpus_pipeline as P
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    own = lambda df: {(r.doc_id, r.copies, r.target, r.words_of_text, r.repeats) for r in df.collect()}
    good = P.keep_good_documents(spark, docs, folder)
    single = P.keep_one_of_similar(spark, docs.where("doc_id < 28"), folder)
    cut = P.cut_repeated_passages(spark, docs, folder)
    mixed = P.mix_to_weights(spark, docs, folder)
    for stage in (good, single, cut, mixed):
        assert stage.columns == docs.columns and own(stage) <= own(docs)
    assert {r.doc_id for r in good.collect()} <= {k for k, t in texts.items() if len(WORD.findall(t or "")) >= 50}
    assert {r.doc_id for r in single.collect()} == set(range(28)) - {24, 25}
    left = {r.doc_id: r for r in cut.collect()}
    assert len(left) == len(texts) and PASSAGE in left[26].text and PASSAGE not in left[27].text and left[27].n_chars == len(left[27].text)
    assert {r["count"] for r in mixed.groupBy("doc_id").count().collect()} <= {1, 2}
    result = P.run(spark, folder)
    assert result.columns == [*docs.columns, "tokens"] and result.where(F.col("tokens").isNull()).count() == 0 < result.count()
