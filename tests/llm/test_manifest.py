"""The Merkle manifest against a plain tree, on small made-up rows."""

import hashlib
from collections import defaultdict

import pytest


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def tree(leaves):
    """The root, and for each leaf its siblings' digests level by level."""
    proofs, held = [[] for _ in leaves], [[k] for k in range(len(leaves))]
    while len(leaves) > 1:
        runs = [range(a, min(a + 3, len(leaves))) for a in range(0, len(leaves), 3)]
        for run in runs:
            for k in run:
                for leaf in held[k]:
                    proofs[leaf].append(("".join(leaves[i] for i in run if i < k), "".join(leaves[i] for i in run if i > k)))
        leaves, held = [digest(*(leaves[i] for i in run)) for run in runs], [sum((held[i] for i in run), []) for run in runs]
    return leaves[0], proofs


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_proofs_equal_those_of_a_plain_tree(spark, monkeypatch, levels):
    from candela.llm import manifest
    monkeypatch.setattr(manifest, "LEVELS", levels)
    rows = [("big", k, f"text {k}\n") for k in range(41)] + [(None, k, None) for k in range(4)] + [("é", 1, ""), ("z", None, "no id"), ("z", 3, "twice"), ("z", 3, "twice")]
    table = spark.createDataFrame([(*r, 7, 7, 7) for r in rows], "source string, doc_id int, text string, digest int, tree int, merkle int").repartition(3)
    found = manifest.with_proofs(table.withColumn("leaf", manifest.field_digest("doc_id", "text")))
    got = found.withColumn("folded", manifest.folded(found["leaf"], found["merkle.proof"])).collect()

    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = defaultdict(list)
    for source, doc, text in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0)):
        groups[source].append((source, doc, digest(field(doc), field(text))))
    trees = {source: tree([leaf for *_, leaf in held]) for source, held in groups.items()}
    root, above = tree([subroot for subroot, _ in trees.values()])
    want = [(*leaf, trees[source][0], root, proof + up) for (source, held), up in zip(groups.items(), above) for leaf, proof in zip(held, trees[source][1])]
    assert sorted(((r.source, r.doc_id, r.leaf, r.merkle.subroot, r.merkle.root, [tuple(s) for s in r.merkle.proof]) for r in got), key=str) == sorted(want, key=str)
    assert all(r.folded == root and (r.digest, r.tree) == (7, 7) for r in got)


def test_an_altered_row_fails_and_an_empty_table_has_no_rows(spark, scratch):
    from candela.llm.jobs import dataset_manifest
    docs = spark.createDataFrame([(k, "a\nb" if k % 2 else "ab", "en", f"s{k % 3}", 2) for k in range(20)], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{scratch}/documents.parquet")
    import zlib
    got = dataset_manifest(spark, scratch).collect()
    assert {r.doc_id for r in got if not r.verified} == {k for k in range(1, 20, 2) if zlib.crc32(str(k).encode()) % 2 == 0}
    from candela.llm.manifest import with_proofs
    assert with_proofs(docs.withColumn("leaf", docs["text"]).limit(0)).count() == 0
