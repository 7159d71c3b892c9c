"""The literal substring join gives the same pairs as a brute-force check in
Python, including NULL texts, short and empty needles and needles that span two text columns (which must not match)."""

import random

from candela.operators.matching import substring_pairs


def brute_force(texts, needles):
    out = set()
    for tid, a, b in texts:
        for nid, n in needles:
            if n and ((a is not None and n in a) or (b is not None and n in b)):
                out.add((tid, nid))
    return out


def test_indexed_join_matches_brute_force(spark):
    rng = random.Random(7)
    alphabet = "abcxyz &-"
    texts = [(i, "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 40))),
              "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))))
             for i in range(60)]
    texts += [(100, None, "abc"), (101, "ab", None), (102, "xy", "zab")]
    needles = [(j, "".join(rng.choice(alphabet) for _ in range(rng.randint(1, 5))))
               for j in range(40)]
    needles += [(200, "a"), (201, "yz"), (202, "yza"), (203, "ß&x"), (204, ""), (205, "ß")]
    t = spark.createDataFrame(texts, "tid int, a string, b string")
    n = spark.createDataFrame(needles, "nid int, needle string")
    expected = brute_force(texts, needles)
    rows = substring_pairs(t, ["a", "b"], n, "needle").collect()
    assert {(r.tid, r.nid) for r in rows} == expected and len(rows) == len(expected)
    assert substring_pairs(t, ["a"], n.limit(0), "needle").count() == 0


def test_texts_are_cut_into_small_slices():
    import pyarrow as pa
    from candela.operators.matching import slices
    texts = pa.array(["ab", None, "", "é" * 50, "c"] * 30)
    parts = slices(texts, 200)
    assert pa.concat_arrays(parts) == texts and len(parts) > 10
    assert all(sum(len((t or "").encode()) for t in part.to_pylist()) <= 300 for part in parts)
    assert slices(texts.slice(0, 0))[0].to_pylist() == []
