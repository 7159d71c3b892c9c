"""The conversation trie against a plain one, on small made-up turns."""

import hashlib
import random
from collections import defaultdict

import pytest


def expected(convs):
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in sorted(convs):
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
            if d:
                children[turns[:d - 1]].add(turns[:d])
    ends, leaves, saved = defaultdict(list), {}, {}
    for conv, turns in sorted(convs):
        ends[turns].append(str(conv))
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    return sorted((m[0], len(n), members[n[:-1]][0] if n else -1, len(m), len(children[n]), leaves[n], saved[n],
                   hashlib.sha256(",".join(ends[n]).encode()).hexdigest()) for n, m in members.items())


@pytest.mark.parametrize("held", [5, 1 << 18])
def test_trie_equals_a_plain_one(spark, monkeypatch, held):
    from candela.llm import prefix_trie
    monkeypatch.setattr(prefix_trie, "HELD_TURNS", held)
    draw = random.Random(5)
    convs = {k: tuple((draw.choice("ua"), draw.choice(["é", "yes", ""])) for _ in range(draw.choice([0, 1, 2, 5, 9]))) for k in range(-3, 150)}
    long = tuple(("u", str(k)) for k in range(700))
    convs |= {200: long, 201: long, 202: long[:300], 203: long[:300] + (("u", "other"),), 204: ()}
    rows = [(k, [(r or None, t or None) for r, t in turns], 7) for k, turns in convs.items()]
    rows += [rows[5], (None, [("u", "no id")], 7), (205, None, 7)]
    convs[205] = ()
    table = spark.createDataFrame(rows, "conv_id bigint, turns array<struct<role:string,text:string>>, depth int").repartition(3)
    got = prefix_trie.conversation_trie(table).collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in got) == expected(list(convs.items()))
    assert prefix_trie.conversation_trie(table.limit(0)).count() == 0


def test_two_fattest_number():
    from candela.llm.prefix_trie import two_fattest
    for low in range(40):
        for high in range(low + 1, 40):
            assert two_fattest(low, high) == max(range(low + 1, high + 1), key=lambda n: n & -n)
