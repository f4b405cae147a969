"""The ranking equals scoring every document in plain Python."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from paddock.llm import ranked_search
from paddock.llm.ranked_search import Treap, ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
fold = lambda text: TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, count=20):
    terms = [(i, Counter(fold(text))) for i, text in docs]
    found, total = sum(bool(c) for _, c in terms), sum(sum(c.values()) for _, c in terms)
    holders = Counter(t for _, c in terms for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in terms:
            m = 75 + 25 * sum(c.values()) * found // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * found + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in fold(text) if t in c)
            scored.append((-score, math.inf if i is None else i))
        out += [(item, rank + 1, None if i == math.inf else i, -s) for rank, (s, i) in enumerate(sorted(scored)[:count]) if s]
    return sorted(out, key=str)


@pytest.mark.parametrize("shard,ranges", [(16_000_000, 256), (3000, 2)])
def test_equals_brute_force(spark, monkeypatch, shard, ranges):
    monkeypatch.setattr(ranked_search, "SHARD_BYTES", shard)
    monkeypatch.setattr(ranked_search, "RANGES_AT_ONCE", ranges)
    monkeypatch.setattr(ranked_search, "TERMS_AT_ONCE", 30)
    r = random.Random(4)
    word = lambda: r.choice(["The", "of", "", "É", "naïve"]) + "abcdefgh"[int(r.random() ** 3 * 8)] * r.randint(1, 3)
    text = lambda n: r.choice([" ", "-", "\n", "…", "\x00"]).join(word() for _ in range(n))
    docs = [(i * 7 % 401, text(r.randint(0, 60))) for i in range(300)] + [(1000, None), (1001, ""), (1002, "!?"), (None, "abba"), (1003, text(9000))]
    docs += [docs[5], (1004, docs[6][1]), (1005, docs[6][1])]
    items = [(i, text(r.randint(1, 25))) for i in range(12)] + [(90, None), (91, "zzz"), (None, "abba ABBA"), (3, "a a a b")]
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, rank int").repartition(3)
    got = ranked_documents(df, spark.createDataFrame(items, "item_id int, text string")).collect()
    assert sorted(((r.item_id, r.rank, r.doc_id, r.score) for r in got), key=str) == brute_force(docs, items)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_documents(docs.limit(0), items).count() == 0
    assert ranked_documents(docs.filter("doc_id = 2"), items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in ranked_documents(docs, items).collect()] == [(1, 1, 1)]


def test_tree_survives_packing():
    random_ = np.random.default_rng(2)
    cells = np.unique(random_.integers(0, 90, (400, 2)), axis=0)
    values = random_.integers(1, 10**6, len(cells))
    masks, greatest = Treap.cells(cells[:, 0], cells[:, 1], values)
    back = Treap.unpacked(np.zeros(1), np.zeros(1), *Treap.packed(masks, greatest))
    assert all((a == b[1:]).all() for a, b in zip(greatest, back.greatest)) and greatest[0] == [values.max()]
    for row in range(0, 90, 11):
        columns, scores = back.best(np.array([row]), np.array([3]), 100, 1)
        own = cells[:, 0] == row
        assert dict(zip(columns.tolist(), scores.tolist())) == dict(zip(cells[own, 1].tolist(), (3 * values[own]).tolist()))
