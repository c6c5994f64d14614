"""Benchmark passages in documents against a plain search over small made-up texts."""

import random
import re

import pytest

from cohortspark.llm import benchmarks


def words(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items):
    out = []
    for doc, text in docs:
        w, hit, ids = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            n = min(13, len(p))
            for k in range(len(p) - n + 1 if n else 0):
                for j in range(len(w) - n + 1):
                    if w[j : j + n] == p[k : k + n]:
                        hit.update(range(j, j + n))
                        ids |= {item} - {None}
        out.append((doc, len(w), len(hit), sorted(ids), bool(hit) and 20 * len(hit) >= len(w)))
    return sorted(out, key=repr)


def made_up(seed):
    rng = random.Random(seed)
    word = lambda: rng.choice(["Tha", "tha", "är", "E5", "on", "in", "re"]) + rng.choice(["", "st", "ÉR", "7"])
    run = lambda n: rng.choice([" ", ", ", "\n"]).join(word() for _ in range(n))
    items = [(i, run(rng.randrange(1, 40) if i % 4 else 30)) for i in range(20)]
    items = [(i, t) for i, t in items if len(words(t)) > 4] + [(90, "tha7"), (91, "är är"), (92, ""), (93, None), (None, run(20)), (5, run(15)), (94, items[0][1])]
    docs = []
    for i in range(60):
        parts = [run(rng.randrange(1, 60))]
        for _ in range(rng.randrange(3)):
            piece = (rng.choice(items)[1] or "").split(" ")
            a = rng.randrange(len(piece))
            parts.append(" ".join(piece[a // 3 :]).upper() if rng.random() < 0.3 else " ".join(piece[a // 3 :]))
        docs.append((i, " ".join(parts)))
    return [*docs, (100, ""), (101, None), (None, items[0][1]), (102, items[0][1]), (102, items[0][1]), (102, "x")], items


@pytest.mark.parametrize("block", [16 << 20, 700])
def test_matches_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(benchmarks, "BLOCK_BYTES", block)
    docs, items = made_up(4)
    df = spark.createDataFrame([(i, t, 7) for i, t in docs], "doc_id long, text string, n_hit int").repartition(4)
    found = benchmarks.find_items(df, spark.createDataFrame(items, "item_id long, text string"))
    got = [(r.doc_id, r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in found.collect()]
    assert sorted(got, key=repr) == plain(docs, items)


def test_empty_tables(spark):
    none, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert benchmarks.find_items(none, items).count() == 0
    assert [tuple(r)[2:] for r in benchmarks.find_items(one, items).collect()] == [(2, 0, [], False)]
