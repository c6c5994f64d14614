"""The n-gram join against all pairs of small made-up documents."""

import random

import pytest

from cohortspark.llm import near_copies as near


def grams(text):
    w = (text or "").encode().split()
    return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def plain(docs):
    """doc_id -> (class_id, n_links, n_copies) by comparing every two documents."""
    sets = {i: grams(t) for i, t in docs}
    linked = {i: {j for j in sets if sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} | {i} for i in sets}
    out = {}
    for i in sets:
        seen, todo = {i}, [i]
        while todo:
            for j in linked[todo.pop()] - seen:
                seen.add(j)
                todo.append(j)
        out[i] = (min(seen), len({sets[j] for j in linked[i]} - {sets[i]}), sum(sets[j] == sets[i] for j in sets) if sets[i] else 1)
    return out


def made_up(seed):
    rng = random.Random(seed)
    word = lambda: "w" + str(rng.randrange(500))
    docs = []
    for _ in range(25):
        base = [word() for _ in range(rng.randrange(3, 150))]
        for _ in range(rng.randrange(1, 9)):
            w = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
                w[rng.randrange(len(w))] = word()
            docs.append(" ".join(w))
    docs += ["", " \n", None, "one", "one", "one two", docs[0], docs[0]]
    rng.shuffle(docs)
    return list(enumerate(docs))


@pytest.mark.parametrize("block", [512, 7])
def test_matches_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near, "BLOCK_ROWS", block)
    docs = made_up(3)
    df = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, node int").repartition(4)
    rows = near.near_copies(df).collect()
    assert {r.doc_id: (r.class_id, r.n_links, r.n_copies) for r in rows} == plain(docs)
    assert sorted(r.doc_id for r in rows if r["first"]) == sorted({r.class_id for r in rows})


def test_repeated_rows_and_missing_ids(spark):
    text = " ".join(map(str, range(30)))
    df = spark.createDataFrame([(1, text), (1, text), (None, text), (None, None), (1, "other words here")], "doc_id long, text string")
    rows = sorted(tuple(r[c] for c in ("doc_id", "class_id", "n_copies", "first", "same_rows")) for r in near.near_copies(df).collect() if r.doc_id)
    assert rows == [(1, 1, 1, True, 1), (1, 1, 3, True, 2)]


def test_a_common_template_makes_no_group(spark):
    rng = random.Random(5)
    template = [f"t{i}" for i in range(120)]
    docs = [(i, " ".join(template + [f"w{rng.randrange(10**6)}" for _ in range(60)])) for i in range(1500)]
    docs.append((2000, docs[7][1] + " more"))
    df = spark.createDataFrame(docs, "doc_id long, text string")
    seen = []
    real = near.components
    near.components = lambda edges: seen.append(edges.count()) or real(edges)
    try:
        rows = near.near_copies(df).collect()
    finally:
        near.components = real
    assert seen[0] < 50  # of more than a million pairs
    assert {r.doc_id for r in rows if r.n_links} == {7, 2000}


def test_bands_reach_recall():
    for similarity in (0.5, 0.8, 0.95):
        bands, rows = near.choose_bands(similarity)
        assert 1 - (1 - similarity**rows) ** bands >= near.RECALL and bands * rows <= near.MOST_HASHES


def test_empty_table(spark):
    assert near.near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
