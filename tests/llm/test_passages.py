"""Removal of repeated word passages against a plain search over small made-up documents."""

import random

import pytest

from cohortspark.llm.passages import remove_repeated_passages


def plain(docs, window):
    """The rule word by word: docs is a list of (doc_id, text)."""
    first = {}
    words = [(i, (text or "").encode().split()) for i, text in docs]
    for doc, w in words:
        rank = 2**63 - 1 if doc is None else doc
        for j in range(len(w) - window + 1):
            key = tuple(w[j : j + window])
            first[key] = min(first.get(key, rank), rank)
    out = []
    for doc, w in words:
        rank = 2**63 - 1 if doc is None else doc
        gone = set()
        for j in range(len(w) - window + 1):
            if first[tuple(w[j : j + window])] < rank:
                gone.update(range(j, j + window))
        kept = [x for k, x in enumerate(w) if k not in gone]
        out.append((doc, len(w), len(gone), b" ".join(kept).decode()))
    return sorted(out, key=repr)


def made_up(seed, window):
    """Documents that share passages of about the window's length, with copies, odd blanks and odd ids."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "bé", "c#", "dd", "über", "x" * 30]) + str(rng.randrange(40))
    shared = [" ".join(word() for _ in range(rng.randrange(window - 2, 3 * window))) for _ in range(6)]
    docs = []
    for i in range(60):
        parts = [rng.choice(shared) if rng.random() < 0.5 else " ".join(word() for _ in range(rng.randrange(1, 40)))
                 for _ in range(rng.randrange(1, 6))]
        docs.append((i * 3, rng.choice([" ", "\n", "\t \x0b"]).join(parts)))
    docs += [(500, docs[7][1]), (1, docs[7][1]), (501, ""), (502, None), (503, " \n "), (None, docs[3][1]), (None, "lone"),
             (504, "same " * 400), (505, "same " * 300), (506, docs[9][1]), (506, docs[9][1]), (506, docs[5][1])]
    rng.shuffle(docs)
    return docs


@pytest.mark.parametrize("window", [50, 20, 5])
def test_matches_plain_search(spark, window):
    docs = made_up(window, window)
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, kept string, rank int").repartition(5)
    got = sorted((tuple(r) for r in remove_repeated_passages(df, window).collect()), key=repr)
    assert got == plain(docs, window)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(df).count() == 0
