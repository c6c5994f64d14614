"""Removal of repeated byte strings against a plain search over small made-up documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cohortspark.llm import sketch
from cohortspark.llm.suffixes import earlier_match, later_copies, remove_repeated_strings


def plain(docs, length):
    first, out = {}, []
    ranked = [(doc, 2**63 - 1 if doc is None else doc, (text or "").encode()) for doc, text in docs]
    for _, rank, t in ranked:
        for j in range(len(t) - length + 1):
            first[t[j : j + length]] = min(first.get(t[j : j + length], rank), rank)
    for doc, rank, t in ranked:
        gone = [False] * len(t)
        for j in range(len(t) - length + 1):
            if first[t[j : j + length]] < rank:
                gone[j : j + length] = [True] * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((doc, len(t), sum(gone), spans, bytes(c for c, g in zip(t, gone, strict=True) if not g)))
    return sorted(out, key=repr)


def made_up(seed):
    """Documents that share stretches of about the minimum length, with copies, periodic text and odd ids."""
    rng = random.Random(seed)
    noise = lambda n: "".join(rng.choice("abcdeé ßx") for _ in range(n))
    shared = [noise(rng.randrange(40, 200)) for _ in range(8)]
    docs = [(i * 2, "".join(rng.choice(shared) if rng.random() < 0.5 else noise(rng.randrange(1, 90)) for _ in range(rng.randrange(1, 7))))
            for i in range(80)]
    docs += [(500, docs[7][1]), (1, docs[7][1]), (501, ""), (502, None), (None, docs[3][1]), (503, "ab" * 300), (504, "ab" * 200),
             (505, "z" * 49), (506, "z" * 50), (507, "z" * 51), (508, docs[9][1]), (508, docs[9][1]), (508, docs[5][1])]
    rng.shuffle(docs)
    return docs


@pytest.mark.parametrize(("length", "frequent"), [(50, 200), (50, 3), (40, 200)])
def test_matches_plain_search(spark, monkeypatch, length, frequent):
    monkeypatch.setattr(sketch, "FREQUENT", frequent)
    docs = made_up(length + frequent)
    df = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, kept string").repartition(5)
    got = sorted((tuple(map(lambda x: bytes(x) if isinstance(x, bytearray) else x, r)) for r in remove_repeated_strings(df, length).collect()), key=repr)
    assert got == plain(docs, length)


def test_earlier_match_finds_smaller_on_either_side():
    rng = np.random.default_rng(1)
    for _ in range(50):
        rank, shares = rng.integers(0, 6, 40), rng.random(40) < 0.7
        shares[0] = False
        group = np.cumsum(~shares)
        want = [bool((rank[group == g] < r).any()) for g, r in zip(group, rank, strict=True)]
        assert earlier_match(rank, shares).tolist() == want


def test_a_task_without_open_stretches():
    columns = {"key": pa.int64(), "rank": pa.int64(), "text_key": pa.int64(), "at": pa.int64(), "windows": pa.int32(), "piece": pa.binary()}
    assert later_copies(pa.schema(columns).empty_table(), 50).num_rows == 0


def test_copies_only(spark):
    text = "only copies of one text, many times over, " * 5
    df = spark.createDataFrame([(i, text) for i in range(50)], "doc_id long, text string").repartition(5)
    assert sum(r.n_removed for r in remove_repeated_strings(df).collect()) == 49 * len(text)


def test_empty_table(spark):
    assert remove_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0
