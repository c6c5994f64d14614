"""Language identification: the sum over segmentations against a plain one, and accuracy on held-out documents."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortspark.llm import languages as lang

PIECES = sorted({bytes([b]) for b in range(256)} | {b" a", b"ab", b"abc", b"ba", b" ab", b"cab"})


def plain(word, chance):
    """The sum of products over all segmentations, cut by cut."""
    return 1.0 if not word else sum(chance[word[:n]] * plain(word[n:], chance) for n in range(1, len(word) + 1) if word[:n] in chance)


def test_forward_sums_all_segmentations():
    rng = np.random.default_rng(1)
    chances = rng.random((len(PIECES), 2)) / 50
    words = [bytes(rng.choice(list(b"abc"), rng.integers(0, 9)).astype(np.uint8)) for _ in range(40)]
    lattice = lang.Lattice(PIECES)
    data, first, size, order = lang._longest_first(words)
    edges, table = lattice.edges(data, first, size), np.vstack([chances, [0, 0]])
    total, _ = lattice.forward(edges, first, size, table)
    for i in range(2):
        chance = dict(zip(PIECES, chances[:, i], strict=True))
        want = [math.log(plain(b" " + words[k], chance)) for k in order]
        assert np.allclose(total[:, i], want)
        # Expected counts are the slope of the log probability in the logarithm of each chance.
        found = lattice.expected(edges, first, size, table[:, i : i + 1], np.ones(len(words)))
        for piece in (b"ab", b" a", b"c"):
            at = PIECES.index(piece)
            more = table[:, i : i + 1].copy()
            more[at] *= 1 + 1e-6
            assert found[at] == pytest.approx((lattice.forward(edges, first, size, more)[0] - total[:, i : i + 1]).sum() / 1e-6, rel=1e-3, abs=1e-5)


def test_long_words_keep_their_probability():
    lattice, table = lang.Lattice(PIECES), np.vstack([np.full((len(PIECES), 1), 1e-6), [0]])
    data, first, size, _ = lang._longest_first([b"x" * 250, b"x" * 31, b"x" * 32, b""])
    assert np.allclose(lattice.forward(lattice.edges(data, first, size), first, size, table)[0][:, 0], size * math.log(1e-6))


def test_odd_rows(spark):
    text = {"en": "the weather is good and the house is old", "de": "das Wetter ist gut und das Haus ist alt"}
    rows = [(i, text[x], x, 1.0) for i, x in enumerate(["en", "de"] * 10)]
    model = lang.fit(spark.createDataFrame([*rows, (50, None, "fr", 1.0), (51, "mot", None, 1.0)], "doc_id long, text string, lang string, score double"), lang.read_pieces())
    assert model.languages == ["de", "en"]
    asked = [(1, "The HOUSE is good"), (1, "Das Haus ist gut"), (None, "und das"), (3, None), (4, ""), (5, "12 + 7 = 19 %"), (6, "the " * 300_000), (7, "x" * 1_000_000)]
    df = spark.createDataFrame([(*r, "en", 0.0) for r in asked], "doc_id long, text string, lang string, score double")
    got = [(r.doc_id, r.lang_pred) for r in lang.identify(df, model).collect()]
    assert got[:7] == [(1, "en"), (1, "de"), (None, "de"), (3, "und"), (4, "und"), (5, "und"), (6, "en")] and len(got) == 8
    nothing = lang.fit(df.where("false"), lang.read_pieces())
    assert {(r.lang_pred, r.score) for r in lang.identify(df, nothing).collect()} == {("und", 0.0)}
    assert lang.identify(df.where("false"), model).count() == 0


def test_held_out_accuracy(spark, small):
    got = lang.document_languages(spark, small)
    true = spark.read.parquet(os.path.join(small, "documents.parquet")).select("doc_id", "lang")
    right, rows = got.join(true, "doc_id").where("held_out").agg(F.sum((F.col("lang_pred") == F.col("lang")).cast("int")), F.count("*")).first()
    assert rows > 20 and right / rows > 0.95
