"""Sharding: balance in all three measures, gapless slots, equal texts together unless they are too many."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np

from cohortspark.llm.sharding import FRAME, assign_shards, place_items

SCHEMA = "doc_id long, text string, shard string"


def test_places_items_where_they_fit():
    weights = np.array([[4, 1, 1], [1, 4, 1], [1, 1, 4], [4, 1, 1], [1, 4, 1], [1, 1, 4]], float)
    places = place_items(weights, 2)
    assert all(np.array_equal(weights[places == s].sum(axis=0), [6, 6, 6]) for s in (0, 1))


def test_shards_are_balanced_and_numbered(spark):
    rng = random.Random(1)
    texts = ["w " * rng.randint(1, 300) + str(i) for i in range(3000)] + ["a copy of many"] * 1500 + ["twin", "twin", "", None, "ü" * 20_000]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], SCHEMA)
    rows = assign_shards(docs, 6).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    slots, size = defaultdict(list), Counter()
    for r in rows:
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + FRAME, zlib.crc32(text))
        slots[r.shard].append(r.slot)
        size[r.shard] += r.size
    assert set(slots) == set(range(6))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(size.values()) < 1.1 * min(size.values())
    assert max(map(len, slots.values())) < 1.2 * min(map(len, slots.values()))
    assert len({r.shard for r in rows if texts[r.doc_id] == "twin"}) == 1


def test_copies_that_fit_a_shard_stay_together(spark):
    words = lambda i: " ".join(f"w{i}x{k}" for k in range(40))
    texts = [words(i) for i in range(600)] + [words(9999)] * 60
    rows = assign_shards(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA), 6).collect()
    assert len({r.shard for r in rows if r.doc_id >= 600}) == 1
    size = Counter()
    for r in rows:
        size[r.shard] += r.size
    assert max(size.values()) < 1.1 * min(size.values())


def test_repeated_and_missing_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a", ""), (None, None, ""), (1, "b", ""), (1, "b", "")], SCHEMA)
    rows = assign_shards(docs, 2).collect()
    assert len(rows) == 4
    assert len({(r.shard, r.slot) for r in rows}) == 4
    assert assign_shards(docs.limit(0), 2).collect() == []
