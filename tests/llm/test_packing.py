"""Packing: every token has one place, sequences never overflow, copies never share one."""

import random
from collections import defaultdict

from cohortspark.llm.packing import pack, pack_near_copies_apart, packed_texts

SCHEMA = "doc_id long, text string, source string, sequence string"


def packed(spark, rows, room):
    return pack(spark.createDataFrame(rows, SCHEMA), room).collect()


def test_all_tokens_are_placed_once(spark):
    rng = random.Random(2)
    rows = [(i, "x" * rng.choice([0, 5, 40, 99, 100, 101, 250, 1000]) + str(i), rng.choice(["a", "a", "b", None]), "")
            for i in range(400)]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packed(spark, rows, 100):
        pieces[r.doc_id].append((r.start, r.start + r.length))
        sequences[r.sequence].append((r.at, r.at + r.length))
    for doc, text, *_ in rows:
        spans = sorted(pieces[doc])
        assert (spans[0][0], spans[-1][1]) == (0, len(text))
        assert all(a[1] == b[0] for a, b in zip(spans, spans[1:], strict=False))
    for spans in sequences.values():
        spans.sort()
        assert spans[-1][1] <= 100
        assert all(a[1] < b[0] for a, b in zip(spans, spans[1:], strict=False))
    used = sum(len(t) for _, t, *_ in rows)
    assert len(sequences) < 1.2 * used / 100


def test_copies_never_share_a_sequence(spark):
    rows = [(i, "Same  text" if i % 2 else "same text ", f"s{i % 5}", "") for i in range(40)]
    rows += [(100 + i, f"filler {i}", "s0", "") for i in range(40)]
    held = [r.sequence for r in packed(spark, rows, 1000) if r.doc_id < 100]
    assert len(held) == len(set(held)) == 40


def test_near_copies_never_share_a_sequence(spark):
    words = [f"word{i}" for i in range(100)]
    near = [" ".join([*words[:i], f"other{i}", *words[i + 1 :]]) for i in range(0, 100, 5)]
    rows = [(None if i == 3 else i, x.upper() if i % 2 else x, "a", "") for i, x in enumerate(near)]
    rows += [(i, "Same  text" if i % 2 else "same text ", "a", "") for i in range(100, 120)]
    rows += [(i, f"filler {i}", "b", "") for i in range(200, 240)] + [(300, None, None, "")]
    got = pack_near_copies_apart(spark.createDataFrame(rows, SCHEMA), 5000).collect()
    assert len(got) == len(rows)
    for low, high in ((0, 100), (100, 200)):
        held = [r.sequence for r in got if low <= (3 if r.doc_id is None else r.doc_id) < high]
        assert len(held) == len(set(held)) == 20


def test_pieces_hold_the_texts(spark):
    rows = [(1, "ü" * 130, "a", ""), (1, "ü" * 130, "a", ""), (2, "short", None, ""), (None, "no id", "b", ""), (None, None, "b", ""), (3, "x" * 200, "b", "")]
    got = sorted(packed_texts(spark.createDataFrame(rows, SCHEMA), 100).collect(), key=lambda r: (r.sequence, r.at))
    assert all(len(r.piece) == r.length for r in got)
    texts = defaultdict(list)
    for r in sorted(got, key=lambda r: r.start):
        texts[r.doc_id, r.text_key].append(bytes(r.piece))
    joined = sorted(b"".join(x) for (doc, _), x in texts.items() if doc != 1)
    assert joined == sorted((t or "").encode() for i, t, *_ in rows if i != 1)
    assert sum(r.length for r in got if r.doc_id == 1) == 2 * 260


def test_sequences_match_a_plain_search(spark):
    """Best fit, computed by looking at every open sequence for every document."""
    rng = random.Random(4)
    rows = [(i, "y" * rng.randrange(1, 95) + f"{i % 30}", rng.choice("abc"), "") for i in range(120)]
    placed = packed(spark, rows, 100)
    total = sum(len(t) + 1 for _, t, *_ in rows) / 100
    slots = {s: max(1, round(2 * sum(r[2] == s for r in rows) / total)) for s in "abc"}
    clusters = {i: t for i, t, *_ in rows}
    order = sorted(rows, key=lambda r: (-len(r[1]), r[0]))
    open_, want = [], {}
    for i, text, source, _ in order:
        need = len(text) + 1
        fits = [s for s in open_ if s["left"] >= min(need, 100) and s["texts"].isdisjoint([clusters[i]]) and s["sources"].count(source) < slots[source]]
        least = min((s["left"] for s in fits), default=100)
        want[i] = least
        at = next((s for s in fits if s["left"] == least), None)
        if at is None:
            at = {"left": 100, "texts": set(), "sources": []}
            open_.append(at)
        at["left"] -= min(need, 100)
        at["texts"].add(clusters[i])
        at["sources"].append(source)
    assert {r.doc_id: 100 - r.at for r in placed} == want


def test_odd_rows(spark):
    rows = [(None, None, None, ""), (1, "", None, ""), (1, "", None, ""), (2, "ü" * 50, "a", "")]
    got = packed(spark, rows, 100)
    assert sorted((r.doc_id or 0, r.length) for r in got) == [(0, 0), (1, 0), (1, 0), (2, 100)]
    assert packed(spark, [], 100) == []
