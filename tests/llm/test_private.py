"""Personal data: the tagger's accuracy on held-out lines, and patterns and redaction on made-up texts."""

import re
import time

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortspark.llm.private import KINDS, find_private, labelled_lines, pattern_spans, personal, redact_private, secrets, train_tagger
from cohortspark.llm.tagger import Tagger, char_ids, tag_texts


@pytest.fixture(scope="module")
def tagger():
    return train_tagger(labelled_lines(4000, 1))


def marked(ids):
    return np.flatnonzero(((ids >= 48) & (ids <= 57)) | (ids == 64))


def test_held_out_accuracy(tagger):
    lines = labelled_lines(400, 77)
    ids = [char_ids(text) for text, _ in lines]
    right = wrong = missed = 0
    for (_, spans), tagged in zip(lines, tag_texts(tagger, ids, [marked(x) for x in ids]), strict=True):
        got, want = {(KINDS[t - 1], a, b) for t, a, b in tagged}, set(spans)
        right, wrong, missed = right + len(got & want), wrong + len(got - want), missed + len(want - got)
    assert 2 * right / (2 * right + wrong + missed) > 0.97


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    tagger = Tagger(3, 4)
    tagger.p = {k: v + rng.standard_normal(v.shape) * 0.1 for k, v in tagger.p.items()}
    ids, gold = rng.integers(0, 130, (5, 7)), rng.integers(0, 3, (5, 7))
    _, slopes = tagger.gradients(ids, gold)
    for name, value in tagger.p.items():
        at = (ids[1, 2], 3) if name.endswith("in") else tuple(rng.integers(0, s) for s in value.shape)
        losses = []
        for change in (1e-3, -2e-3):
            value[at] += change
            losses.append(tagger.gradients(ids, gold)[0])
        value[at] += 1e-3
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(slopes[name][at], abs=2e-5)


def test_spans_cross_windows(tagger):
    # Made-up secrets at every distance from a window's edge.
    for shift in range(0, 97, 7):
        text = "the an er " * 20 + "x" * shift + " token = \"9f86d081884c7d659a2feaa0c55ad015a3bf4f1b\" and so on " * 3
        ids = char_ids(text)
        found = secrets(text, [], tag_texts(tagger, [ids], [marked(ids)])[0])
        assert [text[a:b] for _, a, b in found] == ["9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"] * 3


def test_long_secret_is_found_whole():
    key = "9f86d081c7" * 100  # made up
    text = f"token = {key} and so on"
    secret = KINDS.index("secret") + 1
    for parts in ([(8, 1008)], [(300, 900)], [(8, 300), (500, 800)], [(500, 570)]):
        assert secrets(text, [], [(secret, *part) for part in parts]) == [("secret", 8, 1008)]
    assert secrets(text, [], [(secret, 500, 530)]) == [] and secrets(text, [("card", 20, 40)], [(secret, 8, 1008)]) == []


def test_patterns():
    assert pattern_spans("a.b+c@mail-1.example.com. 1.2.3.4 1.2.3.256; 4111 1111-1111 1111, 4111111111111112, +1 (555) 010-9999, +12") == [
        ("email", 0, 24), ("ip", 26, 33), ("card", 45, 64), ("phone", 84, 101)]
    assert pattern_spans("é @ x@y 300.1.1.1.1") == []


def plain_patterns(text):
    """The same patterns, tried at every place."""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) <= 255]
    for kind, pattern, low, high in (("card", r"[0-9]([\x20-]?[0-9])+", 13, 19), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 9, 15)):
        for m in re.finditer(pattern, text):
            numbers = [int(c) for c in m[0] if c in "0123456789"][::-1]
            sums = sum(n if i % 2 == 0 else sum(divmod(2 * n, 10)) for i, n in enumerate(numbers))
            if low <= len(numbers) <= high and (kind == "phone" or sums % 10 == 0):
                found.append((kind, *m.span()))
    return found


@given(st.lists(st.sampled_from(["a", "b.c", "@", ".", "1", "0", "255", "256", "4111111111111111", "+49", "(", ") ", "-", " ", "_", "%", "é", "00012."]), max_size=25).map("".join))
def test_patterns_match_plain_ones(text):
    assert pattern_spans(text) == plain_patterns(text)


def test_very_long_runs_take_seconds(spark, tagger):
    runs = ["7" * 1_000_000, "a" * 1_000_000 + "@", "9" * 5000 + ".1.2.3", "1." * 100_000, "a@" * 100_000]
    df = spark.createDataFrame(list(enumerate(runs)), "doc_id long, text string").repartition(5)
    started = time.monotonic()
    assert sum(len(r.base_spans) for r in find_private(df, tagger).collect()) == 25_000
    assert time.monotonic() - started < 90


def test_tagged_where_patterns_fail(tagger):
    # Made-up personal data beside other digits, or with letters that the patterns don't know.
    texts = {
        "pay by card 12 5105 1051 0510 5100 today": [("card", "5105 1051 0510 5100")],
        "call +49 (301) 234-5678 2021 10 or later": [("phone", "+49 (301) 234-5678")],
        "pay by card 12 5105 1051 0510 5101 today": [],
    }
    for text, want in texts.items():
        ids = char_ids(text)
        assert pattern_spans(text) == []
        assert [(k, text[a:b]) for k, a, b in personal(text, [], tag_texts(tagger, [ids], [marked(ids)])[0])] == want


def test_form_of_tagged_parts():
    tag = lambda kind, text, part: [(KINDS.index(kind) + 1, text.index(part), text.index(part) + len(part))]
    cases = [  # made up
        ("card", "4111 1111 1111 1111 5500 0000 0000 0004", "4111 1111 1111 1111 5500 0000 0000 0004", ["4111 1111 1111 1111", "5500 0000 0000 0004"]),
        ("card", "no 7 4111-1111-1111-1111", "111-1111-1111-11", ["4111-1111-1111-1111"]),
        ("card", "7" * 90 + "4111111111111111", "4111111111111111", []),
        ("ip", "at 2021.10.192.168.1.7 ok", "192.168.1.7", ["192.168.1.7"]),
        ("ip", "at 2021.10.192.368.1.7 ok", "192.368.1.7", []),
        ("email", "to jo@exämple.org now", "jo@exämple.org", ["jo@exämple.org"]),
        ("email", "at 5 @ noon", "5 @ noon", []),
        ("phone", "+12 (345) 678-9012", "(345) 678-9012", ["+12 (345) 678-9012"]),
        ("phone", "in 2021 or 2022", "2021 or 2022", []),
    ]
    for kind, text, part, want in cases:
        assert sorted(text[a:b] for _, a, b in personal(text, [], tag(kind, text, part))) == sorted(want)
        assert personal(text, [("email", 0, len(text))], tag(kind, text, part)) == []


def test_documents(spark, tagger):
    key = "AK" + "IAQX7PLM2ZT9RWB4"  # made up
    rows = [(1, f"é me@x.org and {key} ok"), (2, None), (3, ""), (None, "call +49 (30) 123-4567"), (1, f"é me@x.org and {key} ok"), (4, "version 3.0 of 2021, page 12")]
    rows += [(5, "plain words only. " * 20_000 + key)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, spans int").repartition(2)
    found = find_private(df, tagger)
    spans = sorted(((r.doc_id, [(s.kind, s.start, s.end) for s in r.spans]) for r in found.collect()), key=repr)
    end = 18 * 20_000
    one = (1, [("email", 2, 10), ("secret", 15, 33)])
    assert spans == sorted([one, one, (2, []), (3, []), (4, []), (5, [("secret", end, end + 18)]), (None, [("phone", 5, 22)])], key=repr)
    texts = {r.doc_id: r.text for r in redact_private(df, tagger).collect()}
    assert texts[1] == "é <email> and <secret> ok" and texts[None] == "call <phone>" and texts[2] is None
    assert redact_private(df, tagger).columns == df.columns


def test_empty_table(spark, tagger):
    assert find_private(spark.createDataFrame([], "doc_id long, text string"), tagger).count() == 0
