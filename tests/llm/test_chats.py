"""Chat formatting: exact round trip and mask, with made-up turns that hold control strings."""

import random

from hypothesis import given
from hypothesis import strategies as st

from cohortspark.llm.chats import BREAK, CONTROL, END, escape, format_chats, read_back, unescape

PIECES = [*CONTROL, BREAK, "<", "[", "|", "turn", "s>", "é", "日本", "\n", " ", "  \n", "ok.", "'ll", "🙂", "INST]"]


@given(st.lists(st.sampled_from(PIECES), max_size=12).map("".join))
def test_escape_is_reversible(text):
    safe = escape(text)
    assert unescape(safe) == text
    assert not any(mark in safe for mark in CONTROL)


def test_round_trip_and_mask(spark):
    rng = random.Random(9)
    rows = []
    for conv in range(60):
        for turn in range(rng.randrange(1, 7)):
            text = "".join(rng.choice(PIECES) for _ in range(rng.randrange(12)))
            rows.append((conv, turn, rng.choice(["user", "assistant", "system", "a" + END, None]), text if rng.random() < 0.95 else None))
    rows += [(70, 1, "assistant", "same"), (70, 1, "assistant", "same"), (70, None, "user", "x"), (None, 0, "assistant", "y"), (71, 0, "assistant", "long " * 50_000)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, tokens int").repartition(3)
    got = {r.conv_id: r for r in read_back(format_chats(df)).collect()}
    want = {}
    for conv, turn, role, text in sorted(((c, -1 if t is None else t, r or "", x or "") for c, t, r, x in rows), key=lambda r: (str(r[0]), *r[1:])):
        want.setdefault(conv, []).append((role, text))
    assert got.keys() == want.keys()
    for conv, turns in want.items():
        assert got[conv].turns == "".join(f"{r}\n{t}\n" for r, t in turns)
        assert got[conv].loss_text == "".join(t for r, t in turns if r == "assistant")
        assert got[conv].n_turns == len(turns)


def test_empty_table(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert format_chats(df).count() == 0
