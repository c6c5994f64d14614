"""Quality rules against plain Python counts over small made-up documents."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from cohortspark.llm.lines import line_rules, without_lines


def plain(text):
    text = text or ""
    w = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
    seen, covered = Counter(windows), set()
    for i, x in enumerate(windows):
        if seen[x] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    failed = len(w) < 50 or 100 * len(covered) > 50 * len(w)
    return (len(w), sum(map(len, w)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed)


def test_counts_match_plain_python(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(150):
        n = rng.choice([0, 1, 2, 3, 5, 60, 300])
        texts.append("".join(rng.choice(["a", "b#", "é", "<d>", "word", "𝒳y"]) + str(rng.randrange(rng.choice([1, 3, 90]))) + rng.choice([" ", "  ", "\n", "\t", "\x0b", " ", "\r\n"]) for _ in range(n)))
    texts += [None, "", "\n\n", " \x1c ", "same line here\n" * 80, "x " * 500]
    rows = list(enumerate(texts))
    rows += [rows[10], (None, texts[11])]
    df = spark.createDataFrame([(i, t, None if i == 5 else "h", "x") for i, t in rows], "doc_id long, text string, source string, words string")
    got = [tuple(r) for r in line_rules(df).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()]
    assert sorted(got, key=repr) == sorted(((i, *plain(t)) for i, t in rows), key=repr)


def test_boilerplate_and_copies(spark):
    rng = random.Random(6)
    text = lambda n: "\n".join(" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(10)) for _ in range(n))
    menu = text(9).replace("\n", " 2\n")
    copied = text(8)
    rows = [(i, menu + "\n" + text(20), "a") for i in range(40)] + [(i, menu.replace("2", "7") + "\n" + text(2), "a") for i in range(40, 50)]
    rows += [(i, copied, "a") for i in range(50, 150)] + [(i, menu + "\n" + text(2), "b") for i in range(150, 155)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    found = line_rules(df)
    assert {r.doc_id for r in found.where("not kept").collect()} == set(range(40, 50))
    cleaned = df.join(found.drop("text_key"), "doc_id").select("doc_id", without_lines(F.col("text"), F.col("boilerplate")).alias("t"))
    for doc, t in cleaned.collect():
        want = rows[doc][1]
        assert t == ("\n".join(want.split("\n")[9:]) if doc < 50 else want)


def random_lines(rng, n):
    return "\n".join(" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(10)) for _ in range(n))


def test_pages_with_few_own_lines(spark):
    rng = random.Random(8)
    rows = []
    for host in range(12):
        menu = random_lines(rng, 9)
        rows += [(1, menu + "\n" + random_lines(rng, 2), f"menu {host}") for _ in range(40)]
        story = random_lines(rng, 30)
        rows += [(2, story + "\n" + random_lines(rng, 1), f"near copies {host}") for _ in range(40)]
    found = line_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {(r.doc_id, r.kept) for r in found.collect()} == {(1, False), (2, True)}


def test_shared_line_with_a_much_copied_page(spark):
    rng = random.Random(9)
    footer = random_lines(rng, 1)
    pages = [random_lines(rng, 12) + "\n" + footer for _ in range(100)]
    rows = [(i, pages[i], "a") for i in range(100)] + [(0, pages[0], "a")] * 2000
    found = line_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(found) == 2100 and {(r.n_boilerplate_chars, r.kept) for r in found} == {(len(footer), True)}


def test_empty_table(spark):
    assert line_rules(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
