"""Find personal data and secrets in texts: fixed patterns, and a trained tagger for what patterns don't know."""

from __future__ import annotations

import random
import re
import string
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import accumulate, islice, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.tables import digest, read_table
from cohortspark.llm.tagger import PAD, WIDTH, Tagger, char_ids, tag_texts
from cohortspark.llm.textscan import Texts, blocks

KINDS = ("email", "ip", "card", "phone", "secret")
# No pattern is tried again inside a run that it failed on, so that very long runs take time in proportion.
EMAIL_HERE = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])" + EMAIL_HERE.pattern)
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: An email address that may hold letters of any script.
WIDE_EMAIL = re.compile(r"(?<![\w.%+-])[\w.%+-]+@[\w-]+(\.[\w-]+)+")
#: All digits that stand together, with the plus of a phone number.
DIGITS = re.compile(r"(?<![0-9+])\+?[0-9]+")
#: Characters before and after a tagged part in which its true borders are looked for; a mailbox name has 64 at most.
MARGIN = 64
#: Labelled lines that the tagger is trained on.
TRAINING_LINES = 4000
#: A secret that the tagger finds has at least so many letters and digits, digits among them.
LEAST_SECRET = 12
RUN = re.compile(f"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{{{LEAST_SECRET},}}")
LONGEST_TRAINED = 64
#: Everything looked for holds one of these.
SIGNS = np.isin(np.arange(256), list(b"0123456789@"))
SPANS = "array<struct<kind:string,start:int,end:int>>"


def digits(text: str) -> list[int]:
    return [int(c) for c in text if c in string.digits]


def is_address(text: str) -> bool:
    """Whether all parts between the dots are at most 255."""
    return all(len(x) <= 3 and int(x or 0) <= 255 for x in (part.lstrip("0") for part in text.split(".")))


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of email addresses. One may also begin where the one before it ended."""
    at = 0
    while match := EMAIL_HERE.match(text, at) or EMAIL.search(text, at):
        yield match.span()
        at = match.end()


def luhn(text: str) -> bool:
    numbers = digits(text)[::-1]
    return (sum(numbers[::2]) + sum(n * 2 - 9 * (n > 4) for n in numbers[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the fixed patterns, by kind and place."""
    found = [("email", *span) for span in emails(text)] if "@" in text else []
    found += [("ip", *m.span()) for m in IP.finditer(text) if is_address(m[0])]
    found += [("card", *m.span()) for m in CARD.finditer(text) if 13 <= len(digits(m[0])) <= 19 and luhn(m[0])]
    return found + [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 15]


def labelled_lines(n: int, seed: int) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Made-up lines with the spans of what they hold: personal data, secrets, and numbers that are neither."""
    rng = random.Random(seed)
    number = lambda a, b: str(rng.randrange(a, b))
    run = lambda letters, a, b: "".join(rng.choices(letters, k=rng.randint(a, b)))
    syllables = ["th", "an", "er", "on", "re", "st", "en", "é", "ü", "ción", "eau", "in", "ou", "sch", "ha", "ly", "ñ", "le"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 5)))
    hexes, upper = "0123456789abcdef", string.ascii_uppercase + string.digits

    def secret() -> tuple[str, str, str]:
        value = rng.choice([lambda: run(hexes, 16, LONGEST_TRAINED), lambda: "AK" + run(upper, 14, 22), lambda: run(string.ascii_letters + string.digits, 20, 44)])()
        name = rng.choice(["password", "token", "secret", "api_key", "key", "pwd", "Bearer", "auth"])
        before, after = rng.choice([(f"{name}=", ""), (f'{name} = "', '"'), (f"{name}: ", ""), ("", ""), (f"{name}='", "'")])
        return (before, value, after) if any(c.isdigit() for c in value) else (before, value[:-1] + "7", after)

    entities = {
        "email": lambda: ("", run(string.ascii_lowercase, 3, 9) + rng.choice([".", "_", ""]) + number(0, 99) + "@" + run(string.ascii_lowercase, 3, 8) + number(0, 9) + rng.choice([".com", ".example.org", ".de"]), ""),
        "ip": lambda: ("", ".".join(number(0, 256) for _ in range(4)), ""),
        "card": lambda: ("", rng.choice([number(10**15, 10**16), " ".join(number(1000, 10000) for _ in range(4))]), ""),
        "phone": lambda: ("", f"+{number(1, 99)} ({number(100, 999)}) {number(100, 999)}-{number(1000, 9999)}", ""),
        "secret": secret,
    }
    plain = [lambda: number(0, 3000), lambda: f"{number(0, 20)}.{number(0, 10)}", lambda: f"{number(1, 31)}.{number(1, 12)}.{number(1990, 2030)}",
             lambda: f"${number(1, 900)},{number(100, 999)}", lambda: f"version {number(1, 9)}.", lambda: f"BY-NC {number(1, 5)}.0", lambda: f"{number(2000, 2030)}-{number(10, 12)}-{number(10, 28)}",
             lambda: run(string.ascii_uppercase, 1, 4) + number(1, 999), lambda: f"({number(1, 99)})", lambda: "=" * 20 + number(0, 9), lambda: f"{number(10, 24)}:{number(10, 59)}",
             lambda: f"{number(10**3, 10**9)}", lambda: "http://" + word() + ".example/" + number(1, 9999) + ".html", lambda: "-".join(word() for _ in range(4)) + "-" + number(1, 99)]
    lines = []
    for _ in range(n):
        text, spans = "", []
        for _ in range(rng.randint(4, 14)):
            if rng.random() < 0.22:
                kind = rng.choice([*entities, "secret"])
                before, value, after = entities[kind]()
                text += before
                spans.append((kind, len(text), len(text) + len(value)))
                text += value + after
            else:
                text += rng.choice(plain)() if rng.random() < 0.2 else rng.choice([str.lower, str.lower, str.capitalize])(word())
            text += rng.choice([" "] * 8 + [", ", ".\n"])
        lines.append((text, spans))
    return lines


def train_tagger(lines: list[tuple[str, list[tuple[str, int, int]]]], steps: int = 300) -> Tagger:
    """Fit a tagger to labelled lines, cut into windows at random places."""
    rng = np.random.default_rng(3)
    ids, gold = np.full((len(lines), WIDTH), PAD), np.zeros((len(lines), WIDTH), int)
    for row, (text, spans) in enumerate(lines):
        tags = np.zeros(len(text), int)
        for kind, start, end in spans:
            tags[start:end] = KINDS.index(kind) + 1
        low = int(rng.integers(-10, max(1, len(text) - WIDTH + 10)))
        a, b = max(0, low), min(len(text), low + WIDTH)
        ids[row, a - low : b - low], gold[row, a - low : b - low] = char_ids(text)[a:b], tags[a:b]
    tagger = Tagger(len(KINDS) + 1)
    tagger.train(ids, gold, steps)
    return tagger


def _finder(docs: DataFrame, tagger: Tagger | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]]:
    """A function for the executors that gives each slice of a batch with its base spans and all spans, row by row."""
    tagger = tagger or train_tagger(labelled_lines(TRAINING_LINES, 1))
    shared = docs.sparkSession.sparkContext.broadcast((tagger.tags, tagger.hidden, tagger.p))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list, list]]:
        tags, hidden, weights = shared.value
        model = Tagger(tags, hidden)
        model.p = weights
        for batch in blocks(batches):
            texts = Texts(batch.column("text"))
            signs = np.append(0, np.cumsum(SIGNS[texts.data]))[texts.bounds]
            rows = np.flatnonzero(np.diff(signs))
            some = batch.column("text").take(pa.array(rows)).to_pylist()
            base: list[list] = [[] for _ in range(batch.num_rows)]
            both: list[list] = [[] for _ in range(batch.num_rows)]
            ids = [char_ids(x) for x in some]
            marked = [np.flatnonzero(((x >= 48) & (x <= 57)) | (x == 64)) for x in ids]
            for row, text, tagged in zip(rows, some, tag_texts(model, ids, marked), strict=True):
                base[row] = pattern_spans(text)
                known = base[row] + personal(text, base[row], tagged)
                both[row] = sorted(known + secrets(text, known, tagged), key=lambda s: (KINDS.index(s[0]), s[1]))
            yield batch, base, both

    return find


def find_private(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Per document: doc_id, ``base_spans`` from the patterns, and ``spans``, which has the tagger's besides.

    Spans count code points, end exclusive, and are ordered by kind and start. The patterns' spans always stay; the
    tagger adds what it finds of all kinds where no pattern matched, if it has the form of its kind. It looks at every
    window of a text that holds a digit or an @, as all that it knows does. A missing text has no spans.
    """
    find = _finder(docs, tagger)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        named = lambda rows: pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in row] for row in rows], kind)
        for batch, base, both in find(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), named(base), named(both)], ["doc_id", "base_spans", "spans"])

    return docs.select("doc_id", "text").mapInArrow(spans, f"doc_id long, base_spans {SPANS}, spans {SPANS}")


def redact_private(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """The documents with every span of ``find_private`` in their text replaced by its kind in angle brackets."""
    find = _finder(docs, tagger)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, both in find(batches):
            at = batch.schema.get_field_index("text")
            texts = [_replaced(t, s) if s else t for t, s in zip(batch.column(at).to_pylist(), both, strict=True)]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(replace, docs.schema)


def _replaced(text: str, spans: list[tuple[str, int, int]]) -> str:
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def _has_form(kind: str, text: str) -> bool:
    """Whether a whole text can be a number of this kind."""
    if kind == "ip":
        return bool(IP.fullmatch(text)) and is_address(text)
    if kind == "card":
        return bool(CARD.fullmatch(text)) and 13 <= len(digits(text)) <= 19 and luhn(text)
    return bool(PHONE.fullmatch(text)) and 9 <= len(digits(text)) <= 15


def _taken(text: str, spans: list[tuple[str, int, int]]) -> bytearray:
    """A byte for each character, 1 where a span covers it."""
    marks = bytearray(len(text))
    for _, start, end in spans:
        marks[start:end] = b"\1" * (end - start)
    return marks


def personal(text: str, base: list[tuple[str, int, int]], tagged: list[tuple[int, int, int]]) -> list[tuple[str, int, int]]:
    """The tagger's emails, addresses, cards and phones where no pattern matched, at the borders that give them their form.

    A pattern takes all digits that it can reach and fails if they are too many; the tagger tells which belong together.
    """
    found: list[tuple[str, int, int]] = []
    taken = _taken(text, base)
    starts = sorted((s, e) for _, s, e in base)
    reach = list(accumulate((e for _, e in starts), max))
    for tag, start, end in tagged:
        kind = KINDS[tag - 1]
        before = bisect_right(starts, start, key=lambda span: span[0])
        if kind == "secret" or before and reach[before - 1] >= end:
            continue
        parts = (WIDE_EMAIL if kind == "email" else DIGITS).finditer(text, max(0, start - MARGIN), end + 5 * MARGIN)
        near = [m.span() for m in takewhile(lambda m, end=end: m.start() < end + MARGIN, parts)]
        if kind != "email":  # no number of these kinds has more than 19 digits, so no more parts either
            near = [(a, b) for i, (a, _) in enumerate(near) for _, b in near[i : i + 19] if b - a <= MARGIN and _has_form(kind, text[a:b])]
        spans = [(a, b) for a, b in near if 2 * (min(b, end) - max(a, start)) >= b - a]
        # Those that begin or end with the tagged part come first, and of them the one that is most like it.
        off = lambda s, start=start, end=end: sorted((abs(s[0] - start), abs(s[1] - end)))
        for a, b in sorted(spans, key=off):
            if taken.find(1, a, b) < 0:
                found.append((kind, a, b))
                taken[a:b] = b"\1" * (b - a)
    return found


def secrets(text: str, base: list[tuple[str, int, int]], tagged: list[tuple[int, int, int]]) -> list[tuple[str, int, int]]:
    """The tagger's secrets, widened to whole runs of letters and digits, where no pattern matched.

    Half of a run must be tagged, in one part or several, or as much of it as the longest secret trained on.
    """
    parts = [(start, end) for tag, start, end in tagged if KINDS[tag - 1] == "secret"]
    runs = [m.span() for m in RUN.finditer(text)] if parts else []
    taken = _taken(text, base) if runs else bytearray()
    covered: Counter[tuple[int, int]] = Counter()
    for start, end in parts:
        for a, b in takewhile(lambda run, end=end: run[0] < end, islice(runs, bisect_right(runs, start, key=lambda run: run[1]), None)):
            covered[a, b] += min(b, end) - max(a, start)
    return [("secret", a, b) for (a, b), n in covered.items()
            if n >= min((b - a) / 2, LONGEST_TRAINED) and digits(text[a:b]) and taken.find(1, a, b) < 0]


def private_data(spark: SparkSession, location: str) -> DataFrame:
    """How much personal data of each kind the patterns find in a document, and where all of it lies."""
    found = find_private(read_table(spark, location, "documents"))
    listed = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *(count(k) for k in KINDS[:4]), digest(listed("base_spans").cast("binary")).alias("base_sha256"), listed("spans").alias("spans"))
