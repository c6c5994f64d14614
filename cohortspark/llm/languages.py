"""Tell the language of a text by the probability of its words, summed over all ways to cut them into pieces.

The pieces are those of a fixed public vocabulary. Each language has its own probabilities for them, fitted by
expectation maximisation on labelled texts. A word's probability is the sum over all its segmentations, found by a
forward pass along its bytes, so no single segmentation has to be right.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.tables import read_table, stored
from cohortspark.llm.textscan import BYTE_VALUES, Texts, Words, between, blocks, byte_class, sums

VOCABULARY = "piece_bpe_32k.model"
UNKNOWN = "und"
#: Labelled texts of each language that the probabilities are fitted on, and rounds of fitting.
FIT_ROWS, FIT_ROUNDS = 2000, 4
#: Texts are dealt into so many parts by hash, of which the fit takes as many as it needs.
FIT_PARTS = 1 << 30
#: Longer words are left out of the fit; longer runs of letters are scored in parts of the second size.
FIT_BYTES, RUN_BYTES = 32, 256
#: Weight of what is usual in all languages in one language's probabilities, in pieces seen.
SMOOTHING = 500.0
#: Scored words that a task remembers.
REMEMBERED = 300_000
#: Words are runs of letters: of the bytes, all but ASCII signs, digits and blanks.
NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())
LETTERS = byte_class(NOT_LETTERS)
BETWEEN_WORDS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass
class Model:
    """Languages, the logarithms of their shares, the pieces and each one's probability by language."""

    languages: list[str]
    shares: np.ndarray
    pieces: list[bytes]
    chances: np.ndarray


def read_pieces(folder: str | None = None) -> list[bytes]:
    """The pieces of the vocabulary in bytes. One that begins a word begins with a blank; every single byte is a piece."""
    from sentencepiece import SentencePieceProcessor

    vocabulary = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))
    usual = (i for i in range(vocabulary.get_piece_size()) if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i)))
    pieces = {vocabulary.id_to_piece(i).replace("▁", " ").encode() for i in usual}
    return sorted(pieces | {bytes([b]) for b in range(256)})


class Lattice:
    """Finds the pieces at every place of many words, and sums over all paths through them."""

    def __init__(self, pieces: list[bytes]):
        ends = np.cumsum([len(p) for p in pieces])
        values = sums(BYTE_VALUES[0][np.frombuffer(b"".join(pieces), np.uint8)])
        keys = between(values, np.append(0, ends[:-1]), ends)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.longest = max(map(len, pieces))
        self.none = len(pieces)

    def edges(self, data: np.ndarray, first: np.ndarray, size: np.ndarray) -> list[np.ndarray]:
        """For each length from one, the piece of that length at every place of ``data``, or ``none``.

        Words lie one behind the other: word w is ``data[first[w]:first[w] + size[w]]``.
        """
        values = sums(BYTE_VALUES[0][data])
        left = np.repeat(first + size, size) - np.arange(len(data))
        found = []
        for n in range(1, min(self.longest, int(size.max(initial=0))) + 1):
            ids = np.full(len(data), self.none, np.int32)
            at = np.flatnonzero(left >= n)
            keys = between(values, at, at + n)
            near = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            ids[at] = np.where(self.keys[near] == keys, self.order[near], self.none)
            found.append(ids)
        return found

    def forward(self, edges: list[np.ndarray], first: np.ndarray, size: np.ndarray, chances: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The logarithm of each word's probability by language, and the sums up to every place. Words come longest first.

        ``chances`` has one row more than there are pieces, of zeros. Sums are scaled on the way, so that long words don't vanish.
        """
        total, scale = np.zeros((len(size), chances.shape[1])), np.zeros((len(size), 1))
        ahead, ends = [np.ones((len(size), chances.shape[1]))], np.searchsorted(-size, -np.arange(int(size.max(initial=0)) + 2), side="right")
        for t in range(1, len(ends) - 1):
            live = ends[t]
            here = np.zeros((live, chances.shape[1]))
            for n in range(1, min(t, len(edges)) + 1):
                here += ahead[t - n][:live] * chances[edges[n - 1][first[:live] + t - n]]
            ahead.append(here)
            total[ends[t + 1] : live] = np.log(here[ends[t + 1] :]) + scale[ends[t + 1] : live]
            if t % FIT_BYTES == 0 and live and t + 1 < len(ends) - 1:
                most = here.max(axis=1, keepdims=True)
                scale[:live] += np.log(most)
                for k in range(max(0, t - len(edges) + 1), t + 1):
                    ahead[k] = ahead[k][:live] / most
        return total, ahead

    def expected(self, edges: list[np.ndarray], first: np.ndarray, size: np.ndarray, chances: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each piece is expected in words of at most FIT_BYTES bytes that occur ``counts`` times, for one language."""
        total, ahead = self.forward(edges, first, size, chances)
        weight, out = counts / np.exp(total[:, 0]), np.zeros(len(chances))
        ends = np.searchsorted(-size, -np.arange(len(ahead) + 1), side="right")
        back = [np.zeros(ends[t]) for t in range(len(ahead))]
        for t in range(len(ahead) - 1, -1, -1):
            back[t][ends[t + 1] :] = 1
            for n in range(1, min(len(ahead) - 1 - t, len(edges)) + 1):
                live = ends[t + n]
                ids = edges[n - 1][first[:live] + t]
                through = chances[ids, 0] * back[t + n]
                back[t][:live] += through
                out += np.bincount(ids, through * ahead[t][:live, 0] * weight[:live], len(out))
        return out


def _longest_first(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words in one array, each begun with a blank, with the order that puts the longest first."""
    size = np.array([len(w) + 1 for w in words], np.int64)
    order = np.argsort(-size, kind="stable")
    data = np.frombuffer(b"".join(b" " + words[i] for i in order), np.uint8)
    size = size[order]
    return data, np.cumsum(size) - size, size, order


def fit(rows: DataFrame, pieces: list[bytes], fit_rows: int = FIT_ROWS, rounds: int = FIT_ROUNDS) -> Model:
    """Fit a model to ``text`` and ``lang``, with about ``fit_rows`` texts of each language, chosen by hash.

    Rows without a text or language are left out, and equal texts count once. What comes to the driver has one number for
    each piece and language.
    """
    rows = rows.where("text is not null and lang is not null").select("text", "lang")
    shares = {r[0]: r[1] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(shares)
    spark = rows.sparkSession
    parts = spark.createDataFrame([(x, int(FIT_PARTS * min(1, fit_rows / shares[x]))) for x in languages], "lang string, part int")
    rows = rows.join(F.broadcast(parts), "lang").where(F.pmod(F.xxhash64("text"), F.lit(FIT_PARTS)) < F.col("part"))
    rows = stored(rows.select("lang", F.lower("text").alias("text")).distinct())
    words = rows.select("lang", F.explode(F.split("text", BETWEEN_WORDS)).alias("word")).where(F.octet_length("word").between(1, FIT_BYTES - 1))
    words = stored(words.groupBy("lang", "word").agg(F.count("*").alias("n")))
    counts, chances = np.zeros((len(pieces), len(languages))), np.full((len(pieces), len(languages)), 1 / len(pieces))
    spread = spark.sparkContext.broadcast(pieces)
    for _ in range(rounds if languages else 0):
        known = spark.sparkContext.broadcast(chances)

        def expect(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            lattice, table = Lattice(spread.value), np.vstack([known.value, np.zeros(len(languages))])
            for batch in batches:
                names = np.array(batch.column("lang").to_pylist(), object)
                for i, language in enumerate(languages):
                    at = np.flatnonzero(names == language)
                    if len(at):
                        part = batch.take(pa.array(at))
                        data, first, size, order = _longest_first(part.column("word").cast(pa.binary()).to_pylist())
                        n = part.column("n").to_numpy()[order]
                        found = lattice.expected(lattice.edges(data, first, size), first, size, table[:, i : i + 1], n)[:-1]
                        seen = np.flatnonzero(found)
                        yield pa.RecordBatch.from_pydict({"language": pa.array(np.full(len(seen), i, np.int32)), "piece": pa.array(seen.astype(np.int32)), "n": found[seen]})

        seen = words.mapInArrow(expect, "language int, piece int, n double").groupBy("language", "piece").agg(F.sum("n").alias("n")).toArrow()
        counts[:] = 0
        counts[seen["piece"].to_numpy(), seen["language"].to_numpy()] = seen["n"].to_numpy()
        usual = counts.sum(axis=1, keepdims=True) + 0.01
        chances = (counts + SMOOTHING * usual / usual.sum()) / (counts.sum(axis=0) + SMOOTHING)
    share = np.array([shares[x] for x in languages], float)
    return Model(languages, np.log(share / share.sum()) if languages else share, pieces, chances)


def identify(docs: DataFrame, model: Model, *more: Column) -> DataFrame:
    """Per document: doc_id, lang_pred and ``score``, the chosen language's probability given the text; then ``more`` columns.

    Only the text is looked at, all of it, without regard to case. A text that is missing or has no letter is ``und`` with
    score 0, as is every text if the model knows no language. Of equally likely languages the first by name is chosen.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    lower = F.when(F.col("text").rlike(r"\p{L}"), F.lower("text"))
    rows = docs.select("doc_id", *more, lower.alias("text"))
    names = [c for c in rows.columns if c != "text"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        scorer = Scorer(model)
        labels = pa.array([*model.languages, UNKNOWN], pa.string())
        for batch in blocks(batches):
            total = scorer.totals(batch.column("text"))
            known = batch.column("text").is_valid().to_numpy(zero_copy_only=False) & bool(model.languages)
            best, chance = np.full(len(total), len(model.languages)), np.zeros(len(total))
            if known.any():
                best[known] = total[known].argmax(axis=1)
                off = total[known] - total[known].max(axis=1, keepdims=True)
                chance[known] = 1 / np.exp(off).sum(axis=1)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), labels.take(pa.array(best)), pa.array(chance)], [*names, "lang_pred", "score"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    return rows.mapInArrow(score, f"{kinds}, lang_pred string, score double")


class Scorer:
    """Scores texts and remembers the words that it has seen."""

    def __init__(self, model: Model):
        self.model, self.lattice = model, Lattice(model.pieces)
        self.chances = np.vstack([model.chances, np.zeros(len(model.languages))])
        self._forget()

    def _forget(self) -> None:
        self.known, self.scores = np.zeros(0, np.uint64), np.zeros((0, len(self.model.languages)))

    def totals(self, column: pa.Array) -> np.ndarray:
        """The logarithm of each text's probability by language, the language's share included."""
        texts = Texts(column)
        if not self.model.languages:
            return np.zeros((texts.n, 0))
        words = Words(texts, LETTERS)
        parts = -(-(words.end - words.start) // RUN_BYTES)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        start = np.repeat(words.start, parts) + nth * RUN_BYTES
        end = np.minimum(np.repeat(words.end, parts), start + RUN_BYTES)
        keys = between(sums(BYTE_VALUES[0][texts.data]), start, end)
        unique, at, back = np.unique(keys, return_index=True, return_inverse=True)
        place = np.minimum(np.searchsorted(self.known, unique), max(len(self.known) - 1, 0))
        new = np.flatnonzero(self.known[place] != unique) if len(self.known) else np.arange(len(unique))
        if len(new):
            if len(self.known) > REMEMBERED:
                self._forget()
                new = np.arange(len(unique))
            raw = texts.data.tobytes()
            data, first, size, order = _longest_first([raw[a:b] for a, b in zip(start[at[new]].tolist(), end[at[new]].tolist(), strict=True)])
            scores = np.empty((len(new), len(self.model.languages)))
            scores[order] = self.lattice.forward(self.lattice.edges(data, first, size), first, size, self.chances)[0]
            known = np.concatenate([self.known, unique[new]])
            sort = np.argsort(known, kind="stable")
            self.known, self.scores = known[sort], np.concatenate([self.scores, scores])[sort]
            place = np.searchsorted(self.known, unique)
        owner = np.repeat(np.repeat(np.arange(texts.n), words.counts), parts)
        each = self.scores[place][back]
        return np.stack([np.bincount(owner, each[:, i], texts.n) for i in range(each.shape[1])], axis=1) + self.model.shares


def document_languages(spark: SparkSession, location: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones; the others are ``held_out``."""
    docs = read_table(spark, location, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    model = fit(docs.where(~held_out), read_pieces(tokenizer_dir))
    return identify(docs, model, held_out.alias("held_out"))
