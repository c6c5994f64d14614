"""Find documents that contain passages of benchmark items.

An item is cut into windows of consecutive words. A document can only contain a window if it contains each of its
shingles, so one is enough to look it up by: the rarest in the corpus. Where it occurs, the window's place in the
document follows from the shingle's place in the window; it must fit into the text and then match word for word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.tables import digest, keyed_texts, read_table
from cohortspark.llm.textscan import Texts, Words, between, blocks, byte_class, rolling, room, sums

WINDOW = 13
SHINGLE = 3
#: A document is contaminated if at least one word in so many is hit.
ONE_IN = 20
#: Benchmark text that is searched for at a time; a larger benchmark takes several passes over the documents.
BLOCK_BYTES = 16 << 20

LETTERS_AND_DIGITS = byte_class(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def plain_words(column: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words in lower case with two independent hashes each."""
    texts = Texts(column)
    texts.data = LOWER[texts.data]
    words = Words(texts, LETTERS_AND_DIGITS)
    return words, words.hashes(0), words.hashes(1)


@dataclass
class Windows:
    """Windows of one block of items. Each has two hashes, its length, the items that hold it, and its shingles."""

    hashes: np.ndarray
    length: np.ndarray
    items: list[list[int]]
    shingles: np.ndarray
    size: np.ndarray


def cut_items(items: pa.Table, window: int, shingle: int) -> Windows:
    """All different windows; an item with fewer words is one window, an item without words has none."""
    words, a, b = plain_words(items["text"].combine_chunks())
    n = np.minimum(words.counts, window)
    many = np.where(words.counts > 0, words.counts - n + 1, 0)
    owner = np.repeat(np.arange(len(n)), many)
    start = words.first[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many)
    length = n[owner]
    both = np.stack([between(sums(a), start, start + length), between(sums(b, 1), start, start + length, 1)], axis=1)
    both, at, back = np.unique(both, axis=0, return_index=True, return_inverse=True)
    ids, holders = items["item_id"].to_pylist(), [set() for _ in both]
    for i, row in zip(back.ravel(), owner, strict=True):
        holders[i].add(ids[row])
    start, length = start[at], length[at]
    size = np.minimum(length, shingle)
    shingles = np.zeros((len(at), window), np.uint64)
    for j in range(window):
        fits = j + size <= length
        shingles[fits, j] = between(sums(a), (start + j)[fits], (start + j + size)[fits])
    return Windows(both, length, [sorted(x - {None}) for x in holders], shingles, size)


def shingle_counts(texts: DataFrame, cut: Windows) -> dict[int, int]:
    """How often each shingle of the windows occurs in the corpus. At most the block's own shingles come back."""
    known = {int(n): np.unique(cut.shingles[cut.size == n]) for n in np.unique(cut.size)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {n: np.zeros(len(keys), np.int64) for n, keys in known.items()}
        for batch in blocks(batches):
            words, hashes, _ = plain_words(batch.column("text"))
            for n, keys in known.items():
                _, key = occurrences(words, hashes, n, keys)
                total[n] += np.bincount(key, minlength=len(keys))
        for n, keys in known.items():
            seen = total[n] > 0
            yield pa.RecordBatch.from_pydict({"shingle": keys[seen].view(np.int64), "n": total[n][seen]})

    rows = texts.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n")).collect()
    return {shingle % 2**64: n for shingle, n in rows}


def occurrences(words: Words, hashes: np.ndarray, n: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of n words have one of the sorted keys, and which one."""
    grams = rolling(hashes, n)
    listed = np.zeros(1 << 16, bool)
    listed[(keys >> np.uint64(48)).astype(np.int64)] = True
    at = np.flatnonzero(listed[(grams >> np.uint64(48)).astype(np.int64)])
    key = np.minimum(np.searchsorted(keys, grams[at]), len(keys) - 1)
    same = (keys[key] == grams[at]) & (room(words.first, len(hashes))[at] >= n)
    return at[same], key[same]


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW, shingle: int = SHINGLE) -> DataFrame:
    """Per document: doc_id, text_key, n_words, n_hit, item_ids (ascending) and ``contaminated``.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z in lower case. A word is hit if an
    occurrence of an item's window covers it. A document is contaminated if at least a twentieth of its words is
    hit. Missing texts have no words. An item without an id is searched for but not listed.
    """
    texts = keyed_texts(docs)
    items = items.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    passes = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES))
    found, spark = None, docs.sparkSession
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == i).toArrow()
        cut = cut_items(part, window, shingle)
        counts = shingle_counts(texts, cut) if len(cut.length) else {}
        often = np.array([[counts.get(int(x), 0) if x else 2**62 for x in row] for row in cut.shingles]).reshape(-1, window)
        place = often.argmin(axis=1) if len(often) else np.zeros(0, np.int64)
        shared = spark.sparkContext.broadcast((cut.hashes, cut.length, cut.items, cut.size, place, cut.shingles[np.arange(len(place)), place]))
        hits = texts.mapInArrow(_search(shared), "doc_id long, rank long, text_key long, n_words long, at array<int>, end array<int>, item_ids array<long>")
        if found is None:
            found = hits
        else:
            more = hits.where("size(at) > 0").dropDuplicates(["rank", "text_key"])
            more = more.select("rank", "text_key", *(F.col(c).alias(f"more_{c}") for c in ("at", "end", "item_ids")))
            joined = [F.concat(c, F.coalesce(f"more_{c}", F.array())).alias(c) for c in ("at", "end", "item_ids")]
            found = found.join(more, ["rank", "text_key"], "left").select("doc_id", "rank", "text_key", "n_words", *joined)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hit = [_length(a, b) for a, b in zip(batch.column("at").to_pylist(), batch.column("end").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "text_key", "n_words")), pa.array(hit, pa.int64()),
                                              batch.column("item_ids")], ["doc_id", "text_key", "n_words", "n_hit", "item_ids"])

    return found.mapInArrow(tally, "doc_id long, text_key long, n_words long, n_hit long, item_ids array<long>").select(
        "doc_id", "text_key", "n_words", "n_hit", F.array_sort(F.array_distinct("item_ids")).alias("item_ids"),
        ((F.col("n_hit") > 0) & (ONE_IN * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))


def _length(start: list[int], end: list[int]) -> int:
    """Words under a union of spans."""
    total = done = 0
    for a, b in sorted(zip(start, end, strict=True)):
        total += max(0, b - max(a, done))
        done = max(done, b)
    return total


def _search(shared: Broadcast):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, length, items, size, place, prefix = shared.value
        index = {}
        for n in np.unique(size):
            of = np.flatnonzero(size == n)
            of = of[np.argsort(prefix[of], kind="stable")]
            keys, first = np.unique(prefix[of], return_index=True)
            index[int(n)] = keys, np.append(first, len(of)), of
        for batch in blocks(batches):
            words, a, b = plain_words(batch.column("text"))
            left, one, two = room(words.first, len(a)), sums(a), sums(b, 1)
            owner = np.repeat(np.arange(batch.num_rows), words.counts)
            rows, start, which = [], [], []
            for n, (keys, first, of) in index.items():
                at, key = occurrences(words, a, n, keys)
                many = first[key + 1] - first[key]
                window = of[np.repeat(first[key], many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)]
                row, begin = np.repeat(owner[at], many), np.repeat(at, many) - place[window]
                fits = begin >= words.first[row]
                row, begin, window = row[fits], begin[fits], window[fits]
                fits = left[begin] >= length[window]
                row, begin, window = row[fits], begin[fits], window[fits]
                end = begin + length[window]
                same = (between(one, begin, end) == names[window, 0]) & (between(two, begin, end, 1) == names[window, 1])
                rows, start, which = [*rows, row[same]], [*start, begin[same]], [*which, window[same]]
            spans = [([], [], set()) for _ in range(batch.num_rows)]
            for row, begin, window in zip(*(np.concatenate(x).tolist() if x else [] for x in (rows, start, which)), strict=True):
                begin -= int(words.first[row])
                spans[row][0].append(begin)
                spans[row][1].append(begin + int(length[window]))
                spans[row][2].update(items[window])
            yield pa.RecordBatch.from_arrays([
                *(batch.column(c) for c in ("doc_id", "rank", "text_key")), pa.array(words.counts, pa.int64()),
                *(pa.array([x[i] for x in spans], pa.list_(pa.int32())) for i in (0, 1)),
                pa.array([sorted(x[2]) for x in spans], pa.list_(pa.int64())),
            ], ["doc_id", "rank", "text_key", "n_words", "at", "end", "item_ids"])

    return search


def benchmark_hits(spark: SparkSession, location: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and in which items, as a digest."""
    found = find_items(read_table(spark, location, "documents"), read_table(spark, location, "benchmark"))
    names = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        digest(names.cast("binary")).alias("items_sha256"), "contaminated")
