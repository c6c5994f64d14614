"""Remove passages that an earlier document already has: word windows found twice, the first one kept.

A count-min sketch over the smallest gram of every window tells which windows may repeat. Only those are then
grouped exactly, by 128 bits of hash, and every word under a window that starts in an earlier document goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm import sketch
from cohortspark.llm.tables import digest, keyed_texts, mark_copies, read_table, stored
from cohortspark.llm.textscan import NOT_BLANK, Texts, Words, blocks, covered, least_grams, rolling, room

WINDOW = 50
#: Words of the grams that stand for a window in the sketch.
GRAM = 16
#: Bytes of text for each value that the sketch counts, roughly.
BYTES_A_VALUE = 100


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and ``kept``, the remaining words joined by one space.

    A word is removed if a window of ``window`` words that covers it also starts in a document with a smaller
    doc_id. Windows are judged on the input. A missing text has no words, a missing id counts as the largest,
    rows with the same id don't remove each other's words, and of equal texts the one with the smallest id stays.
    """
    gram = min(GRAM, window)
    texts = mark_copies(keyed_texts(docs))
    first = texts.where("not copied").select("rank", "text_key", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def scan(batch: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
        words = Words(Texts(batch.column("text")), NOT_BLANK)
        hashes = words.hashes()
        owners = np.repeat(np.arange(batch.num_rows), words.counts)
        least = least_grams(rolling(hashes, gram), room(words.first, len(hashes)), gram, window)
        return words, hashes, owners, least

    def values_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        _, _, owners, least = scan(batch)
        new = np.flatnonzero((least > 0) & (np.diff(least, prepend=np.uint64(0)) != 0))
        return least[new], owners[new]

    shared = sketch.build_marks(first, values_of, sketch.bits_for(size / BYTES_A_VALUE))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = sketch.Marks(shared)
        for batch in blocks(batches):
            words, hashes, owners, least = scan(batch)
            at = np.flatnonzero(least)
            at = at[marks.repeated(least[at])]
            if len(at):
                rows = owners[at]
                yield pa.RecordBatch.from_pydict({
                    "a": rolling(hashes, window)[at].view(np.int64),
                    "b": rolling(words.hashes(1), window, 1)[at].view(np.int64),
                    "rank": batch.column("rank").to_numpy()[rows],
                    "text_key": batch.column("text_key").to_numpy()[rows],
                    "at": (at - words.first[rows]).astype(np.int32),
                })

    windows = stored(first.mapInArrow(candidates, "a long, b long, rank long, text_key long, at int"))
    repeated = (
        windows.groupBy("a", "b").agg(F.min("rank").alias("first"), F.max("rank").alias("last")).where("first < last")
    )
    found = (
        windows.join(repeated.drop("last"), ["a", "b"])
        .where("rank > first")
        .groupBy("rank", "text_key")
        .agg(F.collect_list("at").alias("starts"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            rows = [
                _kept((text or "").encode(), copied, starts, window)
                for text, copied, starts in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)), strict=True)
            ]
            total, removed, kept = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    return (
        texts.join(found, ["rank", "text_key"], "left")
        .select("doc_id", "text", "copied", "starts")
        .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")
    )


def _kept(text: bytes, copied: bool, starts: list[int] | None, window: int) -> tuple[int, int, str]:
    words = text.split()
    total = len(words)
    if copied and total >= window:
        words = []
    elif starts and not copied:
        gone = covered(np.asarray(starts), window, total)
        words = [word for word, out in zip(words, gone.tolist(), strict=True) if not out]
    return total, total - len(words), b" ".join(words).decode()


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """What is left of every document once repeated 50-word passages are removed, as a digest."""
    result = remove_repeated_passages(read_table(spark, location, "documents"))
    return result.select("doc_id", "n_words", "n_removed", digest("kept").alias("kept_sha256"))
