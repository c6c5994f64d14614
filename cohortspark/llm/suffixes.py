"""Remove byte strings that an earlier document already has, found with suffix arrays.

A count-min sketch over the smallest gram of every window of bytes leaves only stretches that may repeat. These
are shuffled by that gram, so all places where a string can occur meet in one task. The task sorts the suffixes
of its stretches and looks, for each, at the nearest ones before and after it in that order that come from an
earlier document: one of the two shares the longest prefix with it, its longest previous factor. Where that
reaches the minimum length the string is a later copy and goes; the first stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm import sketch
from cohortspark.llm.tables import digest, keyed_texts, mark_copies, read_table
from cohortspark.llm.textscan import BYTE_VALUES, Texts, between, blocks, least_grams, rolling, room, sums, whole_keys

LENGTH = 50
#: Bytes of the grams that stand for a string in the sketch.
GRAM = 24
#: Bytes of text for each value that the sketch counts, roughly.
BYTES_A_VALUE = 16
#: Bytes of stretches that a task holds before it drops repeated ones, and that it sorts at a time.
HELD_BYTES = 16 << 20
SORTED_BYTES = 1 << 20
_STRETCH = "key long, rank long, text_key long, at long, windows int, piece binary"


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans and ``kept``, the remaining bytes.

    A byte is removed if a string of ``length`` (33 to 64) bytes that covers it also starts in a document with a
    smaller doc_id. Strings never cross documents, may overlap and are judged on the input. A missing text is
    empty, a missing id counts as the largest, rows with the same id don't remove each other's bytes.
    """
    if not 32 < length <= 64:
        raise ValueError("length must lie between 33 and 64 bytes")
    texts = mark_copies(keyed_texts(docs))
    first = texts.where("not copied").select("rank", "text_key", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    width = length - GRAM + 1

    def scan(batch: pa.RecordBatch) -> tuple[Texts, np.ndarray, np.ndarray]:
        texts = Texts(batch.column("text"))
        values = BYTE_VALUES[0][texts.data]
        return texts, values, least_grams(rolling(values, GRAM), room(texts.bounds, len(values)), GRAM, length)

    def values_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        texts, _, least = scan(batch)
        new = np.flatnonzero((least > 0) & (np.diff(least, prepend=np.uint64(0)) != 0))
        return least[new], np.searchsorted(texts.bounds, new, side="right")

    shared = sketch.build_marks(first, values_of, sketch.bits_for(size / BYTES_A_VALUE))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, held, size = sketch.Marks(shared), [], 0
        for batch in blocks(batches):
            texts, values, least = scan(batch)
            change = np.flatnonzero(np.diff(least, prepend=np.uint64(0), append=np.uint64(0)))
            start, count = change[:-1], np.diff(change)
            may = np.flatnonzero(least[start])
            may = may[marks.repeated(least[start[may]])]
            start, count = start[may], count[may]
            # Windows under a very frequent gram travel one by one, so that no task gets all its surroundings.
            single = marks.frequent(least[start])
            most = np.where(single, 1, width)
            parts = -(-count // most)
            nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            start, most, single = np.repeat(start, parts) + nth * np.repeat(most, parts), np.repeat(most, parts), np.repeat(single, parts)
            count = np.minimum(most, np.repeat(start[np.cumsum(parts) - parts] + count, parts) - start) if len(parts) else most
            if not len(start):
                continue
            end = start + count + length - 1
            a = between(sums(values), start, end)
            b = between(sums(BYTE_VALUES[1][texts.data], 1), start, end, 1)
            rows = np.searchsorted(texts.bounds, start, side="right") - 1
            offsets = np.append(0, np.cumsum(end - start))
            data = texts.data[np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], end - start)]
            held.append(pa.table({
                "a": a, "b": b, "key": np.where(single, a, least[start]).view(np.int64),
                "rank": batch.column("rank").to_numpy()[rows], "text_key": batch.column("text_key").to_numpy()[rows],
                "at": start - texts.bounds[rows], "windows": count.astype(np.int32),
                "piece": pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(data)]),
            }))
            size += len(data)
            if size > HELD_BYTES:
                yield from _first_only(held)
                held, size = [], 0
        yield from _first_only(held)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches, "key", SORTED_BYTES):
            settled = pc.is_null(table["piece"])
            yield from table.filter(settled).select(["rank", "text_key", "at", "windows"]).to_batches()
            yield from later_copies(table.filter(pc.invert(settled)), length).to_batches()

    removed = (
        first.mapInArrow(stretches, _STRETCH)
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(compare, "rank long, text_key long, at long, windows int")
        .groupBy("rank", "text_key")
        .agg(F.collect_list("at").alias("at"), F.collect_list("windows").alias("windows"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            columns = [batch.column(i).to_pylist() for i in range(1, 5)]
            rows = [_kept((text or "").encode(), *row, length) for text, *row in zip(*columns, strict=True)]
            total, gone, spans, kept = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, pa.int64()) for x in (total, gone, spans)), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return (
        texts.join(removed, ["rank", "text_key"], "left")
        .select("doc_id", "text", "copied", "at", "windows")
        .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )


def _first_only(held: list[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Of equal stretches that a task has seen, only the earliest document's travel on with their bytes."""
    if not held:
        return
    table = pa.concat_tables(held)
    a, b, rank = (table[name].to_numpy() for name in ("a", "b", "rank"))
    order = np.lexsort((rank, b, a))
    new = np.ones(len(order), bool)
    new[1:] = (a[order][1:] != a[order][:-1]) | (b[order][1:] != b[order][:-1])
    first = np.empty(len(order), np.int64)
    first[order] = rank[order][new][np.cumsum(new) - 1]
    settled = rank > first
    piece = pc.if_else(pa.array(settled), pa.scalar(None, pa.large_binary()), table["piece"])
    key = np.where(settled, table["text_key"].to_numpy() ^ table["at"].to_numpy(), table["key"].to_numpy())  # these may go anywhere
    yield from pa.table([key, *(table[n] for n in ("rank", "text_key", "at", "windows")), pc.cast(piece, pa.binary())],
                        ["key", "rank", "text_key", "at", "windows", "piece"]).to_batches()


def later_copies(table: pa.Table, length: int) -> pa.Table:
    """Runs of strings in the given stretches that an earlier document has too: rank, text_key, at, windows."""
    if not table.num_rows:
        return table.select(["rank", "text_key", "at", "windows"])
    keys = table["key"].to_numpy()
    again = np.append(keys[1:] == keys[:-1], False)
    table = table.filter(pa.array(again | np.append(False, again[:-1])))
    table = table.take(pa.array(np.argsort(table["rank"].to_numpy(), kind="stable")))
    pieces = table["piece"].combine_chunks().cast(pa.large_binary())
    count, rank = table["windows"].to_numpy(), table["rank"].to_numpy()
    if not len(count):
        return table.select(["rank", "text_key", "at", "windows"])
    bounds = np.frombuffer(pieces.buffers()[1], np.int64)[pieces.offset : pieces.offset + len(pieces) + 1]
    data = np.frombuffer(pieces.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    owner = np.repeat(np.arange(len(count)), count)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    start = (bounds[:-1] - bounds[0])[owner] + nth
    order, shares = suffix_order(data, start, length)
    gone = np.zeros(len(start), bool)
    gone[order] = earlier_match(rank[owner][order], shares)
    runs = np.flatnonzero(gone & ~(np.append(False, gone[:-1]) & (nth > 0)))
    stop = np.flatnonzero(gone & ~np.append(gone[1:] & (nth[1:] > 0), False)) + 1
    rows = owner[runs]
    return pa.table({
        "rank": rank[rows], "text_key": table["text_key"].to_numpy()[rows],
        "at": table["at"].to_numpy()[rows] + nth[runs], "windows": (stop - runs).astype(np.int32),
    })


def suffix_order(data: np.ndarray, start: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``start`` by prefix doubling, and tell which share ``length`` bytes with the one before."""
    padded = np.append(data, np.zeros(72, np.uint8))
    word = np.zeros(len(data) + 64, np.uint64)
    for i in range(8):
        word = (word << np.uint64(8)) | padded[i : i + len(word)]
    depth = 8
    while depth < 32:
        word = _ranks(word)
        word = (word << np.uint64(32)) | np.append(word[depth:], np.zeros(depth, np.uint64))
        depth *= 2
    word = _ranks(word)
    pair = (word[start] << np.uint64(32)) | word[start + length - 32]
    order = np.argsort(pair, kind="stable")
    shares = np.zeros(len(order), bool)
    shares[1:] = pair[order][1:] == pair[order][:-1]
    return order, shares


def _ranks(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    new = np.zeros(len(values), np.uint64)
    new[1:] = values[order][1:] != values[order][:-1]
    out = np.empty(len(values), np.uint64)
    out[order] = np.cumsum(new)
    return out


def earlier_match(rank: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Whether a suffix's longest previous factor reaches the minimum length.

    ``rank`` holds the documents in suffix order. The nearest smaller one on either side is found by jumping over
    stretches already known to hold none; where neighbours share too little there is nothing to look for.
    """
    found = np.zeros(len(rank), bool)
    for back in (False, True):
        ranks, joined = (rank[::-1], np.append(shares[1:], False)[::-1]) if back else (rank, shares)
        near = np.where(joined, np.arange(len(ranks)) - 1, -1)
        open_ = np.flatnonzero(near >= 0)
        while len(open_):
            open_ = open_[(near[open_] >= 0) & (ranks[near[open_]] >= ranks[open_])]
            near[open_] = near[near[open_]]
        found |= (near >= 0)[::-1] if back else near >= 0
    return found


def _kept(text: bytes, copied: bool, at: list[int] | None, windows: list[int] | None, length: int) -> tuple[int, int, int, bytes]:
    total = len(text)
    if copied and total >= length:
        return total, total, 1, b""
    if copied or not at:
        return total, 0, 0, text
    step = np.zeros(total + 1, np.int32)
    np.add.at(step, np.asarray(at), 1)
    np.add.at(step, np.asarray(at) + np.asarray(windows) + length - 1, -1)
    gone = np.cumsum(step[:-1]) > 0
    spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
    return total, int(gone.sum()), spans, np.frombuffer(text, np.uint8)[~gone].tobytes()


def repeated_strings(spark: SparkSession, location: str) -> DataFrame:
    """What is left of every document once strings of 50 bytes that an earlier one has are removed, as a digest."""
    result = remove_repeated_strings(read_table(spark, location, "documents"))
    return result.select("doc_id", "n_bytes", "n_removed", "n_spans", digest("kept").alias("kept_sha256"))
