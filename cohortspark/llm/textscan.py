"""Vectorised scanning of many texts at once: word spans, rolling hashes and content-chosen anchors.

A block of texts is one UTF-8 byte array with offsets. All functions work on whole texts and never look
across a text's end. Hashes are 64-bit polynomial sums modulo 2**64 over well-mixed values; callers that
need equality of content use two independent ones (128 bits).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
#: Bytes of text worked on at a time; a longer text forms a block of its own.
BLOCK_BYTES = 1 << 19
#: Odd multipliers of the two independent rolling hashes.
BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = x + U64((seed * 0x9E3779B97F4A7C15 + 0x2545F4914F6CDD1D) % 2**64)
    x ^= x >> U64(30)
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


BYTE_VALUES = tuple(mix(np.arange(256, dtype=U64), seed) for seed in (11, 12))

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(n: int, which: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of a base and of its inverse, kept between calls up to the block size."""
    kept = _powers.get(which)
    if kept is None or len(kept[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        made = []
        for base in (BASES[which], pow(BASES[which], -1, 2**64)):
            row = np.full(size, base, U64)
            row[0] = 1
            made.append(np.multiply.accumulate(row))
        kept = (made[0], made[1])
        if size == BLOCK_BYTES + 1:
            _powers[which] = kept
    return kept


def sums(values: np.ndarray, which: int = 0) -> np.ndarray:
    """Running sums from which ``between`` takes the hash of any stretch of values."""
    out = np.zeros(len(values) + 1, U64)
    np.cumsum(values * powers(len(values) + 1, which)[0][: len(values)], out=out[1:])
    return out


def between(running: np.ndarray, start: np.ndarray, end: np.ndarray, which: int = 0) -> np.ndarray:
    """Hash of values[start:end] for arrays of starts and ends; equal content gives equal hashes."""
    return mix((running[end] - running[start]) * powers(len(running), which)[1][start] + (end - start).astype(U64))


def rolling(values: np.ndarray, n: int, which: int = 0) -> np.ndarray:
    """Hash of each run of n consecutive values."""
    if len(values) < n:
        return np.zeros(0, U64)
    running = sums(values, which)
    return mix((running[n:] - running[:-n]) * powers(len(running), which)[1][: len(values) - n + 1] + U64(n))


class Texts:
    """A block of texts: ``data`` holds their bytes, text i spans ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        raw = column.buffers()[2]
        whole = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
        self.data = whole[offsets[0] : offsets[-1]] if len(offsets) else whole[:0]
        self.bounds = offsets - offsets[0] if len(offsets) else np.zeros(1, np.int64)
        self.n = len(column)


class Words:
    """Word spans of a block: word j is ``data[start[j]:end[j]]``; text i has words ``first[i]:first[i + 1]``."""

    def __init__(self, texts: Texts, is_word: np.ndarray):
        inside = is_word[texts.data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edges = texts.bounds[:-1][np.diff(texts.bounds) > 0]
        opens[edges] = inside[edges]
        ends = texts.bounds[1:][np.diff(texts.bounds) > 0] - 1
        closes[ends] = inside[ends]
        self.start = np.flatnonzero(opens)
        self.end = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.start, texts.bounds)
        self.counts = np.diff(self.first)
        self.texts = texts

    def hashes(self, which: int = 0, data: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of each word; ``data`` may stand in for the bytes, for example in lower case."""
        data = self.texts.data if data is None else data
        return between(sums(BYTE_VALUES[which][data], which), self.start, self.end, which)


def byte_class(separators: bytes) -> np.ndarray:
    """A table that is true for the bytes of words, given the separating ones."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


#: Words of the line and passage operators: anything but blanks.
BLANKS = b" \t\n\x0b\x0c\r"
NOT_BLANK = byte_class(BLANKS)


def room(bounds: np.ndarray, size: int) -> np.ndarray:
    """For each position of the texts that the bounds delimit, how much of its own text is left from there."""
    return np.repeat(bounds[1:], np.diff(bounds)) - np.arange(size)


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """pick over each run of ``width`` values, in log(width) passes; the result is width - 1 shorter."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def least_grams(grams: np.ndarray, left: np.ndarray, gram: int, window: int) -> np.ndarray:
    """For each position, the smallest gram of the window that starts there; 0 where no whole window fits.

    ``grams[i]`` hashes ``gram`` values from i on, ``left[i]`` is the room from i to the text's end. Two equal
    windows of ``window`` values have the same smallest gram wherever they stand, so a window can only repeat
    if its smallest gram does. Neighbouring windows mostly share theirs, which leaves few values to count.
    """
    width = window - gram + 1
    if len(left) < window:
        return np.zeros(0, U64)
    least = _slide(np.maximum(grams, U64(1)), width, np.minimum)
    least[left[: len(least)] < window] = 0
    return least


def covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Mark of each of ``size`` positions that a run of ``width`` from one of the starts covers."""
    step = np.zeros(size + 1, np.int32)
    np.add.at(step, starts, 1)
    np.add.at(step, np.minimum(starts + width, size), -1)
    return np.cumsum(step[:-1]) > 0


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of about ``limit`` bytes of text, never inside a text."""
    for batch in batches:
        sizes = batch.column(column).cast(pa.large_string()).fill_null("")
        ends = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset : sizes.offset + len(sizes) + 1]
        row = 0
        while row < batch.num_rows:
            stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, side="right")) - 1)
            yield batch.slice(row, stop - row)
            row = stop


def whole_keys(batches: Iterator[pa.RecordBatch], key: str, limit: int) -> Iterator[pa.Table]:
    """Group rows that come sorted by ``key`` into tables of about ``limit`` bytes that never part the rows of a key."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size > limit:
            table = pa.Table.from_batches(held)
            keys = table[key].to_numpy()
            stop = int(np.searchsorted(keys, keys[-1]))
            if stop:
                yield table.slice(0, stop)
                held = table.slice(stop).to_batches()
                size = sum(x.nbytes for x in held)
    if held:
        yield pa.Table.from_batches(held)
