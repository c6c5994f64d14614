"""A count-min sketch of how many documents hold a value, built in parts and merged by slice.

Every task counts its own documents into cells chosen by hashing; the parts are added up slice by slice. A
cell that several values share counts too high, never too low, so a value whose smallest cell is below two
is certainly held by one document only.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from cohortspark.llm.textscan import U64, blocks, mix

ROWS = 2
SLICE_BITS = 16
#: A value counted in this many documents is called frequent.
FREQUENT = 20_000
#: At most 2**30 cells a row: 128 MB of marks for each row, however large the corpus.
MOST_BITS = 30
_HELD = 4_000_000


def bits_for(values: float) -> int:
    """Cells a row, as a power of two, for about so many values: eight cells a value up to the bound.

    Beyond the bound more values are estimated repeated than are; they cost work and change no result.
    """
    return int(min(MOST_BITS, max(SLICE_BITS, np.ceil(np.log2(max(values, 1) * 8)))))


def _cells(values: np.ndarray, row: int, bits: int) -> np.ndarray:
    return (mix(values, row + 1) >> U64(64 - bits)).astype(np.int64)


class Marks:
    """The merged sketch as bits: which cells count two documents or more, and which very many."""

    def __init__(self, shared: Broadcast):
        self.bits, repeated, frequent = shared.value
        self._repeated = [np.frombuffer(zlib.decompress(x), np.uint8) for x in repeated]
        self._frequent = np.frombuffer(zlib.decompress(frequent), np.uint8)

    @staticmethod
    def _look(marks: np.ndarray, cells: np.ndarray) -> np.ndarray:
        return (marks[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1 > 0

    def repeated(self, values: np.ndarray) -> np.ndarray:
        found = self._look(self._repeated[0], _cells(values, 0, self.bits))
        for row in range(1, ROWS):
            found[found] = self._look(self._repeated[row], _cells(values[found], row, self.bits))
        return found

    def frequent(self, values: np.ndarray) -> np.ndarray:
        return self._look(self._frequent, _cells(values, 0, self.bits))


def build_marks(docs: DataFrame, values_of: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]], bits: int) -> Broadcast:
    """Count the values of all documents and hand the merged marks, read by ``Marks``, to all executors.

    ``values_of`` maps a batch to its values and the row that each belongs to; a document counts once for each
    of its values. What is gathered and sent has 3 * 2**bits bits, whatever the size of the corpus.
    """

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> Iterator[pa.RecordBatch]:
            values = np.concatenate(held) if held else np.zeros(0, U64)
            held.clear()
            for row in range(ROWS):
                cells, counts = np.unique(_cells(values, row, bits), return_counts=True)
                at = np.flatnonzero(np.diff(cells >> SLICE_BITS, prepend=-1))
                ends = np.append(at, len(cells)) * 2
                packed = lambda x, ends=ends: pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(x.astype(np.uint16))]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([
                    pa.array((row << 32) | (cells[at] >> SLICE_BITS)), packed(cells & ((1 << SLICE_BITS) - 1)), packed(np.minimum(counts, 65535)),
                ], ["slice", "cells", "counts"])

        size = 0
        for batch in blocks(batches):
            values, owners = values_of(batch)
            order = np.lexsort((values, owners))
            values, owners = values[order], owners[order]
            new = np.ones(len(values), bool)
            new[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
            held.append(values[new])
            size += int(new.sum())
            if size > _HELD:
                yield from flush()
                size = 0
        yield from flush()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for name, cells, counts in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                row = total.setdefault(name, np.zeros(1 << SLICE_BITS, np.uint16))
                at = np.frombuffer(cells, np.uint16)
                row[at] = np.minimum(row[at].astype(np.uint32) + np.frombuffer(counts, np.uint16), 65535)
        yield pa.RecordBatch.from_pydict({
            "slice": pa.array(total, pa.int64()),
            "repeated": pa.array([np.packbits(row >= 2).tobytes() for row in total.values()], pa.binary()),
            "frequent": pa.array([np.packbits(row >= FREQUENT).tobytes() if name >> 32 == 0 else b"" for name, row in total.items()], pa.binary()),
        })

    merged = (
        docs.mapInArrow(parts, "slice long, cells binary, counts binary")
        .repartition("slice")
        .mapInArrow(merge, "slice long, repeated binary, frequent binary")
    )
    repeated = [np.zeros((1 << bits) // 8, np.uint8) for _ in range(ROWS)]
    frequent = np.zeros((1 << bits) // 8, np.uint8)
    step = (1 << SLICE_BITS) // 8
    for name, some, many in merged.toLocalIterator():
        row, at = name >> 32, (name & 0xFFFFFFFF) * step
        repeated[row][at : at + step] = np.frombuffer(some, np.uint8)
        if row == 0:
            frequent[at : at + step] = np.frombuffer(many, np.uint8)
    # Few bits are set, so the marks shrink to a fraction; every executor keeps a copy on disk.
    small = [zlib.compress(x, 1) for x in (*repeated, frequent)]
    return docs.sparkSession.sparkContext.broadcast((bits, small[:ROWS], small[ROWS]))
