"""Join documents whose word n-grams overlap: MinHash bands find candidates, full n-gram sets decide.

Documents with equal n-gram sets are one node. Of the nodes that share a band of their MinHash signature, those
whose whole signatures also look alike are candidates. What candidates join meets in one task, or in pairs of blocks
if it is very much, where the Jaccard similarity of every two is computed exactly. Links are counted there and never
written out as pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.functions.graph import components
from cohortspark.llm.tables import LAST_ID, keyed_texts, read_table, stored
from cohortspark.llm.textscan import NOT_BLANK, U64, Texts, Words, between, blocks, mix, rolling, room, sums, whole_keys

NGRAM = 5
SIMILARITY = 0.8
#: Share of the pairs at exactly the wanted similarity that get into a common band.
RECALL = 0.999
MOST_HASHES = 160
#: Signatures that agree in fewer places than the wanted similarity less so many standard errors are no candidates.
MARGIN = 4
#: Nodes, and bytes of their texts, that form one block of a large group, and members of one block of a large band.
BLOCK_ROWS, BLOCK_BYTES, BAND_ROWS = 512, 8 << 20, 1024
#: Bytes that a task compares at a time, unless a group is larger.
HELD_BYTES = 4 << 20


def choose_bands(similarity: float, recall: float = RECALL, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """Bands and rows a band: the most selective bands that reach the recall with so many hashes."""
    best = None
    for rows in range(1, most_hashes + 1):
        share = similarity**rows
        bands = 1 if share >= 1 else math.ceil(math.log(1 - recall) / math.log1p(-share))
        if bands * rows <= most_hashes:
            best = bands, rows
    if best is None:
        raise ValueError("too few hashes for this recall")
    return best


def ngrams(batch: pa.RecordBatch, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word n-grams of each text, and where each text's begin; fewer words than n are one n-gram."""
    words = Words(Texts(batch.column("text")), NOT_BLANK)
    hashes = words.hashes()
    counts = np.where(words.counts >= n, words.counts - n + 1, np.minimum(words.counts, 1))
    first = np.append(0, np.cumsum(counts))
    grams = np.empty(first[-1], U64)
    whole = rolling(hashes, n)
    grams[np.repeat(words.counts >= n, counts)] = whole[room(words.first, len(hashes))[: len(whole)] >= n]
    short = np.flatnonzero((words.counts < n) & (words.counts > 0))
    grams[first[short]] = between(sums(hashes), words.first[short], words.first[short + 1])
    return grams, first


def near_copies(docs: DataFrame, ngram: int = NGRAM, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: doc_id, text_key, class_id, n_links, n_copies, ``first`` and ``same_rows``.

    Two documents are linked if the Jaccard similarity of their sets of word n-grams is at least ``similarity``.
    A class is all that links join. It is named by its smallest doc_id, and one row with that id is ``first``.
    n_links counts the other sets that the document's set is linked with, n_copies the documents that have the
    very same set. A document without words is alone in its class. A missing id counts as the largest. Rows that
    repeat both id and text come out once, with their number in ``same_rows``.
    """
    bands, rows = choose_bands(similarity)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            grams, first = ngrams(batch, ngram)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in ("doc_id", "rank", "text_key")), pc.binary_length(batch.column("text")).cast(pa.int64()),
                 *signatures(grams, first, bands, rows)],
                ["doc_id", "rank", "text_key", "size", "node", "bands", "signature"],
            )

    texts = keyed_texts(docs)
    signed = stored(texts.mapInArrow(
        sign, "doc_id long, rank long, text_key long, size long, node binary, bands array<long>, signature binary"))
    nodes = stored(signed.where("node is not null").groupBy("node").agg(
        F.min(F.struct("rank", "text_key")).alias("row"), F.count("*").alias("n_copies"), F.max("size").alias("size"),
        F.first("bands").alias("bands"), F.first("signature").alias("signature")))

    groups = components(_alike(nodes, similarity - MARGIN * math.sqrt(similarity * (1 - similarity) / (bands * rows))))
    sizes = groups.join(nodes, "node").groupBy("root").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("size") / BLOCK_BYTES)).cast("int").alias("blocks"))
    chosen = stored(groups.join(nodes, "node").join(sizes, "root").select("node", "root", "row.*", "blocks"))
    # Both sides grow with the corpus, so they are shuffled at every size.
    meeting = _cells(texts.select("rank", "text_key", "text").join(chosen.hint("merge"), ["rank", "text_key"]), "root")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches, "cell", HELD_BYTES):
            yield from links(table, ngram, similarity).to_batches()

    linked = stored(
        meeting.select("cell", "node", "block", (F.col("blocks") == 1).alias("whole"), "text")
        .repartition("cell").sortWithinPartitions("cell", "node")
        .mapInArrow(compare, "node binary, joined binary, n_links long, whole boolean"))

    # A group that one task has seen whole needs no further search for its classes.
    parts = components(linked.where("not whole").select(F.col("node").alias("a"), F.col("joined").alias("b")))
    classes = linked.where("whole").select("node", F.col("joined").alias("root")).unionAll(parts)
    of_node = stored(
        nodes.join(classes, "node", "left")
        .join(linked.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left")
        .select("node", "row", "n_copies", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "node").alias("root"))
    )
    least = of_node.groupBy("root").agg(F.min("row").alias("least"))
    own = F.struct("rank", "text_key")
    return (
        signed.groupBy("doc_id", "rank", "text_key", "node").agg(F.count("*").alias("same_rows"))
        .join(of_node.join(least, "root").select("node", "least", "n_links", "n_copies"), "node", "left")
        .withColumn("least", F.coalesce("least", own))
        .select(
            "doc_id", "text_key", F.nullif("least.rank", F.lit(LAST_ID)).alias("class_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("n_copies", F.lit(1)).alias("n_copies"),
            (own == F.col("least")).alias("first"), "same_rows",
        )
    )


def _cells(members: DataFrame, group: str) -> DataFrame:
    """Deal the members of each group into its ``blocks`` and add ``cell``, where a pair of blocks, or one alone, meets."""
    dealt = members.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.withColumn("cell", F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other")))


def _alike(nodes: DataFrame, least: float) -> DataFrame:
    """Edges ``a``, ``b`` that join all nodes which share a band and agree in at least this part of their signatures."""
    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("members")).where("n > 1")
    # Bands with the same members say the same.
    once = shared.groupBy("n", "members").agg(F.min("band").alias("band"))
    members = stored(banded.join(once, "band").select("node", "band", F.ceil(F.col("n") / BAND_ROWS).cast("int").alias("blocks")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches, "cell", HELD_BYTES):
            table = table.combine_chunks()
            signs = np.stack([np.frombuffer(x, np.uint8) for x in table["signature"].to_pylist()])
            root = like_neighbours(table["cell"].to_numpy(), signs, least)
            tied = np.flatnonzero(root != np.arange(len(root)))
            yield from pa.table({"a": table["node"].take(pa.array(tied)), "b": table["node"].take(pa.array(root[tied]))}).to_batches()

    return (
        _cells(members.join(nodes.select("node", "signature"), "node"), "band").select("cell", "node", "signature")
        .repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a binary, b binary"))


def like_neighbours(cells: np.ndarray, signs: np.ndarray, least: float) -> np.ndarray:
    """For each row the first row that it hangs together with through rows of its cell with like signatures."""
    first = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
    sizes = np.diff(np.append(first, len(cells)))
    left = np.repeat(first + sizes, sizes) - np.arange(len(cells))
    one, two, rows, step = [], [], np.arange(len(cells)), 1
    while len(rows := rows[left[rows] > step]):
        agree = np.count_nonzero(signs[rows] == signs[rows + step], axis=1) >= least * signs.shape[1]
        one.append(rows[agree])
        two.append(rows[agree] + step)
        step += 1
    return lowest_joined(len(cells), np.concatenate(one), np.concatenate(two)) if one else np.arange(len(cells))


def lowest_joined(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest number that each of n numbers is joined with by the pairs a, b, directly or through others."""
    label, before = np.arange(n), None
    while before is None or (label != before).any():
        before = label.copy()
        np.minimum.at(label, a, label[b])
        np.minimum.at(label, b, label[a])
        label = label[label]
    return label


def signatures(grams: np.ndarray, first: np.ndarray, bands: int, rows: int) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Of each text: 128 bits that name its set of n-grams, the hashed bands of its MinHash signature, and the
    signature itself, a byte of each hash."""
    full = np.diff(first) > 0
    owner = np.repeat(np.arange(len(full)), np.diff(first))
    order = np.lexsort((grams, owner))
    grams = grams[order]
    new = np.ones(len(order), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    grams, start = grams[new], np.searchsorted(owner[new], np.flatnonzero(full))
    if not len(grams):
        return tuple(pa.nulls(len(full), kind) for kind in (pa.binary(), pa.list_(pa.int64()), pa.binary()))
    names = np.stack([np.add.reduceat(mix(grams, seed), start) for seed in (7, 8)], axis=1)
    draws = mix(np.arange(bands * rows, dtype=U64), 5)
    flips, factors = (draws >> U64(32)).astype(np.uint32), draws.astype(np.uint32) | np.uint32(1)
    folded = (grams >> U64(32)).astype(np.uint32)
    keys, signs = np.zeros((len(start), bands), U64), np.zeros((len(start), bands * rows), np.uint8)
    for i in range(bands * rows):
        least = np.minimum.reduceat((folded ^ flips[i]) * factors[i], start)
        keys[:, i // rows] = mix(keys[:, i // rows] ^ least, i // rows)
        signs[:, i] = (least * np.uint32(0x9E3779B1)) >> np.uint32(24)
    place = pa.array(np.where(full, np.cumsum(full) - 1, 0), mask=~full)
    lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, bands, np.int32), keys.view(np.int64).ravel())
    named = lambda table: pa.array([row.tobytes() for row in table], pa.binary()).take(place)
    return named(names), lists.take(place), named(signs)


def links(table: pa.Table, ngram: int, similarity: float) -> pa.Table:
    """Compare the n-gram sets of the texts in each cell, which hold one block of a group or two.

    Per text: its node, one node that links lead to from there, the number of its links, and ``whole``.
    """
    grams, bounds = [], []
    table = table.combine_chunks()
    for batch in blocks(iter(table.select(["text"]).to_batches())):
        some, first = ngrams(batch, ngram)
        grams += [np.unique(some[a:b]) for a, b in zip(first, first[1:], strict=False)]
    cells, block, names = table["cell"].to_numpy(), table["block"].to_numpy(), table["node"].to_pylist()
    bounds = np.flatnonzero(np.append(True, cells[1:] != cells[:-1])).tolist() + [len(cells)]
    rows, roots, counts = [], [], []
    for low, high in zip(bounds, bounds[1:], strict=False):
        own = [i for i in range(low, high) if i == low or names[i] != names[i - 1]]  # rows may repeat
        linked = jaccard([grams[i] for i in own]) >= similarity - 1e-9
        np.fill_diagonal(linked, False)
        if block[own].min() != block[own].max():
            linked &= block[own][:, None] != block[own][None, :]
        rows += own
        roots += [own[i] for i in lowest_joined(len(own), *np.nonzero(np.triu(linked)))]
        counts += linked.sum(axis=1).tolist()
    return pa.table({"node": table["node"].take(pa.array(rows, pa.int64())), "joined": table["node"].take(pa.array(roots, pa.int64())),
                     "n_links": pa.array(counts, pa.int64()), "whole": table["whole"].take(pa.array(rows, pa.int64()))})


def jaccard(sets: list[np.ndarray]) -> np.ndarray:
    """The similarity of every two of the given sets of distinct n-grams."""
    sizes = np.array([len(x) for x in sets])
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, shared = np.repeat(np.arange(len(sizes)), sizes), held[column] > 1
    owner, column = owner[shared], (np.cumsum(held > 1) - 1)[column[shared]]
    common = np.zeros((len(sizes), len(sizes)), np.float32)
    step = max(1, (4 << 20) // len(sizes))
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, (low, low + step))
        holds = np.zeros((len(sizes), min(step, int(column[-1]) + 1 - low)), np.float32)
        holds[owner[a:b], column[a:b] - low] = 1
        common += holds @ holds.T
    return common / (sizes[:, None] + sizes[None, :] - common)


def near_copy_classes(spark: SparkSession, location: str) -> DataFrame:
    """The class of near copies that each document belongs to, and how many different texts it is linked with."""
    return near_copies(read_table(spark, location, "documents")).select("doc_id", "class_id", "n_links", "n_copies")
