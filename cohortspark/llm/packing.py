"""Pack documents into training sequences of a fixed length, best fit first, without conflicts.

Documents are dealt into groups by hash, and each group is packed on its own: longest first, each into the fullest
sequence that still has room and no conflict. A sequence never holds two copies of one text and mixes sources.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.near_copies import near_copies
from cohortspark.llm.tables import LAST_ID, read_table, stored

SEQUENCE_LENGTH = 8192
#: Documents packed by one task at a time.
GROUP_ROWS = 10_000
_PLACED = "doc_id long, text_key long, start long, length long, sequence long, at long"


def _plain(text: Column) -> Column:
    """A text without regard to case and blanks."""
    return F.regexp_replace(F.lower(F.trim(text)), r"\s+", " ")


def pack(docs: DataFrame, sequence_length: int = SEQUENCE_LENGTH, length: Column | None = None, cluster: Column | None = None,
         text_key: Column | None = None) -> DataFrame:
    """Place every document: doc_id, text_key, start, length, sequence, at.

    ``length`` is a document's number of tokens; by default its UTF-8 bytes, the tokens of a byte-level model. One
    position more is kept for a separator. Documents longer than a sequence are cut: whole sequences first, then the
    rest is packed like a short document. ``start`` is the piece's first token in the document, ``at`` its
    place in the sequence. ``cluster`` names groups of copies, by default texts that are equal but for case and
    blanks; two of a cluster never share a sequence. Of one source a sequence holds at most twice as many documents
    as that source's share of an average sequence, one at least. A missing text has length 0, missing sources are one source.
    ``text_key`` tells rows apart that share a doc_id, by default a hash of the text.
    """
    text = F.coalesce("text", F.lit(""))
    length = F.octet_length(text) if length is None else length
    cluster = F.xxhash64(_plain(text)) if cluster is None else F.xxhash64(cluster)
    text_key = F.xxhash64(text) if text_key is None else text_key
    rows = docs.select("doc_id", text_key.alias("text_key"), "source", length.cast("long").alias("length"), cluster.alias("cluster"))
    groups = -(-docs.count() // GROUP_ROWS) or 1
    group = F.pmod(F.xxhash64(F.coalesce("doc_id", F.lit(LAST_ID)), "cluster"), F.lit(groups))
    return rows.withColumn("group", group).groupBy("group").applyInArrow(lambda table: pack_group(table, sequence_length), _PLACED)


def packed_texts(docs: DataFrame, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """The places that ``pack`` gives, each with the bytes of text that lie there as ``piece``.

    The pieces of a sequence in the order of ``at``, a separator behind each, are one training sequence.
    """
    places = stored(pack(docs, sequence_length))
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.xxhash64(text).alias("text_key"), text.cast("binary").alias("bytes"))
    texts = texts.groupBy("doc_id", "text_key").agg(F.first("bytes").alias("bytes")).withColumnsRenamed({"doc_id": "id", "text_key": "key"})
    return places.join(texts, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))).select(
        *places.columns, F.substring("bytes", F.col("start") + 1, F.col("length")).alias("piece"))


def pack_near_copies_apart(docs: DataFrame, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Place every document as ``pack`` does; two of a class of near copies never share a sequence either.

    Classes are found without regard to case and blanks, so they also hold all texts that ``pack`` takes for copies.
    """
    text = F.coalesce("text", F.lit(""))
    key = F.xxhash64("doc_id", F.lower(text))
    rows = stored(docs.select("doc_id", "source", F.octet_length(text).alias("length"), key.alias("key")))
    # Documents are named by id and text, so those without an id have a class too.
    classes = near_copies(docs.select(key.alias("doc_id"), F.lower(text).alias("text")))
    classes = stored(classes.select(F.col("doc_id").alias("key"), "class_id").dropDuplicates(["key"]))
    return pack(stored(rows.join(classes, "key")), sequence_length, F.col("length"), F.col("class_id"), F.col("key"))


def pack_group(table: pa.Table, room: int) -> pa.Table:
    """Pack one group. Sequences are numbered from the group's number times 2**32 on."""
    number = table["group"][0].as_py() << 32
    rows = sorted(zip(*(table[c].to_pylist() for c in ("doc_id", "source", "length", "cluster", "text_key")), strict=True),
                  key=lambda r: (-((r[2]) % room), r[0] is None, r[0] or 0, r[3], r[4]))
    sequences = max(1, sum(r[2] + 1 for r in rows) / room)
    bits, masks = 0, {}
    for source, n in Counter(r[1] for r in rows).items():
        slots = max(1, round(2 * n / sequences))
        masks[source] = ((1 << slots) - 1) << bits
        bits += slots
    copies = {}
    for cluster, n in Counter(r[3] for r in rows).items():
        if n > 1:
            copies[cluster] = 1 << bits
            bits += 1

    out, taken = [], []  # taken: the bitmap of each sequence
    open_: list[tuple[int, int]] = []  # room left and number of each sequence, by room
    for doc, source, length, cluster, key in rows:
        whole = length // room
        for i in range(whole):
            out.append((doc, key, i * room, room, number + len(taken), 0))
            taken.append(0)
        rest = length - whole * room
        if whole and not rest:
            continue
        need, slots, copy = min(rest + 1, room), masks[source], copies.get(cluster, 0)
        for at in range(bisect_left(open_, (need, -1)), len(open_)):
            left, sequence = open_[at]
            if not taken[sequence] & copy and taken[sequence] & slots != slots:
                del open_[at]
                break
        else:
            left, sequence = room, len(taken)
            taken.append(0)
        free = slots & ~taken[sequence]
        taken[sequence] |= copy | (free & -free)
        out.append((doc, key, whole * room, rest, number + sequence, room - left))
        if left > need:
            insort(open_, (left - need, sequence))
    return pa.table([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], ["doc_id", "text_key", "start", "length", "sequence", "at"])


def packed_documents(spark: SparkSession, location: str) -> DataFrame:
    """Where each document, or each piece of a long one, lies in the training sequences."""
    return pack_near_copies_apart(read_table(spark, location, "documents")).drop("text_key")
