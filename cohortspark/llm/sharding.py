"""Divide documents among shards so that bytes, tokens and rows are balanced together.

Equal texts stay together. Groups of them are the items of a vector bin packing: heavy groups each for itself, the
many light ones bundled by hash, so that the driver places a bounded number of items whatever the corpus holds.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortspark.llm.tables import LAST_ID, read_table, stored
from cohortspark.llm.textscan import BLANKS

SHARDS = 24
#: Bytes added to each text for its frame in the file.
FRAME = 8
#: Light groups are bundled into so many items for each shard.
BUNDLES = 200
#: A group is heavy from this part of a shard on. It is split by document, into as few parts as will do, if no shard can
#: hold it, or if it fills so much more of a shard by one measure than by another that nothing could even that out.
HEAVY, WHOLE, LOPSIDED = 1 / 100, 0.98, 1 / 8
#: Rows of a shard that are numbered in one task.
NUMBERED_ROWS = 50_000


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Per document: doc_id, size, tokens, text_crc32, shard (from 0) and slot, its gapless place in the shard.

    ``size`` is the text in UTF-8 plus its frame, ``tokens`` its words. A missing text is empty, a missing id the largest.
    """
    text = F.coalesce("text", F.lit(""))
    facts = stored(docs.select(
        "doc_id", (F.octet_length(text) + FRAME).cast("long").alias("size"),
        F.regexp_count(text, F.lit(f"[^{BLANKS.decode()}]+")).cast("long").alias("tokens"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key"),
    ))
    total = facts.agg(F.sum("size"), F.sum("tokens"), F.count("*")).first()
    parts_of = (F.sum("size") / max(total[0] or 0, 1), F.sum("tokens") / max(total[1] or 0, 1), F.count("*") / max(total[2], 1))
    share, least = F.greatest(*parts_of) * shards, F.least(*parts_of) * shards
    heavy = stored(
        facts.groupBy("text_key", "size").agg(share.alias("share"), (share - least).alias("uneven")).where(F.col("share") >= HEAVY)
        .select("text_key", "size", F.ceil(F.greatest(F.col("share") / WHOLE, F.col("uneven") / LOPSIDED)).cast("int").alias("parts"))
    )
    # At most 3 * shards / HEAVY groups are heavy.
    own = F.concat_ws("/", "text_key", "size", F.pmod(F.xxhash64("doc_id", "text_key"), "parts"))
    bundle = F.pmod(F.xxhash64("text_key", "size"), F.lit(shards * BUNDLES)).cast("string")
    items = facts.join(F.broadcast(heavy), ["text_key", "size"], "left").withColumn("item", F.when(F.col("parts").isNull(), bundle).otherwise(own))
    weights = items.groupBy("item").agg(F.sum("size"), F.sum("tokens"), F.count("*")).collect()
    places = place_items(np.array([w[1:] for w in weights], float).reshape(-1, 3), shards)
    table = docs.sparkSession.createDataFrame(list(zip((w[0] for w in weights), places.tolist(), strict=True)), "item string, shard int")
    placed = items.join(F.broadcast(table), "item")

    parts = max(1, -(-total[2] // (shards * NUMBERED_ROWS)))
    placed = placed.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "part").agg(F.count("*").alias("n")).select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    nth = F.row_number().over(Window.partitionBy("shard", "part").orderBy(F.coalesce("doc_id", F.lit(LAST_ID)), "text_crc32"))
    return placed.withColumn("nth", nth).join(offsets, ["shard", "part"]).select(
        "doc_id", "size", "tokens", "text_crc32", "shard", (F.col("offset") + F.col("nth") - 1).cast("long").alias("slot"))


def place_items(weights: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each item, largest items first.

    Of the shards with room for it, it goes where the dot product with what the shard has left is highest; if none has
    room, where it goes over least.
    """
    weights = weights / np.maximum(weights.sum(axis=0), 1) * shards
    left, out = np.ones((shards, weights.shape[1])), np.zeros(len(weights), int)
    for i in np.argsort(-weights.max(axis=1), kind="stable"):
        over = (weights[i] - left).max(axis=1)
        fits = over <= 0
        out[i] = np.argmax(np.where(fits, left @ weights[i], -np.inf)) if fits.any() else np.argmin(over)
        left[out[i]] -= weights[i]
    return out


def balanced_shards(spark: SparkSession, location: str) -> DataFrame:
    """The shard and slot of every document, with near equal bytes in all shards."""
    return assign_shards(read_table(spark, location, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "tokens")
