"""Mine hard negatives: for an anchor and a positive, the most similar vectors of other labels that are not too similar.

Anchors that point the same way form a cluster and share one list of candidates, sorted once by the highest score
that any of them can reach by its angle to the cluster. Every anchor walks its cluster's list and stops as soon as
that bound shows that nothing further on belongs to its results, which are therefore exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortspark.llm.tables import stored
from cohortspark.llm.vectors import matrix, scaled, valid_vectors

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
#: A negative's score lies between these percentages of the positive's.
LOW, HIGH = 30, 90
#: Anchors that the clusters are fitted on, the most clusters, and anchors for each of them.
SAMPLE, MOST_CLUSTERS, CLUSTER_ROWS = 20_000, 64, 32
#: Anchors and candidates that meet in one task.
ANCHOR_ROWS, CANDIDATE_ROWS = 4096, 16_384
#: Candidates of the first step along a list, and the most of a later one.
FIRST_STEP, LONGEST_STEP = 256, 4096
#: No score is as far from zero.
FAR = 2**62
_FOUND = "anchor_id long, positive_id long, positive_score long, found_id long, score long"


def mine_negatives(rows: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   low: int = LOW, high: int = HIGH, scale: int = SCALE) -> DataFrame:
    """Per anchor and positive: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    A score is the inner product of two vectors whose entries are floor(scale * entry). An anchor's positives are the
    ``positives`` best rows of its own label, its negatives for one of them the ``negatives`` best rows of other labels with
    low * positive_score <= 100 * score <= high * positive_score. Of equal scores the smaller vec_id comes first, and
    fewer come out where there are fewer. ``anchors`` is a condition on the rows. Rows without a vec_id or label take no
    part, nor do vectors that are missing, empty, of an uncommon length or with entries missing or not finite. Of rows that
    share a vec_id the smallest by label, then vector, counts. Scores are exact up to 2**53.
    """
    valid = valid_vectors(rows.where("vec_id is not null and label is not null"))
    row = F.struct(F.col("label").cast("long").alias("label"), scaled("embedding", scale).alias("x"), anchors.alias("anchor"))
    vectors = stored(valid.select("vec_id", row.alias("row")).groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))
    asked = vectors.where("anchor").select(F.col("vec_id").alias("anchor_id"), F.col("label").alias("own_label"), F.col("x").alias("own"))
    centres = fit_centres(asked)

    everything = F.array(F.struct(F.col("anchor_id").alias("positive_id"), F.lit(0).cast("long").alias("positive_score"),
                                  F.lit(-FAR).alias("low"), F.lit(FAR).alias("high")))
    near = stored(_search(asked.withColumn("wanted", everything), vectors, centres, positives, True))
    band = F.struct(F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"),
                    F.ceil(F.col("score").cast("decimal(20,0)") * low / 100).cast("long").alias("low"),
                    F.floor(F.col("score").cast("decimal(20,0)") * high / 100).cast("long").alias("high"))
    wanted = near.groupBy("anchor_id").agg(F.collect_list(band).alias("wanted"))
    found = _search(asked.join(wanted, "anchor_id"), vectors, centres, negatives, False)
    return found.select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def fit_centres(asked: DataFrame) -> np.ndarray:
    """Unit vectors that the anchors gather around, from a few rounds of k-means on a sample of bounded size."""
    sample = asked.orderBy(F.xxhash64("anchor_id")).limit(SAMPLE).select("own").toArrow()
    points = _unit(matrix(sample["own"]).astype(float))
    centres = points[: min(MOST_CLUSTERS, -(-len(points) // CLUSTER_ROWS))]
    for _ in range(8 if len(points) else 0):
        nearest = (points @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(np.abs(sums).sum(axis=1, keepdims=True) > 0, _unit(sums), centres)
    return centres


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-300) if rows.size else rows


def _search(asked: DataFrame, vectors: DataFrame, centres: np.ndarray, most: int, same_label: bool) -> DataFrame:
    """The ``most`` best rows within each wanted range of scores, numbered by ``rank``.

    Anchors and candidates meet in blocks of bounded size, so any number of tasks can share the work. A block
    hands on at most its own best rows for each range.
    """
    anchor_blocks = max(1, -(-asked.count() // ANCHOR_ROWS))
    candidate_blocks = max(1, -(-vectors.count() // CANDIDATE_ROWS))
    blocks = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.withColumn("i", F.pmod(F.xxhash64("anchor_id"), F.lit(anchor_blocks)).cast("int")).withColumn("j", blocks(candidate_blocks))
    right = vectors.select("vec_id", "label", "x", F.pmod(F.xxhash64("vec_id"), F.lit(candidate_blocks)).cast("int").alias("j")).withColumn("i", blocks(anchor_blocks))
    found = left.groupBy("i", "j").cogroup(right.groupBy("i", "j")).applyInArrow(lambda a, b: meet(a, b, centres, most, same_label), _FOUND)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def meet(asked: pa.Table, rows: pa.Table, centres: np.ndarray, most: int, same_label: bool) -> pa.Table:
    """Search one block of candidates for one block of anchors, cluster by cluster."""
    if not asked.num_rows or not rows.num_rows:
        return pa.table([pa.array([], pa.int64())] * 5, [c.split()[0] for c in _FOUND.split(", ")])
    rows = rows.sort_by("vec_id")
    points, anchors = matrix(rows["x"]).astype(float), matrix(asked["own"]).astype(float)
    lengths = np.linalg.norm(points, axis=1)
    angle = lambda x: np.arccos(np.clip(_unit(x) @ centres.T, -1, 1))
    to_anchor, to_point = angle(anchors), angle(points)
    cluster = to_anchor.argmin(axis=1)
    wanted = asked["wanted"].combine_chunks()
    owner = np.repeat(np.arange(len(anchors)), wanted.value_lengths().to_numpy())
    ranges = {name: wanted.flatten().field(name).to_numpy() for name in ("positive_id", "positive_score", "low", "high")}
    own, ids = asked["anchor_id"].to_numpy(), rows["vec_id"].to_numpy()
    labels, own_labels = rows["label"].to_numpy(), asked["own_label"].to_numpy()

    out = []
    for g in np.unique(cluster):
        width = to_anchor[cluster == g, g].max()
        # No anchor of the cluster scores higher than its own length times this. A little is added for rounding.
        bound = lengths * (np.cos(np.clip(to_point[:, g] - width, 0, np.pi)) + 1e-6)
        order = np.argsort(-bound, kind="stable")
        queries = np.flatnonzero(cluster[owner] == g)
        at = owner[queries]
        for q, row, score in walk(points[order], bound[order], anchors, at, ranges["low"][queries], ranges["high"][queries], most,
                                  lambda a, b, order=order, at=at: ((labels[order[a]][:, None] == own_labels[at[b]]) == same_label)
                                  & (ids[order[a]][:, None] != own[at[b]]), ids[order]):
            out.append((own[at[q]], ranges["positive_id"][queries[q]], ranges["positive_score"][queries[q]], ids[order[row]], score))
    columns = [np.concatenate(c) for c in zip(*out, strict=True)]
    return pa.table([pa.array(c, pa.int64()) for c in columns], [c.split()[0] for c in _FOUND.split(", ")])


def walk(points, bound, anchors, at, low, high, most, allowed, ids):
    """Walk a list of candidates, sorted by falling bound, for all queries of a cluster.

    Query q asks for the ``most`` best scores of ``anchors[at[q]]`` between low[q] and high[q]. It leaves the walk once
    the bound falls below its range or, if it has enough, below the last of its results. Yields the queries, places in the
    list and scores that were kept.
    """
    reach = np.linalg.norm(anchors, axis=1)[at]
    floor, last = low.astype(float), np.full(len(at), np.iinfo(np.int64).max)
    kept = tuple(np.zeros(0, np.int64) for _ in range(3))
    live, place, step = np.arange(len(at)), 0, FIRST_STEP
    while place < len(points) and len(live):
        chunk = np.arange(place, min(place + step, len(points)))
        each, back = np.unique(at[live], return_inverse=True)
        scores = (points[chunk] @ anchors[each].T)[:, back]
        hit, query = np.nonzero((scores >= floor[live]) & (scores <= high[live]) & allowed(chunk, live))
        score, query, hit = scores[hit, query].astype(np.int64), live[query], chunk[hit]
        new = (score > floor[query]) | (ids[hit] < last[query])
        q, row, score = (np.concatenate(x) for x in zip(kept, (query[new], hit[new], score[new]), strict=True))
        order = np.lexsort((ids[row], -score, q))
        q, row, score = q[order], row[order], score[order]
        first = np.searchsorted(q, q)
        best = np.arange(len(q)) - first < most
        kept = q, row, score = q[best], row[best], score[best]
        full = np.flatnonzero(np.arange(len(q)) - np.searchsorted(q, q) == most - 1)
        floor[q[full]], last[q[full]] = score[full], ids[row[full]]
        place, step = chunk[-1] + 1, min(2 * step, LONGEST_STEP)
        if place < len(points):
            live = live[bound[place] * reach[live] >= floor[live]]
    yield kept
