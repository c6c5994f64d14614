"""Hard negatives against a search through all rows, with made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortspark.llm import negatives as n

SCHEMA = "vec_id long, embedding array<float>, label int, rank int"


def plain(rows, every):
    rows = [r for r in rows if None not in r[:3] and all(x is not None and np.isfinite(x) for x in r[1])]
    by_id = {}
    for r in sorted(rows, key=lambda r: (r[2], np.floor(np.array(r[1]) * 256).tolist())):
        by_id.setdefault(r[0], (np.floor(np.float32(r[1]).astype(float) * 256).astype(int), r[2]))
    out = []
    for a, (x, label) in by_id.items():
        if a % every:
            continue
        scores = sorted((-int(x @ y), i, other) for i, (y, other) in by_id.items() if i != a)
        for p, i, _ in [s for s in scores if s[2] == label][:5]:
            band = [s for s in scores if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:10]
            out += [(a, i, k + 1, j, -p, -s) for k, (s, j, _) in enumerate(band)]
    return sorted(out)


def made_up(seed, size=300, width=6):
    """Clusters of like vectors, one very common vector, zeros and rows that take no part."""
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((6, width))
    rows = [(i, (centres[i % 6] + rng.standard_normal(width) * 0.4).tolist(), int(rng.integers(0, 3))) for i in range(size)]
    rows += [(1000 + i, centres[0].tolist(), i % 3) for i in range(80)] + [(2000, [0.0] * width, 1), (2001, [0.0] * width, 2)]
    rows += [(2100, None, 1), (2101, [None] * width, 1), (2102, [float("nan")] * width, 1), (2103, [float("inf")] * width, 1),
             (None, [1.0] * width, 1), (2104, [1.0] * width, None), (20, rows[3][1], 2), (20, rows[3][1], 2)]
    return rows


@pytest.mark.parametrize(("anchor_rows", "candidate_rows", "step"), [(4096, 16384, 256), (9, 50, 4)])
def test_matches_plain_search(spark, monkeypatch, anchor_rows, candidate_rows, step):
    for name, value in (("ANCHOR_ROWS", anchor_rows), ("CANDIDATE_ROWS", candidate_rows), ("FIRST_STEP", step), ("CLUSTER_ROWS", 8)):
        monkeypatch.setattr(n, name, value)
    rows = made_up(anchor_rows)
    df = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA).repartition(4)
    got = sorted(tuple(r) for r in n.mine_negatives(df, F.col("vec_id") % 10 == 0).collect())
    assert got == plain(rows, 10) and len(got) > 500


def test_walk_stops_early():
    rng = np.random.default_rng(1)
    centre = np.eye(1, 8)[0]
    anchors = np.rint(256 * (centre + rng.standard_normal((5, 8)) * 0.01))
    points = np.rint(256 * np.concatenate([centre + rng.standard_normal((50, 8)) * 0.01, rng.standard_normal((20_000, 8)) * 0.2]))
    bound, seen = np.linalg.norm(points, axis=1), []
    order = np.argsort(-bound)
    allowed = lambda a, b: seen.append(len(a)) or np.ones((len(a), len(b)), bool)
    ((q, row, score),) = n.walk(points[order], bound[order], anchors, np.arange(5), np.full(5, -n.FAR), np.full(5, n.FAR), 3, allowed, np.arange(len(points)))
    assert sum(seen) < len(points)
    for i in range(5):
        assert sorted(score[q == i]) == sorted((points @ anchors[i]).astype(int))[-3:]


def test_empty_table(spark):
    assert n.mine_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
