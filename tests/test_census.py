"""The hospital census against a count of every day, with feeds that arrive in parts; rows are made up for the test."""

import datetime as dt

import numpy as np

from cohortspark.schemas import ADMISSION_FEED, ICU_FEED
from cohortspark.streaming.census import census, follow_feeds

BEGIN, UNTIL = dt.datetime(2021, 1, 1), dt.date(2021, 3, 1)


def by_hand(admissions, icu):
    stays = {}
    for p, e, a, z, yes in admissions:
        if yes == "Y":
            old = stays.get((p, e), (a, None))
            stays[p, e] = min(a, old[0]), max((x for x in (z, old[1]) if x), default=None)
    span = lambda a, z: (a.date(), z.date() if z else dt.date.max)
    stays = {(p, *span(a, z)) for (p, _), (a, z) in stays.items()}
    stays = {s for s in stays if s[1] <= s[2]}
    icu = {(p, *span(a, z)) for p, _, a, z in icu}
    day, out = min(s[1] for s in stays), []
    while day <= UNTIL:
        inside = {p for p, a, z in stays if a <= day <= z}
        out.append((day, len(inside), len(inside & {p for p, a, z in icu if a <= day <= z}), len({p for p, a, _ in stays if a == day})))
        day += dt.timedelta(1)
    return out


def test_late_discharges_repeated_rows_and_restarts(spark, tmp_path):
    rng = np.random.default_rng(8)
    time = lambda: BEGIN + dt.timedelta(hours=int(rng.integers(24 * 70)))
    maybe = lambda: time() if rng.random() < 0.7 else None
    admissions = [(int(rng.integers(12)), int(rng.integers(4)), time(), maybe(), str(rng.choice(["Y", "Y", "Y", "N", "y"]))) for _ in range(60)]
    icu = [(int(rng.integers(14)), int(rng.integers(4)), time(), maybe()) for _ in range(25)]
    admissions, icu = admissions + admissions[:9], icu + icu[:9]
    feeds = [str(tmp_path / "admissions"), str(tmp_path / "icu")]

    def arrive(part):
        for rows, schema, feed in ((admissions, ADMISSION_FEED, feeds[0]), (icu, ICU_FEED, feeds[1])):
            spark.createDataFrame(rows[part], schema).coalesce(1).write.mode("append").parquet(feed)
        return [tuple(r) for r in census(follow_feeds(spark, *feeds, str(tmp_path / "store"), 1), UNTIL).orderBy("calendar_date").collect()]

    assert arrive(slice(30)) == by_hand(admissions[:30], icu[:30])
    everything = arrive(slice(30, None))
    assert everything == by_hand(admissions, icu)
    assert [tuple(r) for r in census(follow_feeds(spark, *feeds, str(tmp_path / "store")), UNTIL).orderBy("calendar_date").collect()] == everything
