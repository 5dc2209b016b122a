"""Bursts and distinct sessions against plain counts over a made-up log."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from statistics import median

from counterpick.operators import traffic
from counterpick.sources import schemas

START = datetime(2026, 3, 1, tzinfo=timezone.utc)


def log(spark, rows: list[tuple]):
    """Each row: request, session, hours from START, game."""
    return spark.createDataFrame([(i, s, START + timedelta(hours=h), START, g, "x", "web") for i, s, h, g in rows], schemas.TEAM_REQUESTS)


def test_bursts_equal_a_series_with_every_hour(spark):
    pick = random.Random(3)
    rows = [(i, i, pick.choice([pick.uniform(0, 400), 300.5, 170.2]), pick.choice(["A", "A", "a", None])) for i in range(1500)]
    rows += [(5000 + i, 0, 167.9, "B") for i in range(9)] + [(6000, 0, 0, "B")] + [(7000 + i, 0, 168, "B") for i in range(4)]
    got = {(r.game, (r.hour.astimezone(timezone.utc) - START) // timedelta(hours=1)): (r.n_requests, r.baseline)
           for r in traffic.request_bursts(log(spark, rows + rows[:50])).collect()}
    counts: dict[tuple, int] = {}
    for _, _, hours, game in rows:
        counts[game, int(hours)] = counts.get((game, int(hours)), 0) + 1
    expected = {}
    for (game, hour), n in counts.items():
        usual = median(counts.get((game, h), 0) for h in range(hour - 168, hour))
        if hour - min(h for g, h in counts if g == game) >= 168 and n > 3 * max(usual, 1):
            expected[game, hour] = (n, usual)
    assert got == expected and ("B", 168) in expected and ("B", 167) not in expected


def test_ranges_come_close_to_exact_counts(spark):
    pick = random.Random(4)
    rows = [(i, int(pick.paretovariate(0.4)) % 30_000, pick.uniform(0, 240), "A") for i in range(40_000)]
    daily = traffic.daily_sessions(log(spark, rows))
    found = {(r.first_day, r.last_day): r.est_sessions for r in traffic.sessions_by_range(daily).collect()}
    assert len(found) == 55
    for (first, last), estimate in found.items():
        exact = len({s for _, s, h, _ in rows if first <= (START + timedelta(hours=h)).date() <= last})
        assert abs(estimate - exact) <= 0.02 * exact


def test_empty_log(spark):
    none = log(spark, [(1, 1, 1, "A")]).limit(0)
    assert traffic.request_bursts(none).collect() == []
    assert traffic.sessions_by_range(traffic.daily_sessions(none)).collect() == []
