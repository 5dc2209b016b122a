"""Streaming jobs over small landing folders."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from counterpick.operators import cohorts, selection
from counterpick.plans import jobs
from counterpick.sources import schemas
from counterpick.streaming import serve, sessions, volume

START = datetime(2026, 3, 1, 10, tzinfo=timezone.utc)


def test_request_dated_a_year_ahead_closes_no_hour(spark, tmp_path):
    landing = str(tmp_path / "landing")

    def land(*rows):
        """Each row: id, hours from START to asking, hours from START to arrival."""
        made = [(i, i, START + timedelta(hours=asked), START + timedelta(hours=arrived), "Crimson", "Foo", "web")
                for i, asked, arrived in rows]
        spark.createDataFrame(made, schemas.TEAM_REQUESTS).coalesce(1).write.mode("append").parquet(landing)
        for query in volume.start_hourly_counts(spark, serve.request_stream(spark, landing), str(tmp_path / "counts"),
                                                str(tmp_path / "late"), str(tmp_path / "checkpoint")):
            query.awaitTermination()

    land((1, 0.1, 0.1), (2, 24 * 365, 0.2))
    land((3, 0.5, 0.5), (4, 1.5, 1.5))
    land((5, 0.6, 2.5), (6, 0.7, 9))
    land((7, 240, 240))
    counts = {r.window_start.timestamp(): r.n_requests for r in spark.read.parquet(str(tmp_path / "counts")).collect()}
    assert counts == {START.timestamp(): 3, START.timestamp() + 3600: 1}
    assert [r.request_id for r in spark.read.parquet(str(tmp_path / "late")).collect()] == [6]


def test_teams_are_picked_once_for_each_game(spark, data_dir, tmp_path, monkeypatch):
    source = os.path.join(data_dir, "sf0.001")
    log = spark.read.parquet(f"{source}/team_requests.parquet")
    answers, picked, pick = str(tmp_path / "answers"), [], selection.team_arrays
    scoped, scope = [], cohorts.scoped_catalog

    def counted(cands):
        teams = pick(cands)
        picked.append({r.context for r in teams.collect()})
        return teams

    monkeypatch.setattr(selection, "team_arrays", counted)
    monkeypatch.setattr(cohorts, "scoped_catalog", lambda *tables: scoped.append(1) or scope(*tables))
    games = [r.game for r in log.filter("game IS NOT NULL").groupBy(F.lower("game").alias("game")).count().orderBy(F.desc("count"), "game").limit(2).collect()]
    few, odd = F.lower("game").isin(games), F.col("request_id") % 2 == 1
    for asked in (few & odd, few, F.lit(True)):  # new games, the same ones after a restart, and then all others
        log.filter(asked).write.mode("append").parquet(str(tmp_path / "landing"))
        serve.start_serving(spark, source, str(tmp_path / "landing"), answers, str(tmp_path / "checkpoint"), str(tmp_path / "tables"),
                            files_per_batch=1000).awaitTermination()
    assert len(scoped) == 1  # no batch and no restart joins the catalog to the cohorts again
    assert len(picked) == 2 and picked[0] and picked[1] and not picked[0] & picked[1]
    monkeypatch.undo()
    assert sorted(map(str, serve.served(spark, answers).collect())) == sorted(map(str, jobs.serve_requests(spark, source).collect()))


def test_visits_that_end_late_stay_open_with_all_their_requests(spark, tmp_path):
    def land(*rows):
        """Each row: request, session, minutes from START to asking; it arrives at once."""
        made = [(i, who, START + timedelta(minutes=t), START + timedelta(minutes=t), "Crimson" if i % 2 else None, "Foo", "web")
                for i, who, t in rows]
        spark.createDataFrame(made, schemas.TEAM_REQUESTS).coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
        sessions.start_following(serve.request_stream(spark, str(tmp_path / "landing")), str(tmp_path / "tables"),
                                 str(tmp_path / "checkpoint")).awaitTermination()
        newest = max(os.listdir(tmp_path / "tables" / "open"))
        return sorted(r.request_id for r in spark.read.parquet(str(tmp_path / "tables" / "open" / newest)).collect())

    # One session has a closed visit, a long one that is still open, and a later one; the other has been idle for hours.
    assert land((1, 1, 0), (2, 1, 100), (3, 1, 125), (4, 1, 150), (5, 1, 200), (6, 2, 10), (7, 3, 270)) == [2, 3, 4, 5, 7]
    assert land((4, 1, 150), (4, 1, 150), (8, 1, 271)) == [2, 3, 4, 5, 7, 8]
    found = {(r.session_id, (r.started_at.timestamp() - START.timestamp()) / 60, r.n_requests, r.n_games)
             for r in sessions.finish(spark, str(tmp_path / "tables")).collect()}
    assert found == {(1, 0, 1, 1), (1, 100, 3, 1), (1, 200, 1, 1), (1, 271, 1, 0), (2, 10, 1, 0), (3, 270, 1, 1)}


def test_open_requests_take_one_join(spark):
    requests = spark.createDataFrame([(1, 1, 0, "Crimson"), (None, 2, 0, None)], sessions.OPEN)
    found = sessions.visits(sessions.visit_slots(requests)).withColumn("is_open", F.lit(True))
    kept = sessions.still_open(requests, found)
    assert [r.request_id for r in kept.collect()] == [1]
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1
