"""Named tables: later sessions find them, replace them, and answer from them."""

from __future__ import annotations

import os

import pytest

from counterpick.plans import jobs
from counterpick.plans.recommender import Recommender
from counterpick.sources.tables import store_root, store_table, stored_table


def test_newest_complete_version_counts(spark, tmp_path):
    path = str(tmp_path / "numbers")
    with pytest.raises(FileNotFoundError):
        stored_table(spark, path)
    first = store_table(spark.range(3), path)
    store_table(spark.range(5), path)
    assert first.count() == 3  # a running reader keeps its version
    (tmp_path / "numbers" / "version=99999999999999999999-half").mkdir()  # a write that never finished
    assert stored_table(spark.newSession(), path).count() == 5


def test_answers_come_from_the_stored_tables(spark, data_dir, tmp_path, monkeypatch):
    source = os.path.join(data_dir, "sf0.001")
    expected = sorted(map(str, jobs.recommend_teams(spark, source).collect()))
    root = jobs.store_clean_tables(spark, source)
    monkeypatch.chdir(tmp_path)
    assert root == store_root(spark.newSession(), source)  # found again from another working directory
    later = tmp_path / "later"  # a later session has the requests and the list of games, but no raw tables
    later.mkdir()
    for name in ("team_requests", "game_cohorts"):
        (later / f"{name}.parquet").symlink_to(os.path.join(source, f"{name}.parquet"))
    store_table(spark.createDataFrame([], "entity_id long"), f"{root}/clean_catalog")  # a replacement that stopped half way
    answered = Recommender.from_store(spark, str(later), root).teams.collect()
    assert len(answered) > 0 and sorted(map(str, answered)) == expected


def test_folders_have_one_name_from_every_working_directory(spark, tmp_path, monkeypatch):
    remote = "file:///data/recommender"
    names = {store_root(spark, remote), store_root(spark, "/data/recommender")}
    monkeypatch.chdir(tmp_path)
    assert names == {store_root(spark, remote)}
