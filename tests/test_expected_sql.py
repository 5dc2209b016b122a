"""Every job with expected-result SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import os

import pytest

from compare import differences
from counterpick.plans import jobs, expected_sql

NAMES = sorted(expected_sql.QUERIES)


@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql_on_smallest_scale(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.001")
    assert differences(getattr(jobs, name)(spark, folder), folder, expected_sql.QUERIES[name]) is None


ODD = ["ingest_catalog", "ingest_cohort_membership", "membership_rejects", "ingest_rosters", "split_members",
       "ingest_type_chart", "lookup_by_name", "select_diverse", "recommend_teams", "recommend_alternatives",
       "serve_requests", "attach_assets", "final_form", "dedupe_requests", "match_context",
       "rank_threats", "hardest_opponents", "evolution_final_form", "alternatives_summary",
       "membership_as_of_request", "undominated_creatures", "similar_opponents", "evolution_loops", "request_bursts",
       "choose_starter", "withdrawn_documents"]


@pytest.mark.parametrize("name", ODD)
def test_matches_expected_sql_on_odd_rows(spark, data_dir, name):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows copy of the tables")
    assert differences(getattr(jobs, name)(spark, folder), folder, expected_sql.QUERIES[name]) is None
