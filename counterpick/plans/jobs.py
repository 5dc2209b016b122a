"""Jobs: one function per result, each taking a session and an input folder.

Every job reads the raw tables of `source_dir` with declared schemas and
returns a DataFrame. Jobs that produce a table others read (the clean
catalog, roster, matrix, membership, teams, answers) also write it under
the configured shared folder, replacing the previous version for later sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterpick.operators import (catalog, changes, cohorts, combinations, evolutions, history, loops, matrix, opponents, preparation,
                                   reports, requests, rosters, selection, similarity, skyline, spelling, traffic)
from counterpick.plans.recommender import Recommender
from counterpick.sources.tables import RawTables, store_root, store_table

STATS = ["hp", "attack", "defense", "sp_atk", "sp_def", "speed"]


def _recommender(spark: SparkSession, source_dir: str) -> Recommender:
    return Recommender.from_folder(spark, source_dir)


def _raw(spark: SparkSession, source_dir: str) -> RawTables:
    return RawTables(spark, source_dir)


# ---- ingestion -------------------------------------------------------------

def ingest_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean catalog, written as a table."""
    raw = _raw(spark, source_dir)
    clean = catalog.clean_catalog(raw.creature_catalog, raw.special_flags, keep=False)
    return store_table(clean, f"{store_root(spark, source_dir)}/clean_catalog")


def ingest_rosters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roster bag (label, opponent, member), written as a table."""
    bag = _recommender(spark, source_dir).roster_rows
    return store_table(bag, f"{store_root(spark, source_dir)}/roster")


def ingest_type_chart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long numeric matrix, written as a table."""
    long = _recommender(spark, source_dir).matrix
    return store_table(long, f"{store_root(spark, source_dir)}/type_matrix")


def ingest_cohort_membership(spark: SparkSession, source_dir: str) -> DataFrame:
    """Membership with positions, written as a table; rejected items go to a side table."""
    root = store_root(spark, source_dir)
    pages = _raw(spark, source_dir).cohort_pages
    store_table(cohorts.membership_rejects(pages), f"{root}/membership_rejects")
    return store_table(cohorts.membership(pages), f"{root}/membership")


def membership_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.membership_rejects(_raw(spark, source_dir).cohort_pages)


def cohort_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.cohort_summary(_recommender(spark, source_dir).members)


def page_fetch_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.page_fetch_audit(_raw(spark, source_dir).cohort_pages)


def id_from_url(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.url_ids(_raw(spark, source_dir).cohort_pages)


# ---- catalog audits ----------------------------------------------------------

def catalog_cleaning_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return catalog.cleaning_counts(raw.creature_catalog, raw.special_flags)


def family_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.family_sizes(_raw(spark, source_dir).creature_catalog)


def drop_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.dropped_variants(_raw(spark, source_dir).creature_catalog)


def drop_regional_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.dropped_regional_variants(_raw(spark, source_dir).creature_catalog)


def catalog_category_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.category_stats(_recommender(spark, source_dir).clean_catalog)


def flag_by_id(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _recommender(spark, source_dir)
    return catalog.flag_check(p.raw.creature_catalog, p.raw.special_flags, p.clean_catalog)


def approx_score_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.score_quartiles(_recommender(spark, source_dir).clean_catalog)


def attach_assets(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _recommender(spark, source_dir)
    attached = reports.attach_assets(p.clean_catalog, p.raw.sprite_files)
    return attached.select("entity_id", "name", "file_name", "status", "length")


def sprite_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _recommender(spark, source_dir)
    return reports.sprite_status_counts(p.clean_catalog, p.raw.sprite_files)


# ---- matrix ----------------------------------------------------------------

def clean_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    return matrix.cell_readings(_raw(spark, source_dir).type_chart)


def matrix_axis_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    return matrix.axis_mismatch(_raw(spark, source_dir).type_chart)


def best_attackers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _recommender(spark, source_dir).attackers


def type_effectiveness_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return matrix.effectiveness_summary(_recommender(spark, source_dir).matrix)


# ---- rosters ---------------------------------------------------------------

def relabel_context(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return rosters.label_counts(raw.trainer_rosters, raw.label_aliases)


def split_members(spark: SparkSession, source_dir: str) -> DataFrame:
    return rosters.split_report(_raw(spark, source_dir).trainer_rosters)


def approx_top_members(spark: SparkSession, source_dir: str) -> DataFrame:
    return rosters.top_members(_raw(spark, source_dir).trainer_rosters)


def resolve_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    return _recommender(spark, source_dir).contexts


def match_context(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _recommender(spark, source_dir)
    return p.spelled(p.matches.select("context", "label", "n_rows"))


def roster_by_opponent(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _recommender(spark, source_dir)
    return p.spelled(rosters.roster_by_opponent(p.matched))


def opponent_entities(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _recommender(spark, source_dir)
    return p.spelled(p.opponent_entities)


def type_histograms(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _recommender(spark, source_dir)
    return p.spelled(p.histograms)


def rank_threats(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _recommender(spark, source_dir)
    return p.spelled(p.threats)


def vote_counters(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _recommender(spark, source_dir)
    return p.spelled(p.counters)


def unknown_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _recommender(spark, source_dir)
    return p.spelled(p.unknown)


def unmatched_opponents(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _recommender(spark, source_dir)
    return p.spelled(rosters.unmatched_opponents(p.matched, p.scoped, p.clean_catalog))


def opponent_strength(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _recommender(spark, source_dir)
    labelled = rosters.relabelled(p.raw.trainer_rosters, p.raw.label_aliases)
    return p.spelled(rosters.opponent_strength(labelled, p.matches, p.matched, p.scoped))


def link_roster_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog names meant by roster names that differ from them in accents, case or spacing."""
    p = _recommender(spark, source_dir)
    return opponents.linked_names(p.label_members, p.clean_catalog)


def similar_opponents(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each opponent, the three others with the most similar creatures."""
    return similarity.similar_opponents(_recommender(spark, source_dir).roster_counts)


def member_combinations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which creatures the opponents of a game use together, each largest combination once."""
    return combinations.member_combinations(_recommender(spark, source_dir).roster_counts)


def correct_roster_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """The catalog name that each misspelt roster name means, up to two edits away."""
    p = _recommender(spark, source_dir)
    return spelling.nearest_names(p.label_members, p.clean_catalog)


def approx_distinct_opponent_names(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _recommender(spark, source_dir)
    return p.spelled(rosters.approx_distinct_members(p.matched))


# ---- cohorts and starters ---------------------------------------------------

def scope_to_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    scoped = _recommender(spark, source_dir).scoped
    return scoped.select("cohort", "entity_id", "name", "cat1", "cat2", "score", "legendary", "mythical")


def undominated_creatures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per cohort, the creatures that no other one equals or beats in all six stats while beating it in one."""
    p = _recommender(spark, source_dir)
    names = p.scoped.select("cohort", "entity_id", "name").distinct()
    rows = p.raw.creature_catalog.select(F.col("index_no").alias("entity_id"), "name", *STATS).distinct()
    return skyline.undominated(names.join(rows, ["entity_id", "name"]), "cohort", STATS).select("cohort", "entity_id", "name", *STATS)


def cohort_category_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.category_mix(_recommender(spark, source_dir).scoped)


def membership_as_of_request(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the stored pages told of a cohort when each request was asked."""
    p = _recommender(spark, source_dir)
    return history.membership_as_of(p.raw.team_requests, p.contexts, p.raw.cohort_pages)


def starter_options(spark: SparkSession, source_dir: str) -> DataFrame:
    return _recommender(spark, source_dir).starter_options


def final_form(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.final_forms(_recommender(spark, source_dir).scoped)


def evolution_final_form(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every family of a cohort with the final form that its evolution steps lead to there."""
    p = _recommender(spark, source_dir)
    return evolutions.final_forms(p.raw.evolutions, p.scoped, p.starter_options)


def evolution_loops(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loops among evolution steps, which leave families without a final form."""
    return loops.loop_report(_raw(spark, source_dir).evolutions)


def lookup_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _recommender(spark, source_dir)
    return cohorts.lookup_by_name(p.raw.team_requests, p.contexts, p.scoped)


def resolve_starter(spark: SparkSession, source_dir: str) -> DataFrame:
    return _recommender(spark, source_dir).resolved.drop("pin_image")


# ---- selection ---------------------------------------------------------------

def eligible_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _recommender(spark, source_dir)
    return p.spelled(selection.ranked_candidates(p.candidates))


def select_diverse(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _recommender(spark, source_dir)
    return p.spelled(p.greedy)


def best_team(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per game, the strongest team in which each member answers a counter of its own, and its lead over the greedy one."""
    p = _recommender(spark, source_dir)
    return p.spelled(selection.best_teams(selection.ranked_candidates(p.candidates), p.counters, p.greedy))


def counter_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _recommender(spark, source_dir)
    return p.spelled(selection.counter_coverage(p.counters, p.candidates))


def pin_member(spark: SparkSession, source_dir: str) -> DataFrame:
    return _recommender(spark, source_dir).teams


def pin_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per resolved scenario, how the starter's final form entered the team and what it cost."""
    p = _recommender(spark, source_dir)
    return selection.pin_effects(p.resolved, p.team_arrays)


def what_if_pins(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _recommender(spark, source_dir)
    return p.spelled(selection.what_if_pins(p.context_keys, p.team_arrays, p.scoped))


def context_report(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _recommender(spark, source_dir)

    def ordered(df: DataFrame, rank: str, value: str) -> DataFrame:
        values = F.transform(F.array_sort(F.collect_list(F.struct(rank, value))), lambda x: x[value])
        return df.groupBy("context").agg(values.alias("v"))

    threats = ordered(p.threats, "threat_rank", "category").withColumnRenamed("v", "threats")
    counter_list = ordered(p.counters, "counter_rank", "category").withColumnRenamed("v", "counters")
    team = ordered(p.greedy, "slot", "name").withColumnRenamed("v", "team")
    n_cands = p.candidates.groupBy("context").agg(F.count(F.lit(1)).alias("n_candidates"))
    empty = F.array().cast("array<string>")
    keyed = p.contexts.withColumn("_key", F.lower("context"))
    joined = (
        keyed.join(threats.withColumnRenamed("context", "_key"), "_key", "left")
        .join(counter_list.withColumnRenamed("context", "_key"), "_key", "left")
        .join(n_cands.withColumnRenamed("context", "_key"), "_key", "left")
        .join(team.withColumnRenamed("context", "_key"), "_key", "left")
    )
    return joined.select(
        "context",
        "cohort",
        F.coalesce("threats", empty).alias("threats"),
        F.coalesce("counters", empty).alias("counters"),
        F.coalesce("n_candidates", F.lit(0)).cast("bigint").alias("n_candidates"),
        F.coalesce("team", empty).alias("team"),
    )


# ---- the whole job -----------------------------------------------------------

def recommend(spark: SparkSession, source_dir: str) -> Recommender:
    """Run the whole job: write clean inputs, teams, alternatives and rejects.

    Returns the recommender bound to the written tables.
    """
    root = store_root(spark, source_dir)
    p = _recommender(spark, source_dir).materialized(root).with_teams(root)
    store_table(p.ranked_alternatives, f"{root}/alternatives")
    store_table(p.rejects, f"{root}/rejects")
    return p


def recommend_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    return recommend(spark, source_dir).teams


def store_clean_tables(spark: SparkSession, source_dir: str) -> str:
    """Clean the raw tables and store them in place of those stored before; returns their folder."""
    root = store_root(spark, source_dir)
    _recommender(spark, source_dir).materialized(root)
    return root


def recommend_from_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the clean tables, then answer every requested scenario from them as a later session would."""
    return Recommender.from_store(spark, source_dir, store_clean_tables(spark, source_dir)).teams


def recommend_alternatives(spark: SparkSession, source_dir: str) -> DataFrame:
    return _recommender(spark, source_dir).ranked_alternatives


def recommend_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return _recommender(spark, source_dir).rejects


def team_envelope(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.team_envelope(_recommender(spark, source_dir).teams)


def team_category_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.team_category_mix(_recommender(spark, source_dir).teams)


def team_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return _recommender(spark, source_dir).team_names


def entity_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _recommender(spark, source_dir)
    return reports.entity_cards(p.teams_full.drop("cohort"), p.raw.sprite_files)


def threat_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """How hard each recommended team's categories hit every threat of its context."""
    p = _recommender(spark, source_dir)
    return reports.threat_coverage(p.teams, p.threats, p.matrix)


def hardest_opponents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The opponents of its game that each recommended team is least prepared for."""
    p = _recommender(spark, source_dir)
    counts = p.roster_counts  # before the matches, which then reuse it
    found = opponents.hardest_opponents(p.first_teams, p.matches, counts, p.scoped, p.matrix)
    return reports.for_every_spelling(found, p.spellings)


def choose_starter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per game, the offered starters by how well the team that each leads to is prepared for the game's opponents."""
    p = _recommender(spark, source_dir)
    offers = preparation.offers(p.context_keys, p.starter_options)
    asked = offers.select(F.col("context").alias("game"), "starter_name")
    resolved = cohorts.resolve_starters(asked, p.context_keys, p.starter_options, p.scoped)
    teams = selection.pinned_teams(resolved, p.team_arrays)
    counts = p.roster_counts  # before the matches, which then reuse it
    weights = preparation.creature_weights(p.matches, counts, p.scoped)
    return p.spelled(preparation.ranked_starters(offers, teams, weights, opponents.reached_pairs(teams, p.scoped, p.matrix)))


def cover_opponents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per game, a team picked against the creatures that its opponents use."""
    p = _recommender(spark, source_dir)
    counts = p.roster_counts  # before the matches, which then reuse it
    weights = preparation.creature_weights(p.matches, counts, p.scoped)
    beaten = opponents.strong_attackers(p.scoped.select("cat1", "cat2").distinct(), p.matrix)
    return p.spelled(preparation.covering_teams(p.context_keys, selection.common_rows(p.scoped, p.reserved), weights, beaten))


def alternatives_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _recommender(spark, source_dir)
    return reports.for_every_spelling(reports.alternatives_summary(p.first_teams, p.alternatives), p.spellings)


# ---- requests ----------------------------------------------------------------

def dedupe_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    deduped = _recommender(spark, source_dir).deduped
    return store_table(deduped, f"{store_root(spark, source_dir)}/requests_deduped")


def serve_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_table(_recommender(spark, source_dir).answers, f"{store_root(spark, source_dir)}/answers")


def request_outcome_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return requests.outcome_counts(_recommender(spark, source_dir).answers)


def session_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return requests.session_summary(_recommender(spark, source_dir).answers)


def popular_starters(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _recommender(spark, source_dir)
    return requests.popular_starters(p.deduped, p.resolved)


def daily_request_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return requests.daily_volume(_recommender(spark, source_dir).deduped)


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return requests.late_arrivals(_recommender(spark, source_dir).deduped)


def approx_distinct_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return requests.approx_distinct_sessions(_raw(spark, source_dir).team_requests)


def request_bursts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours in which a game was asked for far more than usual."""
    return traffic.request_bursts(_raw(spark, source_dir).team_requests)


def distinct_sessions_by_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store a summary of each day's sessions and answer every range of days from the summaries."""
    daily = store_table(traffic.daily_sessions(_raw(spark, source_dir).team_requests), f"{store_root(spark, source_dir)}/daily_sessions")
    return traffic.sessions_by_range(daily)


# ---- document collections ------------------------------------------------------

def withdrawn_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token totals by source and language of the documents that remain after all logged changes."""
    raw = _raw(spark, source_dir)
    return changes.totals(changes.remaining(raw.documents, changes.latest(raw.document_changes)))
