"""The recommendation job as lazily built DataFrames.

`Recommender` binds the raw inputs once and exposes every stage as a
DataFrame built on the stages before it. Nothing runs until a stage is
used; Catalyst then plans the whole chain, pruning columns into the scans.

`Recommender.materialized()` returns a copy whose clean catalog, roster, its counts,
matrix and membership are written as tables and read back, the way the
whole job runs: later stages start from stored Parquet, and the plans that
read them are short.

Stages that several later stages read, and whose recomputation would
repeat large work (the catalog cleaning, the roster fold, the request scan,
the scoped catalog, the candidate join), are written once as Parquet under
the shared workspace (`tables.kept`) and read back. Without that, each
branch of the plan would recompute them: Catalyst pushes different filters
into each branch, so their shuffles are not shared.

Work is done at the coarsest key possible: cleaning once, threats,
counters and the greedy team once per context, and only the pin and the
alternatives per (game, starter) scenario.
"""

from __future__ import annotations

from collections.abc import Callable
from copy import copy
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterpick.operators import catalog, cohorts, counters, matrix, reports, requests, rosters, selection
from counterpick.sources.tables import (RawTables, complete_folders, kept, publish_together, store_table, stored_table,
                                        stored_together, write_version)

#: The stored clean inputs and the names of their tables.
CLEAN_TABLES = {"clean_catalog": "clean_catalog", "roster": "roster", "roster_counts": "roster_counts",
                "label_members": "label_members", "matrix": "type_matrix", "membership": "membership"}
#: Stages that are built on the final teams.
AFTER_TEAMS = ("teams_full", "teams", "team_names", "first_teams", "alternatives", "ranked_alternatives", "scenario_states", "rejects", "answers")


@dataclass(eq=False)
class Recommender:
    raw: RawTables
    stored: dict[str, DataFrame] = field(default_factory=dict)
    requests: DataFrame | None = None  # a batch of requests to answer instead of the whole log

    @classmethod
    def from_folder(cls, spark: SparkSession, source_dir: str) -> "Recommender":
        return cls(RawTables(spark, source_dir))

    @classmethod
    def from_store(cls, spark: SparkSession, source_dir: str, root: str, version: str | None = None) -> "Recommender":
        """A recommender over the clean tables stored together under `root`, last or as `version`.

        Only the requests and the list of games are read from `source_dir`.
        """
        tables = stored_together(spark, root, version)
        return cls(RawTables(spark, source_dir), {name: tables[table] for name, table in CLEAN_TABLES.items() if table in tables})

    @property
    def request_log(self) -> DataFrame:
        return self.requests if self.requests is not None else self.raw.team_requests

    def for_requests(self, batch: DataFrame) -> "Recommender":
        """The same recommender answering only `batch` (its contexts and scenarios)."""
        return Recommender(self.raw, dict(self.stored), batch)

    # ---- cleaning -------------------------------------------------------
    @cached_property
    def clean_catalog(self) -> DataFrame:
        if "clean_catalog" in self.stored:
            return self.stored["clean_catalog"]
        return catalog.clean_catalog(self.raw.creature_catalog, self.raw.special_flags)

    @cached_property
    def roster_rows(self) -> DataFrame:
        if "roster" in self.stored:
            return self.stored["roster"]
        return rosters.roster(self.raw.trainer_rosters, self.raw.label_aliases)

    @cached_property
    def roster_counts(self) -> DataFrame:
        if "roster_counts" in self.stored:
            return self.stored["roster_counts"]
        return kept(rosters.roster_counts(self.roster_rows))

    @cached_property
    def label_members(self) -> DataFrame:
        """(label, member, n): all that matching and threats need of the rosters."""
        if "label_members" in self.stored:
            return self.stored["label_members"]
        counts = self.stored.get("roster_counts", self.__dict__.get("roster_counts"))
        return kept(rosters.label_members(counts if counts is not None else self.roster_rows))

    @cached_property
    def matrix(self) -> DataFrame:
        if "matrix" in self.stored:
            return self.stored["matrix"]
        return matrix.long_matrix(self.raw.type_chart)

    @cached_property
    def members(self) -> DataFrame:
        """Distinct (cohort, entity_id, species_name, region), without positions."""
        if "membership" in self.stored:
            return self.stored["membership"].drop("pos")
        return kept(cohorts.cohort_members(self.raw.cohort_pages))

    @cached_property
    def membership(self) -> DataFrame:
        if "membership" in self.stored:
            return self.stored["membership"]
        return cohorts.membership(self.raw.cohort_pages)

    # ---- scoping --------------------------------------------------------
    @cached_property
    def contexts(self) -> DataFrame:
        return kept(cohorts.contexts(self.request_log, self.raw.game_cohorts))

    @cached_property
    def context_keys(self) -> DataFrame:
        """Distinct lower-cased context names with their cohort.

        Everything computed per context depends only on the lower-cased name
        (cohort lookup and label matching ignore case), so spellings that
        differ in case share one key and the work is done once per key.
        """
        return self.contexts.select(F.lower("context").alias("context"), "cohort").distinct()

    def spelled(self, df: DataFrame) -> DataFrame:
        """Rows keyed by lower-cased context, repeated for every requested spelling of it."""
        names = self.contexts.select(F.col("context").alias("_spelling"), F.lower("context").alias("context"))
        out = df.join(names, "context").withColumn("context", F.col("_spelling"))
        return out.select(*df.columns)

    @cached_property
    def scoped(self) -> DataFrame:
        if "scoped" in self.stored:
            return self.stored["scoped"]
        return kept(cohorts.scoped_catalog(self.clean_catalog, self.members))

    @cached_property
    def leading(self) -> DataFrame:
        if "membership" in self.stored:
            return self.stored["membership"].filter(F.col("pos") <= cohorts.RESERVED_POSITIONS).select(
                "cohort", "entity_id", "pos"
            )
        return cohorts.leading_members(self.members)

    @cached_property
    def reserved(self) -> DataFrame:
        return cohorts.reserved_ids(self.leading)

    @cached_property
    def starter_options(self) -> DataFrame:
        if "starter_options" in self.stored:
            return self.stored["starter_options"]
        return cohorts.starter_options(self.scoped, self.leading)

    # ---- threats and counters ------------------------------------------
    @cached_property
    def matches(self) -> DataFrame:
        """Few rows, written so that joins know it and send them to the rosters, not a label's whole roster to one task."""
        return kept(rosters.matched_labels(self.context_keys, self.label_members))

    @cached_property
    def matched(self) -> DataFrame:
        counts = self.roster_counts  # before the matches, which then reuse it
        return kept(rosters.matched_counts(self.matches, counts))

    @cached_property
    def opponent_entities(self) -> DataFrame:
        return rosters.opponent_entities(self.matches, self.label_members, self.scoped)

    @cached_property
    def histograms(self) -> DataFrame:
        return rosters.type_histograms(self.opponent_entities)

    @cached_property
    def threats(self) -> DataFrame:
        return kept(rosters.rank_threats(self.histograms))

    @cached_property
    def attackers(self) -> DataFrame:
        return matrix.best_attackers(self.matrix)

    @cached_property
    def counters(self) -> DataFrame:
        return counters.vote_counters(self.threats, self.attackers)

    @cached_property
    def unknown(self) -> DataFrame:
        return counters.unknown_categories(self.threats, self.matrix)

    # ---- selection ------------------------------------------------------
    @cached_property
    def candidates(self) -> DataFrame:
        return selection.eligible(self.scoped, self.context_keys, self.counters, self.reserved)

    @cached_property
    def team_arrays(self) -> DataFrame:
        return kept(selection.team_arrays(self.candidates))

    @cached_property
    def greedy(self) -> DataFrame:
        rows = selection.team_rows(self.team_arrays)
        return rows.select("context", "slot", "entity_id", "name", "cat1", "cat2", "score", "claimed")

    @cached_property
    def resolved(self) -> DataFrame:
        return kept(cohorts.resolve_starters(self.request_log, self.contexts, self.starter_options, self.scoped))

    @cached_property
    def teams_full(self) -> DataFrame:
        """Final team rows with cohort and image, for the reports built on them."""
        if "teams" in self.stored:
            return self.stored["teams"]
        return selection.pinned_teams(self.resolved, self.team_arrays)

    @cached_property
    def teams(self) -> DataFrame:
        return self.teams_full.select(
            "game", "starter_name", "slot", "entity_id", "name", "cat1", "cat2", "score", "claimed", "is_pin"
        )

    # ---- reports --------------------------------------------------------
    @cached_property
    def team_names(self) -> DataFrame:
        return reports.team_names(self.teams_full)

    @cached_property
    def spellings(self) -> DataFrame:
        return reports.spellings(self.resolved)

    @cached_property
    def first_teams(self) -> DataFrame:
        """The teams of one scenario among those that differ in case only."""
        return reports.of_first_spelling(self.teams_full, self.spellings)

    @cached_property
    def alternatives(self) -> DataFrame:
        """Alternatives of `first_teams`; reports repeat them for the other spellings."""
        return reports.alternatives(self.first_teams, self.scoped, self.reserved)

    @cached_property
    def ranked_alternatives(self) -> DataFrame:
        return reports.for_every_spelling(reports.ranked_alternatives(self.alternatives), self.spellings)

    @cached_property
    def scenario_states(self) -> DataFrame:
        return requests.scenario_status(
            cohorts.scenarios(self.request_log), self.contexts, self.resolved, self.team_names
        )

    @cached_property
    def rejects(self) -> DataFrame:
        return requests.rejects(self.scenario_states, self.unknown)

    @cached_property
    def deduped(self) -> DataFrame:
        return requests.dedupe(self.request_log)

    @cached_property
    def answers(self) -> DataFrame:
        return requests.answers(self.deduped, self.scenario_states)

    # ---- materialization ------------------------------------------------
    def materialized(self, root: str) -> "Recommender":
        """Write the clean inputs under `root` and return a recommender that reads them back.

        Readers of earlier versions see the new ones only when all are complete.
        """
        versions: dict[str, str] = {}
        stored: dict[str, DataFrame] = {}

        def store(name: str, df: DataFrame) -> None:
            table = CLEAN_TABLES[name]
            versions[table] = write_version(df, f"{root}/{table}")
            stored[name] = self.raw.spark.read.schema(df.schema).parquet(versions[table])

        # Stages not computed yet are written once, straight to their named tables.
        clean = self.__dict__.get("clean_catalog")
        if clean is None:
            clean = catalog.clean_catalog(self.raw.creature_catalog, self.raw.special_flags, keep=False)
        store("clean_catalog", clean)
        store("roster", self.roster_rows)
        counts = self.__dict__.get("roster_counts")
        store("roster_counts", counts if counts is not None else rosters.roster_counts(stored["roster"]))
        store("label_members", rosters.label_members(stored["roster_counts"]))
        store("matrix", self.matrix)
        store("membership", self.membership)
        publish_together(self.raw.spark, versions, root)
        return Recommender(self.raw, stored, self.requests)

    def with_teams(self, root: str) -> "Recommender":
        """Write the final teams under `root`; the returned recommender reads them back."""
        stored = dict(self.stored)
        stored["teams"] = store_table(self.teams_full, f"{root}/teams")
        later = copy(self)  # with the stages computed so far, whose tables are not written again
        later.stored = stored
        for name in AFTER_TEAMS:
            later.__dict__.pop(name, None)
        return later

    def with_scope(self, path: str) -> "Recommender":
        """Take the catalog of each cohort and its offered starters from `path`, after adding them if it does not hold them yet.

        They depend only on the clean tables, so `path` must belong to one version of these.
        """
        spark = self.raw.spark
        later = Recommender(self.raw, dict(self.stored), self.requests)

        def store(name: str, made: Callable[[], DataFrame]) -> None:
            if not complete_folders(spark, f"{path}/{name}"):
                write_version(made(), f"{path}/{name}")
            later.stored[name] = stored_table(spark, f"{path}/{name}")

        store("scoped", lambda: cohorts.scoped_catalog(later.clean_catalog, later.members))
        store("starter_options", lambda: cohorts.starter_options(later.scoped, later.leading))
        return later

    def with_game_teams(self, path: str) -> "Recommender":
        """Take the greedy teams of games from `path`, after adding those of games that it does not hold yet.

        A team depends only on the game, its cohort and the clean tables, so `path` must belong to one version of these.
        """
        spark = self.raw.spark
        asked = self.context_keys.filter(F.col("cohort") > 0)

        def known() -> DataFrame | None:
            folders = [f"{path}/{name}" for name in complete_folders(spark, path)]
            return spark.read.parquet(*folders) if folders else None

        teams = known()
        new = asked if teams is None else asked.join(teams, ["context", "cohort"], "left_anti")
        if not new.isEmpty():
            picking = Recommender(self.raw, self.stored, self.requests)
            picking.__dict__.update(scoped=self.scoped, context_keys=kept(new))
            # Games without any candidate are kept too, with a null team.
            write_version(picking.context_keys.join(picking.team_arrays, "context", "left"), path)
            teams = known()
        later = copy(self)
        if teams is not None:  # two streams may have added the same game
            later.__dict__["team_arrays"] = teams.join(asked, ["context", "cohort"], "left_semi").dropDuplicates(["context"]).select("context", "team")
        return later
