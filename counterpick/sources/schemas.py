"""Declared schemas of the raw inputs and of the clean tables.

Every raw table is read with one of these schemas so that no job pays for
schema inference and a changed upstream type fails at the scan, not deep in
a join.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CREATURE_CATALOG = _struct(
    ("index_no", LongType()),
    ("name", StringType()),
    ("type_1", StringType()),
    ("type_2", StringType()),
    ("total", IntegerType()),
    ("hp", IntegerType()),
    ("attack", IntegerType()),
    ("defense", IntegerType()),
    ("sp_atk", IntegerType()),
    ("sp_def", IntegerType()),
    ("speed", IntegerType()),
    ("image", StringType()),
)

SPECIAL_FLAGS = _struct(("index_no", LongType()), ("flag", StringType()))

COHORT_PAGES = _struct(
    ("page_id", LongType()),
    ("cohort", IntegerType()),
    ("fetched_at", TimestampType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
)

TRAINER_ROSTERS = _struct(
    ("game", StringType()),
    ("gym_leader", StringType()),
    ("leader_type", StringType()),
    ("location", StringType()),
    ("badge", StringType()),
    ("member", StringType()),
    ("level", IntegerType()),
    ("team_slot", IntegerType()),
)

GAME_COHORTS = _struct(("game_key", StringType()), ("cohort", IntegerType()))

LABEL_ALIASES = _struct(("label", StringType()), ("new_label", StringType()))

TEAM_REQUESTS = _struct(
    ("request_id", LongType()),
    ("session_id", LongType()),
    ("requested_at", TimestampType()),
    ("received_at", TimestampType()),
    ("game", StringType()),
    ("starter_name", StringType()),
    ("client", StringType()),
)

SPRITE_FILES = _struct(
    ("path", StringType()),
    ("modification_time", TimestampType()),
    ("length", LongType()),
    ("content", BinaryType()),
)


def type_chart_schema(columns: list[str]) -> StructType:
    """The wide matrix: the key column `types` and one text column per defender.

    The defending categories are data (the column names), so the schema is
    declared from the header, but every column is read as text: cells are
    written loosely and parsed by `functions.cells`.
    """
    return _struct(*[(c, StringType()) for c in columns])


# The body of a stored cohort membership response.
COHORT_BODY = StructType(
    [
        StructField("id", LongType(), True),
        StructField("name", StringType(), True),
        StructField("main_region", StructType([StructField("name", StringType(), True)]), True),
        StructField(
            "member_species",
            ArrayType(
                StructType(
                    [
                        StructField("name", StringType(), True),
                        StructField("url", StringType(), True),
                    ]
                ),
                True,
            ),
            True,
        ),
    ]
)

CLEAN_CATALOG = _struct(
    ("entity_id", LongType()),
    ("name", StringType()),
    ("cat1", StringType()),
    ("cat2", StringType()),
    ("score", IntegerType()),
    ("image", StringType()),
    ("legendary", BooleanType()),
    ("mythical", BooleanType()),
)

LONG_MATRIX = _struct(
    ("attacker", StringType()), ("defender", StringType()), ("multiplier", DoubleType())
)

EVOLUTIONS = StructType([StructField("index_no", LongType()), StructField("evolves_to", LongType())])

DOCUMENTS = _struct(("doc_id", LongType()), ("text", StringType()), ("lang", StringType()), ("source", StringType()))

DOCUMENT_CHANGES = _struct(
    ("change_id", LongType()), ("doc_id", LongType()), ("changed_at", TimestampType()), ("change", StringType()),
    ("text", StringType()), ("lang", StringType()), ("source", StringType())
)

RAW_SCHEMAS: dict[str, StructType] = {
    "creature_catalog": CREATURE_CATALOG,
    "special_flags": SPECIAL_FLAGS,
    "cohort_pages": COHORT_PAGES,
    "trainer_rosters": TRAINER_ROSTERS,
    "game_cohorts": GAME_COHORTS,
    "evolutions": EVOLUTIONS,
    "documents": DOCUMENTS,
    "document_changes": DOCUMENT_CHANGES,
    "label_aliases": LABEL_ALIASES,
    "team_requests": TEAM_REQUESTS,
    "sprite_files": SPRITE_FILES,
}
