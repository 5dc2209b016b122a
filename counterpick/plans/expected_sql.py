"""Expected-result SQL for the jobs, written for DuckDB over the raw tables.

Each query is stated independently of the Spark plan, as plainly as the
rules allow (full sorts, a row-by-row recursive walk for the greedy pick,
no pruning), so that tests can compare the distributed jobs with it.
The raw tables are expected as views under their own names.
"""

from __future__ import annotations

# Shared steps, as common table expressions.

CLEAN = """
distinct_raw AS (SELECT DISTINCT * FROM creature_catalog),
v1_names AS (
  SELECT DISTINCT name FROM distinct_raw
  WHERE (contains(name, 'Mega') OR contains(name, 'Hisuian') OR contains(name, 'Breed') OR contains(name, 'Partner'))
    AND index_no IN (SELECT index_no FROM distinct_raw GROUP BY index_no HAVING count(*) >= 2)
),
after_v1 AS (SELECT * FROM distinct_raw d WHERE NOT EXISTS (SELECT 1 FROM v1_names v WHERE v.name = d.name)),
v2_names AS (
  SELECT DISTINCT name FROM after_v1
  WHERE (contains(name, 'Alolan') OR contains(name, 'Galarian') OR contains(name, 'Paldean'))
    AND index_no IN (SELECT index_no FROM after_v1 GROUP BY index_no HAVING count(*) >= 2)
),
after_v2 AS (SELECT * FROM after_v1 d WHERE NOT EXISTS (SELECT 1 FROM v2_names v WHERE v.name = d.name)),
flag_bits AS (
  SELECT index_no, bool_or(flag = 'legendary') AS leg, bool_or(flag = 'mythical') AS myth
  FROM special_flags GROUP BY index_no
),
clean AS (
  SELECT a.index_no AS entity_id, a.name, a.type_1 AS cat1, coalesce(a.type_2, a.type_1) AS cat2,
         a.total AS score, a.image, coalesce(f.leg, false) AS legendary, coalesce(f.myth, false) AS mythical
  FROM after_v2 a LEFT JOIN flag_bits f ON f.index_no = a.index_no
)"""

PAGES = """
parsed AS (SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS doc FROM cohort_pages),
pages AS (
  SELECT *, coalesce(json_type(doc) = 'OBJECT' AND json_type(json_extract(doc, '$.member_species')) = 'ARRAY',
                     false) AS usable
  FROM parsed
),
elements AS (
  SELECT page_id, cohort, json_extract_string(doc, '$.main_region.name') AS region,
         unnest(from_json(json_extract(CASE WHEN usable THEN doc END, '$.member_species'),
                          '[{"name":"VARCHAR","url":"VARCHAR"}]')) AS el
  FROM pages WHERE usable
),
elements_ids AS (
  SELECT page_id, cohort, region, el.name AS species_name, el.url AS url,
         CASE WHEN len(string_split(el.url, '/')) >= 2
              THEN string_split(el.url, '/')[len(string_split(el.url, '/')) - 1] END AS segment
  FROM elements
),
element_rows AS (
  SELECT *, CASE WHEN regexp_full_match(segment, '[0-9]+') THEN TRY_CAST(segment AS BIGINT) END AS entity_id
  FROM elements_ids
),
regions AS (SELECT cohort, min(json_extract_string(doc, '$.main_region.name')) AS region FROM pages WHERE usable GROUP BY cohort),
members AS (
  SELECT e.cohort, e.entity_id, min(e.species_name) AS species_name
  FROM element_rows e WHERE e.entity_id IS NOT NULL GROUP BY e.cohort, e.entity_id
),
membership AS (
  SELECT m.cohort, m.entity_id, m.species_name,
         row_number() OVER (PARTITION BY m.cohort ORDER BY m.entity_id) AS pos, r.region
  FROM members m LEFT JOIN regions r ON r.cohort = m.cohort
)"""

SCOPED = CLEAN + "," + PAGES + """,
scoped AS (SELECT m.cohort, c.* FROM membership m JOIN clean c ON c.entity_id = m.entity_id),
reserved AS (SELECT cohort, entity_id FROM membership WHERE pos <= 9),
options AS (
  SELECT m.cohort, CAST((m.pos + 2) / 3 AS INTEGER) AS option, s.entity_id, s.name, s.cat1, s.cat2, s.score, s.image
  FROM membership m JOIN scoped s ON s.cohort = m.cohort AND s.entity_id = m.entity_id
  WHERE m.pos IN (1, 4, 7)
)"""

CONTEXTS = """
contexts AS (
  SELECT d.context, CAST(coalesce(g.cohort, 0) AS INTEGER) AS cohort
  FROM (SELECT DISTINCT game AS context FROM team_requests WHERE game IS NOT NULL) d
  LEFT JOIN game_cohorts g ON g.game_key = lower(d.context)
)"""

ROSTER = """
roster AS (
  SELECT coalesce(a.new_label, r.game) AS label, r.gym_leader AS opponent, trim(p.piece) AS member
  FROM trainer_rosters r
  LEFT JOIN label_aliases a ON a.label = r.game,
  LATERAL (SELECT unnest(string_split(r.member, ', ')) AS piece) p
  WHERE r.member IS NOT NULL AND p.piece <> ''
),
labels AS (SELECT label, count(*) AS n_rows FROM roster GROUP BY label),
matches AS (
  SELECT c.context, c.cohort, l.label, l.n_rows
  FROM contexts c JOIN labels l ON contains(lower(l.label), lower(c.context))
  WHERE c.cohort > 0
),
matched AS (
  SELECT m.context, m.cohort, r.label, r.opponent, r.member
  FROM roster r JOIN matches m ON m.label = r.label
)"""

MATRIX = """
chart_rows AS (SELECT types, to_json(type_chart) AS j FROM type_chart),
cells AS (
  SELECT r.types, u.k AS defender, json_extract_string(r.j, '$."' || u.k || '"') AS raw
  FROM chart_rows r, LATERAL unnest(json_keys(r.j)) AS u(k)
  WHERE u.k <> 'types'
),
categories AS (
  SELECT DISTINCT types AS category FROM type_chart WHERE types IN (SELECT defender FROM cells)
),
long_matrix AS (
  SELECT c.types AS attacker, c.defender,
         coalesce(CASE WHEN regexp_full_match(replace(trim(c.raw), ',', '.'), '([0-9]+|[0-9]*\\.[0-9]+)')
                       THEN TRY_CAST(replace(trim(c.raw), ',', '.') AS DOUBLE) END, 1.0) AS multiplier
  FROM cells c
  WHERE c.types IN (SELECT category FROM categories) AND c.defender IN (SELECT category FROM categories)
),
attackers AS (
  SELECT defender, attacker_rank, attacker, multiplier FROM (
    SELECT *, row_number() OVER (PARTITION BY defender ORDER BY multiplier DESC, attacker) AS attacker_rank
    FROM long_matrix) WHERE attacker_rank <= 2
)"""

THREATS = """
opponent_entities AS (
  SELECT n.context, s.entity_id, s.name, s.cat1, s.cat2
  FROM (SELECT DISTINCT context, cohort, member FROM matched) n
  JOIN scoped s ON s.cohort = n.cohort AND s.name = n.member
),
hist_counts AS (
  SELECT context, side, category, count(*) AS n FROM (
    SELECT context, 'primary' AS side, cat1 AS category FROM opponent_entities
    UNION ALL SELECT context, 'secondary', cat2 FROM opponent_entities)
  GROUP BY ALL
),
histograms AS (
  SELECT *, row_number() OVER (PARTITION BY context, side ORDER BY n DESC, category) AS rank FROM hist_counts
),
floors AS (SELECT context, min(n) AS floor FROM histograms WHERE side = 'primary' GROUP BY context),
threat_pool AS (
  SELECT h.* FROM histograms h JOIN floors f ON f.context = h.context
  WHERE (h.side = 'primary' OR h.n >= f.floor) AND h.category IS NOT NULL AND h.category <> ''
),
threat_first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY context, category
                                 ORDER BY n DESC, CASE WHEN side = 'secondary' THEN 0 ELSE 1 END, category) AS k
    FROM threat_pool) WHERE k = 1
),
threats AS (
  SELECT context, threat_rank, category, n, side FROM (
    SELECT *, row_number() OVER (PARTITION BY context
                                 ORDER BY n DESC, CASE WHEN side = 'secondary' THEN 0 ELSE 1 END, category) AS threat_rank
    FROM threat_first) WHERE threat_rank <= 6
),
votes AS (
  SELECT t.context, a.attacker AS category, count(*) AS votes, min((t.threat_rank, a.attacker_rank)) AS first_seen
  FROM threats t JOIN attackers a ON a.defender = t.category
  GROUP BY t.context, a.attacker
),
counters AS (
  SELECT context, counter_rank, category, votes FROM (
    SELECT *, row_number() OVER (PARTITION BY context ORDER BY votes DESC, first_seen) AS counter_rank FROM votes)
  WHERE counter_rank <= 6
)"""

CANDIDATES = """
cands AS (
  SELECT c.context, s.entity_id, s.name, s.cat1, s.cat2, s.score, s.image,
         row_number() OVER (PARTITION BY c.context ORDER BY s.score DESC, s.entity_id, s.name) AS cand_rank
  FROM contexts c JOIN scoped s ON s.cohort = c.cohort
  WHERE c.cohort > 0 AND NOT s.legendary AND NOT s.mythical AND s.score IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM reserved r WHERE r.cohort = s.cohort AND r.entity_id = s.entity_id)
    AND EXISTS (SELECT 1 FROM counters k WHERE k.context = c.context AND (k.category = s.cat1 OR k.category = s.cat2))
),
counter_lists AS (SELECT context, list(category) AS counters FROM counters GROUP BY context),
walk AS (
  WITH RECURSIVE w(context, step, claimed, team) AS (
    SELECT context, 0, CAST([] AS VARCHAR[]),
           CAST([] AS STRUCT(entity_id BIGINT, name VARCHAR, cat1 VARCHAR, cat2 VARCHAR, score INTEGER, image VARCHAR, claimed VARCHAR)[])
    FROM (SELECT DISTINCT context FROM cands)
    UNION ALL
    SELECT w.context, w.step + 1,
      CASE WHEN list_contains(k.counters, c.cat1) AND NOT list_contains(w.claimed, c.cat1) THEN list_append(w.claimed, c.cat1)
           WHEN c.cat2 <> '' AND list_contains(k.counters, c.cat2) AND NOT list_contains(w.claimed, c.cat2) THEN list_append(w.claimed, c.cat2)
           ELSE w.claimed END,
      CASE WHEN list_contains(k.counters, c.cat1) AND NOT list_contains(w.claimed, c.cat1)
             THEN list_append(w.team, {'entity_id': c.entity_id, 'name': c.name, 'cat1': c.cat1, 'cat2': c.cat2, 'score': c.score, 'image': c.image, 'claimed': c.cat1})
           WHEN c.cat2 <> '' AND list_contains(k.counters, c.cat2) AND NOT list_contains(w.claimed, c.cat2)
             THEN list_append(w.team, {'entity_id': c.entity_id, 'name': c.name, 'cat1': c.cat1, 'cat2': c.cat2, 'score': c.score, 'image': c.image, 'claimed': c.cat2})
           ELSE w.team END
    FROM w JOIN cands c ON c.context = w.context AND c.cand_rank = w.step + 1
    JOIN counter_lists k ON k.context = w.context
    WHERE len(w.team) < 6
  )
  SELECT context, team FROM (
    SELECT *, row_number() OVER (PARTITION BY context ORDER BY step DESC) AS last FROM w) WHERE last = 1
),
greedy AS (
  SELECT context, CAST(i AS INTEGER) AS slot, team[i].entity_id AS entity_id, team[i].name AS name,
         team[i].cat1 AS cat1, team[i].cat2 AS cat2, team[i].score AS score, team[i].image AS image,
         team[i].claimed AS claimed
  FROM walk, LATERAL (SELECT unnest(range(1, len(team) + 1)) AS i)
)"""

RESOLVED = """
scen AS (SELECT DISTINCT game, starter_name FROM team_requests),
starters AS (
  SELECT s.game, s.starter_name, c.cohort, min((o.entity_id, o.name)) AS st
  FROM scen s JOIN contexts c ON c.context = s.game
  JOIN options o ON o.cohort = c.cohort AND lower(o.name) = lower(s.starter_name)
  WHERE c.cohort > 0
  GROUP BY s.game, s.starter_name, c.cohort
),
resolved AS (
  SELECT st.game, st.starter_name, st.cohort, st.st[1] AS starter_id, st.st[2] AS starter,
         p.entity_id AS pin_id, p.name AS pin_name, p.cat1 AS pin_cat1, p.cat2 AS pin_cat2, p.score AS pin_score,
         p.image AS pin_image
  FROM starters st LEFT JOIN LATERAL (
    SELECT * FROM scoped s WHERE s.cohort = st.cohort AND s.entity_id = st.st[1] + 2
    ORDER BY s.name, s.cat1 NULLS FIRST, s.cat2 NULLS FIRST, s.score NULLS FIRST, s.image NULLS FIRST
    LIMIT 1) p ON true
)"""

TEAMS = """
team_sizes AS (SELECT context, count(*) AS size FROM greedy GROUP BY context),
pin_base AS (
  SELECT r.*, coalesce(z.size, 0) AS size,
         list_filter([r.pin_cat1, r.pin_cat2], lambda c: c IS NOT NULL AND c <> '') AS pin_cats
  FROM resolved r LEFT JOIN team_sizes z ON z.context = r.game
),
pin_target AS (
  SELECT b.*,
    CASE
      WHEN b.pin_id IS NULL THEN NULL
      WHEN b.size < 6 THEN b.size + 1
      WHEN EXISTS (SELECT 1 FROM greedy g WHERE g.context = b.game AND list_contains(b.pin_cats, g.claimed))
        THEN (SELECT min(g.slot) FROM greedy g WHERE g.context = b.game
              AND (list_contains(b.pin_cats, g.cat1) OR list_contains(b.pin_cats, g.cat2)))
      ELSE (SELECT g.slot FROM greedy g WHERE g.context = b.game ORDER BY g.score, g.slot LIMIT 1)
    END AS target
  FROM pin_base b
),
teams_full AS (
  SELECT t.game, t.starter_name, t.cohort, g.slot, g.entity_id, g.name, g.cat1, g.cat2, g.score, g.image,
         g.claimed, false AS is_pin
  FROM pin_target t JOIN greedy g ON g.context = t.game
  WHERE t.target IS NULL OR g.slot <> t.target
  UNION ALL
  SELECT t.game, t.starter_name, t.cohort, CAST(t.target AS INTEGER), t.pin_id, t.pin_name, t.pin_cat1, t.pin_cat2,
         t.pin_score, t.pin_image, NULL, true
  FROM pin_target t WHERE t.target IS NOT NULL
),
teams AS (
  SELECT game, starter_name, slot, entity_id, name, cat1, cat2, score, claimed, is_pin FROM teams_full
),
team_names AS (
  SELECT game, starter_name, list(name ORDER BY slot) AS names FROM teams GROUP BY game, starter_name
)"""

ALTERNATIVES = """
envelope AS (
  SELECT game, starter_name, min(cohort) AS cohort, min(score) AS lo, max(score) AS hi,
         list_distinct(list_filter(flatten(list([cat1, cat2])), lambda c: c IS NOT NULL AND c <> '')) AS types,
         list(name) AS member_names
  FROM teams_full GROUP BY game, starter_name
),
alternatives AS (
  SELECT e.game, e.starter_name, s.entity_id, s.name, s.cat1, s.cat2, s.score, s.legendary, s.mythical,
         row_number() OVER (PARTITION BY e.game, e.starter_name ORDER BY s.cat1, s.score DESC, s.entity_id, s.name) AS alt_rank
  FROM envelope e JOIN scoped s ON s.cohort = e.cohort
  WHERE s.score BETWEEN e.lo AND e.hi
    AND (len(e.types) = 0 OR list_contains(e.types, s.cat1) OR list_contains(e.types, s.cat2))
    AND NOT list_contains(e.member_names, s.name)
    AND NOT EXISTS (SELECT 1 FROM reserved r WHERE r.cohort = s.cohort AND r.entity_id = s.entity_id)
)"""

STATES = """
unknown AS (
  SELECT t.context, t.threat_rank, t.category FROM threats t
  WHERE t.category NOT IN (SELECT attacker FROM long_matrix)
),
states AS (
  SELECT s.game, s.starter_name,
    CASE WHEN s.game IS NULL OR coalesce(c.cohort, 0) = 0 THEN 'unknown_context'
         WHEN r.game IS NULL THEN 'invalid_starter'
         WHEN n.names IS NOT NULL THEN 'served'
         ELSE 'empty_team' END AS status,
    n.names
  FROM scen s LEFT JOIN contexts c ON c.context = s.game
  LEFT JOIN resolved r ON r.game = s.game AND r.starter_name = s.starter_name
  LEFT JOIN team_names n ON n.game = s.game AND n.starter_name = s.starter_name
),
deduped AS (
  SELECT request_id, min(session_id) AS session_id, min(requested_at) AS requested_at,
         min(received_at) AS received_at, min(game) AS game, min(starter_name) AS starter_name,
         min(client) AS client, count(*) AS copies
  FROM team_requests GROUP BY request_id
),
answers AS (
  SELECT d.request_id, d.session_id, d.requested_at, d.game, d.starter_name, s.status, s.names
  FROM deduped d LEFT JOIN states s
    ON s.game IS NOT DISTINCT FROM d.game AND s.starter_name IS NOT DISTINCT FROM d.starter_name
)"""

FULL = SCOPED + "," + CONTEXTS + "," + ROSTER + "," + MATRIX + "," + THREATS


def _with(ctes: str, body: str, extra: str = "") -> str:
    more = f",\n{extra.strip()}" if extra else ""
    return f"WITH {ctes.strip()}{more}\n{body.strip()}\n"


_PIPE = FULL + "," + CANDIDATES + "," + RESOLVED + "," + TEAMS
_ALL = _PIPE + "," + ALTERNATIVES + "," + STATES

INGEST_CATALOG_SQL = _with(CLEAN, "SELECT * FROM clean")

CATALOG_CLEANING_COUNTS_SQL = _with(
    CLEAN,
    """
SELECT 'raw' AS stage, count(*) AS n_rows, count(DISTINCT index_no) AS n_families FROM creature_catalog
UNION ALL SELECT 'distinct', count(*), count(DISTINCT index_no) FROM distinct_raw
UNION ALL SELECT 'after_variants', count(*), count(DISTINCT index_no) FROM after_v1
UNION ALL SELECT 'after_regional', count(*), count(DISTINCT index_no) FROM after_v2
UNION ALL SELECT 'flagged', count(*), count(DISTINCT entity_id) FROM clean WHERE legendary OR mythical
""",
)

FAMILY_SIZES_SQL = """
SELECT index_no AS entity_id, count(*) AS n_rows, count(DISTINCT name) AS n_names,
       count(DISTINCT CASE WHEN regexp_matches(name, 'Mega|Hisuian|Breed|Partner|Alolan|Galarian|Paldean')
                           THEN name END) AS variant_names
FROM (SELECT DISTINCT * FROM creature_catalog) GROUP BY index_no
"""

DROP_VARIANTS_SQL = _with(
    CLEAN,
    """
SELECT v.name,
       CASE WHEN contains(v.name, 'Mega') THEN 'Mega' WHEN contains(v.name, 'Hisuian') THEN 'Hisuian'
            WHEN contains(v.name, 'Breed') THEN 'Breed' ELSE 'Partner' END AS pattern,
       (SELECT count(*) FROM distinct_raw d WHERE d.name = v.name) AS n_removed
FROM v1_names v
""",
)

DROP_REGIONAL_VARIANTS_SQL = _with(
    CLEAN,
    """
SELECT v.name,
       CASE WHEN contains(v.name, 'Alolan') THEN 'Alolan' WHEN contains(v.name, 'Galarian') THEN 'Galarian'
            ELSE 'Paldean' END AS pattern,
       (SELECT count(*) FROM after_v1 d WHERE d.name = v.name) AS n_removed
FROM v2_names v
""",
)

CATALOG_CATEGORY_STATS_SQL = _with(
    CLEAN,
    """
SELECT cat1, count(*) AS n_rows, count(DISTINCT entity_id) AS n_families, min(score) AS min_score,
       max(score) AS max_score, avg(score) AS avg_score, count(*) FILTER (WHERE legendary OR mythical) AS n_flagged
FROM clean GROUP BY cat1
""",
)

FLAG_BY_ID_SQL = _with(
    CLEAN,
    """
SELECT f.flag, count(*) AS n_ids,
       count(*) FILTER (WHERE f.index_no IN (SELECT index_no FROM creature_catalog)) AS n_found,
       (SELECT count(*) FROM clean c WHERE (f.flag = 'legendary' AND c.legendary) OR (f.flag = 'mythical' AND c.mythical)) AS n_rows
FROM special_flags f GROUP BY f.flag
""",
)

INGEST_COHORT_MEMBERSHIP_SQL = _with(PAGES, "SELECT cohort, entity_id, species_name, pos, region FROM membership")

MEMBERSHIP_REJECTS_SQL = _with(
    PAGES,
    """
SELECT page_id, cohort, CASE WHEN http_status = 200 THEN 'bad_body' ELSE 'failed_fetch' END AS reason,
       NULL::VARCHAR AS species_name, NULL::VARCHAR AS url
FROM pages WHERE NOT usable
UNION ALL
SELECT page_id, cohort, 'bad_url', species_name, url FROM element_rows WHERE entity_id IS NULL
""",
)

COHORT_SUMMARY_SQL = _with(
    PAGES,
    """
SELECT cohort, min(region) AS region, count(DISTINCT entity_id) AS n_species,
       min(entity_id) AS first_id,
       upper(substr(arg_min(species_name, entity_id), 1, 1)) || lower(substr(arg_min(species_name, entity_id), 2)) AS first_name,
       max(entity_id) AS last_id,
       upper(substr(arg_max(species_name, entity_id), 1, 1)) || lower(substr(arg_max(species_name, entity_id), 2)) AS last_name
FROM membership GROUP BY cohort
""",
)

PAGE_FETCH_AUDIT_SQL = _with(
    PAGES,
    """
SELECT cohort, count(*) AS n_pages, count(*) FILTER (WHERE http_status <> 200) AS n_failed,
       count(*) FILTER (WHERE http_status = 200 AND NOT usable) AS n_bad_body,
       coalesce(sum(CASE WHEN usable THEN json_array_length(json_extract(doc, '$.member_species')) END), 0) AS n_elements,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM pages GROUP BY cohort
""",
)

ID_FROM_URL_SQL = _with(PAGES, "SELECT DISTINCT url, segment, entity_id FROM element_rows")

RESOLVE_COHORT_SQL = _with(CONTEXTS, "SELECT * FROM contexts")

INGEST_ROSTERS_SQL = _with(CONTEXTS + "," + ROSTER, "SELECT label, opponent, member FROM roster")

RELABEL_CONTEXT_SQL = """
SELECT r.game, coalesce(a.new_label, r.game) AS label, count(*) AS n_rows
FROM trainer_rosters r LEFT JOIN label_aliases a ON a.label = r.game GROUP BY ALL
"""

SPLIT_MEMBERS_SQL = """
SELECT member, pieces, n_rows FROM (
  SELECT member, list_transform(list_filter(string_split(member, ', '), lambda p: p <> ''), lambda p: trim(p)) AS pieces,
         count(*) AS n_rows
  FROM trainer_rosters WHERE member IS NOT NULL GROUP BY member)
WHERE NOT (len(pieces) = 1 AND pieces[1] = member)
"""

MATCH_CONTEXT_SQL = _with(CONTEXTS + "," + ROSTER, "SELECT context, label, n_rows FROM matches")

ROSTER_BY_OPPONENT_SQL = _with(
    CONTEXTS + "," + ROSTER,
    """
SELECT context, opponent, string_agg(member, ', ' ORDER BY member) AS members, count(*) AS n_members
FROM matched GROUP BY context, opponent
""",
)

INGEST_TYPE_CHART_SQL = _with(MATRIX, "SELECT attacker, defender, multiplier FROM long_matrix")

BEST_ATTACKERS_SQL = _with(MATRIX, "SELECT * FROM attackers")

CLEAN_NUMBERS_SQL = _with(
    MATRIX,
    """
SELECT raw, parsed, coalesce(parsed, 1.0) AS multiplier, n_cells FROM (
  SELECT raw,
         CASE WHEN regexp_full_match(replace(trim(raw), ',', '.'), '([0-9]+|[0-9]*\\.[0-9]+)')
              THEN TRY_CAST(replace(trim(raw), ',', '.') AS DOUBLE) END AS parsed,
         count(*) AS n_cells
  FROM cells
  GROUP BY raw)
""",
)

TYPE_EFFECTIVENESS_SUMMARY_SQL = _with(
    MATRIX,
    """
SELECT c.category,
  (SELECT count(*) FROM long_matrix m WHERE m.attacker = c.category AND m.multiplier > 1) AS atk_strong,
  (SELECT count(*) FROM long_matrix m WHERE m.attacker = c.category AND m.multiplier > 0 AND m.multiplier < 1) AS atk_weak,
  (SELECT count(*) FROM long_matrix m WHERE m.attacker = c.category AND m.multiplier = 0) AS atk_none,
  (SELECT count(*) FROM long_matrix m WHERE m.defender = c.category AND m.multiplier > 1) AS def_weak,
  (SELECT count(*) FROM long_matrix m WHERE m.defender = c.category AND m.multiplier > 0 AND m.multiplier < 1) AS def_resist,
  (SELECT count(*) FROM long_matrix m WHERE m.defender = c.category AND m.multiplier = 0) AS def_immune
FROM categories c
""",
)

SCOPE_TO_COHORT_SQL = _with(
    SCOPED, "SELECT cohort, entity_id, name, cat1, cat2, score, legendary, mythical FROM scoped"
)

STARTER_OPTIONS_SQL = _with(SCOPED, "SELECT cohort, option, entity_id, name, cat1, cat2, score FROM options")

FINAL_FORM_SQL = _with(
    SCOPED,
    """
SELECT s.cohort, s.entity_id, s.name, t.final_id, t.final_name
FROM scoped s
JOIN (SELECT cohort, entity_id AS final_id, min(name) AS final_name FROM scoped GROUP BY cohort, entity_id) t
  ON t.cohort = s.cohort AND t.final_id = s.entity_id + 2
""",
)

COHORT_CATEGORY_MIX_SQL = _with(
    SCOPED,
    """
SELECT cohort, category, count(*) AS n_rows, count(*) FILTER (WHERE cat1 = category) AS n_primary
FROM (SELECT cohort, cat1, unnest(list_distinct([cat1, cat2])) AS category FROM scoped)
WHERE category IS NOT NULL AND category <> '' GROUP BY cohort, category
""",
)

LOOKUP_BY_NAME_SQL = _with(
    SCOPED + "," + CONTEXTS,
    """
SELECT game, starter_name, entity_id, name, cat1, cat2, score FROM (
  SELECT s.game, s.starter_name, x.entity_id, x.name, x.cat1, x.cat2, x.score,
         row_number() OVER (PARTITION BY s.game, s.starter_name
                            ORDER BY x.entity_id, x.name, x.cat1 NULLS FIRST, x.cat2 NULLS FIRST,
                                     x.score NULLS FIRST) AS k
  FROM (SELECT DISTINCT game, starter_name FROM team_requests WHERE game IS NOT NULL AND starter_name IS NOT NULL) s
  JOIN contexts c ON c.context = s.game
  JOIN scoped x ON x.cohort = c.cohort AND lower(x.name) = lower(s.starter_name)
  WHERE c.cohort > 0)
WHERE k = 1
""",
)

OPPONENT_ENTITIES_SQL = _with(FULL, "SELECT * FROM opponent_entities")
TYPE_HISTOGRAMS_SQL = _with(FULL, "SELECT context, side, category, n, rank FROM histograms")
RANK_THREATS_SQL = _with(FULL, "SELECT * FROM threats")
VOTE_COUNTERS_SQL = _with(FULL, "SELECT * FROM counters")
UNKNOWN_CATEGORIES_SQL = _with(
    FULL, "SELECT context, threat_rank, category FROM threats WHERE category NOT IN (SELECT category FROM categories)"
)

UNMATCHED_OPPONENTS_SQL = _with(
    FULL,
    """
SELECT m.context, m.member, count(*) AS n_rows,
       EXISTS (SELECT 1 FROM clean c WHERE c.name = m.member) AS in_catalog
FROM matched m
WHERE NOT EXISTS (SELECT 1 FROM scoped s WHERE s.cohort = m.cohort AND s.name = m.member)
GROUP BY m.context, m.cohort, m.member
""",
)

OPPONENT_STRENGTH_SQL = _with(
    FULL,
    """
SELECT b.context, b.opponent, b.n_rows, b.avg_level, coalesce(k.n_known, 0) AS n_known, k.max_score
FROM base b LEFT JOIN known k ON k.context = b.context AND k.opponent = b.opponent
""",
    extra="""
raw_matched AS (
  SELECT m.context, m.cohort, r.* FROM trainer_rosters r LEFT JOIN label_aliases a ON a.label = r.game
  JOIN matches m ON m.label = coalesce(a.new_label, r.game)
),
base AS (SELECT context, gym_leader AS opponent, count(*) AS n_rows, avg(level) AS avg_level FROM raw_matched GROUP BY ALL),
known AS (
  SELECT m.context, m.opponent, count(*) AS n_known, max(s.score) AS max_score
  FROM matched m JOIN (SELECT cohort, name, max(score) AS score FROM scoped GROUP BY ALL) s
    ON s.cohort = m.cohort AND s.name = m.member
  GROUP BY ALL
)""",
)

ELIGIBLE_CANDIDATES_SQL = _with(
    FULL + "," + CANDIDATES.split(",\ncounter_lists")[0],
    "SELECT context, cand_rank, entity_id, name, cat1, cat2, score FROM cands",
)

SELECT_DIVERSE_SQL = _with(
    FULL + "," + CANDIDATES, "SELECT context, slot, entity_id, name, cat1, cat2, score, claimed FROM greedy"
)

COUNTER_COVERAGE_SQL = _with(
    FULL + "," + CANDIDATES,
    """
SELECT k.context, k.category,
  (SELECT count(*) FROM cands c WHERE c.context = k.context AND (c.cat1 = k.category OR c.cat2 = k.category)) AS n_carriers,
  (SELECT c.name FROM cands c WHERE c.context = k.context AND (c.cat1 = k.category OR c.cat2 = k.category)
   ORDER BY c.cand_rank LIMIT 1) AS best_name,
  (SELECT c.score FROM cands c WHERE c.context = k.context AND (c.cat1 = k.category OR c.cat2 = k.category)
   ORDER BY c.cand_rank LIMIT 1) AS best_score
FROM counters k
""",
)

CONTEXT_REPORT_SQL = _with(
    FULL + "," + CANDIDATES,
    """
SELECT c.context, c.cohort,
  coalesce((SELECT list(category ORDER BY threat_rank) FROM threats t WHERE t.context = c.context), []) AS threats,
  coalesce((SELECT list(category ORDER BY counter_rank) FROM counters k WHERE k.context = c.context), []) AS counters,
  (SELECT count(*) FROM cands x WHERE x.context = c.context) AS n_candidates,
  coalesce((SELECT list(name ORDER BY slot) FROM greedy g WHERE g.context = c.context), []) AS team
FROM contexts c
""",
)

RESOLVE_STARTER_SQL = _with(
    SCOPED + "," + CONTEXTS + "," + RESOLVED,
    "SELECT game, starter_name, cohort, starter_id, starter, pin_id, pin_name, pin_cat1, pin_cat2, pin_score FROM resolved",
)

PIN_MEMBER_SQL = _with(_PIPE, "SELECT * FROM teams")
RECOMMEND_TEAMS_SQL = PIN_MEMBER_SQL
TEAM_NAMES_SQL = _with(_PIPE, "SELECT * FROM team_names")

TEAM_ENVELOPE_SQL = _with(
    _PIPE,
    """
SELECT game, starter_name, count(*) AS n_members, min(score) AS min_score, max(score) AS max_score,
       list_sort(list_distinct(list_filter(flatten(list([cat1, cat2])), lambda c: c IS NOT NULL AND c <> ''))) AS categories
FROM teams GROUP BY game, starter_name
""",
)

TEAM_CATEGORY_MIX_SQL = _with(
    _PIPE,
    """
SELECT game, starter_name, category, count(*) AS n_members
FROM (SELECT game, starter_name, unnest(list_distinct([cat1, cat2])) AS category FROM teams)
WHERE category IS NOT NULL AND category <> '' GROUP BY ALL
""",
)

RECOMMEND_ALTERNATIVES_SQL = _with(
    _PIPE + "," + ALTERNATIVES,
    "SELECT game, starter_name, alt_rank, entity_id, name, cat1, cat2, score FROM alternatives",
)

ALTERNATIVES_SUMMARY_SQL = _with(
    _PIPE + "," + ALTERNATIVES,
    """
SELECT n.game, n.starter_name, count(a.alt_rank) AS n_alternatives,
       min(a.name) FILTER (WHERE a.alt_rank = 1) AS first_name,
       count(*) FILTER (WHERE a.legendary OR a.mythical) AS n_flagged
FROM team_names n LEFT JOIN alternatives a ON a.game = n.game AND a.starter_name = n.starter_name
GROUP BY n.game, n.starter_name
""",
)

RECOMMEND_REJECTS_SQL = _with(
    _ALL,
    """
SELECT game, starter_name, status AS reason FROM states WHERE status IN ('unknown_context', 'invalid_starter')
UNION ALL
SELECT s.game, s.starter_name, 'unknown_category' FROM states s
WHERE s.status <> 'unknown_context' AND s.game IN (SELECT context FROM unknown)
""",
)

DEDUPE_REQUESTS_SQL = """
SELECT request_id, min(session_id) AS session_id, min(requested_at) AS requested_at, min(received_at) AS received_at,
       min(game) AS game, min(starter_name) AS starter_name, min(client) AS client, count(*) AS copies
FROM team_requests GROUP BY request_id
"""

SERVE_REQUESTS_SQL = _with(_ALL, "SELECT * FROM answers")

REQUEST_OUTCOME_COUNTS_SQL = _with(
    _ALL,
    "SELECT game, status, count(DISTINCT request_id) AS n_requests, count(DISTINCT session_id) AS n_sessions "
    "FROM answers GROUP BY game, status",
)

SESSION_SUMMARY_SQL = _with(
    _ALL,
    """
SELECT session_id, count(DISTINCT request_id) AS n_requests, count(DISTINCT game) AS n_games,
       min(requested_at) AS first_at, max(requested_at) AS last_at, count(*) FILTER (WHERE status = 'served') AS n_served
FROM answers GROUP BY session_id
""",
)

POPULAR_STARTERS_SQL = _with(
    SCOPED + "," + CONTEXTS + "," + RESOLVED,
    """
SELECT *, row_number() OVER (PARTITION BY cohort ORDER BY n_requests DESC, starter_id) AS rank FROM (
  SELECT r.cohort, r.starter_id, min(r.starter) AS starter, count(DISTINCT q.request_id) AS n_requests,
         count(DISTINCT q.game) AS n_games
  FROM team_requests q JOIN resolved r ON r.game = q.game AND r.starter_name = q.starter_name
  GROUP BY r.cohort, r.starter_id)
""",
)

DAILY_REQUEST_VOLUME_SQL = """
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, game,
       count(DISTINCT request_id) AS n_requests, count(DISTINCT session_id) AS n_sessions
FROM team_requests GROUP BY ALL
"""

LATE_ARRIVALS_SQL = """
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, count(DISTINCT request_id) AS n_requests,
       count(DISTINCT request_id) FILTER (WHERE epoch_us(received_at) - epoch_us(requested_at) > 3600000000) AS n_late,
       max(floor((epoch_us(received_at) - epoch_us(requested_at)) / 1000000))::BIGINT AS max_delay_seconds
FROM team_requests GROUP BY ALL
"""

ATTACH_ASSETS_SQL = _with(
    CLEAN,
    """
SELECT n.entity_id, n.name, n.file_name,
       CASE WHEN f.path IS NULL OR f.length = 0 THEN 'missing' WHEN f.png THEN 'ok' ELSE 'unreadable' END AS status,
       f.length
FROM named n LEFT JOIN files f ON ends_with(f.path, '/' || n.file_name)
""",
    extra="""
files AS (SELECT path, length, starts_with(hex(content), '89504E470D0A1A0A') AS png FROM sprite_files),
named AS (SELECT entity_id, name, replace(image, 'images/', '') AS file_name FROM clean WHERE image IS NOT NULL)""",
)


FILES = """
files AS (SELECT path, length, starts_with(hex(content), '89504E470D0A1A0A') AS png FROM sprite_files)"""

ENTITY_CARDS_SQL = _with(
    _PIPE + "," + FILES,
    """
SELECT t.game, t.starter_name, t.slot, t.name,
       upper(substr(t.name, 1, 1)) || lower(substr(t.name, 2)) AS display_name,
       CASE WHEN t.cat2 IS NULL OR t.cat2 = '' THEN t.cat1 ELSE t.cat1 || '/' || t.cat2 END AS label,
       t.score,
       replace(t.image, 'images/', '') AS file_name,
       CASE WHEN t.image IS NULL OR f.path IS NULL OR f.length = 0 THEN 'missing'
            WHEN f.png THEN 'ok' ELSE 'unreadable' END AS image_status
FROM teams_full t
LEFT JOIN files f ON t.image IS NOT NULL AND ends_with(f.path, '/' || replace(t.image, 'images/', ''))
""",
)

SPRITE_STATUS_COUNTS_SQL = _with(
    CLEAN + "," + FILES,
    """
SELECT 'row' AS kind, s.status, coalesce(c.n, 0) AS n
FROM (VALUES ('ok'), ('unreadable'), ('missing'), ('no_image')) s(status)
LEFT JOIN (SELECT status, count(*) AS n FROM attached GROUP BY status
           UNION ALL SELECT 'no_image', count(*) FROM clean WHERE image IS NULL) c ON c.status = s.status
UNION ALL
SELECT 'file', 'unused', count(*) FROM sprite_files x
WHERE NOT EXISTS (SELECT 1 FROM named n WHERE n.file_name = string_split(x.path, '/')[-1])
""",
    extra="""
named AS (SELECT entity_id, name, replace(image, 'images/', '') AS file_name FROM clean WHERE image IS NOT NULL),
attached AS (
  SELECT CASE WHEN f.path IS NULL OR f.length = 0 THEN 'missing' WHEN f.png THEN 'ok' ELSE 'unreadable' END AS status
  FROM named n LEFT JOIN files f ON ends_with(f.path, '/' || n.file_name)
)""",
)

MATRIX_AXIS_MISMATCH_SQL = _with(
    MATRIX,
    """
SELECT 'row_only' AS kind, types AS attacker, NULL::VARCHAR AS defender, NULL::VARCHAR AS raw
FROM (SELECT DISTINCT types FROM type_chart) WHERE types NOT IN (SELECT defender FROM cells)
UNION ALL
SELECT 'column_only', NULL, d.defender, NULL FROM (SELECT DISTINCT defender FROM cells) d
WHERE d.defender NOT IN (SELECT types FROM type_chart)
UNION ALL
SELECT 'bad_cell', c.types, c.defender, c.raw FROM cells c
WHERE c.types IN (SELECT category FROM categories) AND c.defender IN (SELECT category FROM categories)
  AND c.raw IS NOT NULL AND trim(c.raw) <> ''
  AND NOT regexp_full_match(replace(trim(c.raw), ',', '.'), '([0-9]+|[0-9]*\\.[0-9]+)')
""",
)

WHAT_IF_PINS_SQL = _with(
    _PIPE,
    """
SELECT b.context, b.pin_id, b.pin_name, g.slot, g.entity_id, g.name, false AS is_pin
FROM what_if_target b JOIN greedy g ON g.context = b.context AND g.slot <> b.target
UNION ALL
SELECT context, pin_id, pin_name, CAST(target AS INTEGER), pin_id, pin_name, true FROM what_if_target
""",
    extra="""
what_if_pins_all AS (
  SELECT c.context, s.entity_id AS pin_id, s.name AS pin_name, s.cat1 AS pin_cat1, s.cat2 AS pin_cat2,
         row_number() OVER (PARTITION BY c.context, s.entity_id, s.name
                            ORDER BY s.cat1 NULLS FIRST, s.cat2 NULLS FIRST, s.score NULLS FIRST,
                                     s.image NULLS FIRST) AS k
  FROM contexts c JOIN scoped s ON s.cohort = c.cohort WHERE c.cohort > 0
),
what_if_base AS (
  SELECT w.*, coalesce(z.size, 0) AS size,
         list_filter([w.pin_cat1, w.pin_cat2], lambda c: c IS NOT NULL AND c <> '') AS pin_cats
  FROM what_if_pins_all w LEFT JOIN team_sizes z ON z.context = w.context WHERE w.k = 1
),
what_if_target AS (
  SELECT b.*,
    CASE
      WHEN b.size < 6 THEN b.size + 1
      WHEN EXISTS (SELECT 1 FROM greedy g WHERE g.context = b.context AND list_contains(b.pin_cats, g.claimed))
        THEN (SELECT min(g.slot) FROM greedy g WHERE g.context = b.context
              AND (list_contains(b.pin_cats, g.cat1) OR list_contains(b.pin_cats, g.cat2)))
      ELSE (SELECT g.slot FROM greedy g WHERE g.context = b.context ORDER BY g.score, g.slot LIMIT 1)
    END AS target
  FROM what_if_base b
)""",
)

MEMBERSHIP_AS_OF_REQUEST_SQL = _with(
    PAGES + "," + CONTEXTS,
    """
SELECT a.request_id, c.cohort,
       (SELECT max((p.fetched_at, p.page_id)) FROM pages p
        WHERE p.usable AND p.cohort = c.cohort AND p.fetched_at <= a.requested_at)[2] AS page_id,
       (SELECT max(p.fetched_at) FROM pages p
        WHERE p.usable AND p.cohort = c.cohort AND p.fetched_at <= a.requested_at) AS fetched_at,
       (SELECT count(*) FROM first_seen f WHERE f.cohort = c.cohort AND f.seen_at <= a.requested_at) AS n_members
FROM (SELECT DISTINCT request_id, game, requested_at FROM team_requests) a
JOIN contexts c ON c.context = a.game AND c.cohort > 0
""",
    """
first_seen AS (
  SELECT e.cohort, e.entity_id, min(p.fetched_at) AS seen_at
  FROM element_rows e JOIN pages p ON p.page_id = e.page_id WHERE e.entity_id IS NOT NULL GROUP BY ALL
)""",
)

UNDOMINATED_CREATURES_SQL = _with(
    SCOPED,
    """
SELECT c.* FROM creatures c WHERE NOT EXISTS (
  SELECT 1 FROM creatures d WHERE d.cohort = c.cohort
    AND d.hp >= c.hp AND d.attack >= c.attack AND d.defense >= c.defense
    AND d.sp_atk >= c.sp_atk AND d.sp_def >= c.sp_def AND d.speed >= c.speed
    AND d.hp + d.attack + d.defense + d.sp_atk + d.sp_def + d.speed > c.hp + c.attack + c.defense + c.sp_atk + c.sp_def + c.speed)
""",
    """
creatures AS (
  SELECT DISTINCT s.cohort, s.entity_id, s.name, r.hp, r.attack, r.defense, r.sp_atk, r.sp_def, r.speed
  FROM scoped s JOIN creature_catalog r ON r.index_no = s.entity_id AND r.name = s.name
)""",
)

SIMILAR_OPPONENTS_SQL = _with(
    CONTEXTS + "," + ROSTER,
    """
SELECT label, opponent, near_rank, near_label, near_opponent, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY label, opponent ORDER BY similarity DESC, near_label, near_opponent) AS near_rank
  FROM alike)
WHERE near_rank <= 3
""",
    """
held AS (SELECT label, opponent, member, count(*) AS n FROM roster WHERE member <> '' GROUP BY ALL),
sizes AS (SELECT label, opponent, sum(n) AS size FROM held GROUP BY ALL),
shared AS (
  SELECT a.label, a.opponent, b.label AS near_label, b.opponent AS near_opponent, sum(least(a.n, b.n)) AS common
  FROM held a JOIN held b ON b.member = a.member AND (b.label <> a.label OR b.opponent <> a.opponent) GROUP BY ALL
),
alike AS (
  SELECT s.*, s.common / (a.size + b.size - s.common) AS similarity
  FROM shared s JOIN sizes a ON a.label = s.label AND a.opponent = s.opponent
  JOIN sizes b ON b.label = s.near_label AND b.opponent = s.near_opponent
)""",
)

EVOLUTION_LOOPS_SQL = """
WITH RECURSIVE steps AS (
  SELECT DISTINCT index_no AS a, evolves_to AS b FROM evolutions WHERE evolves_to <> index_no
),
reach AS (SELECT a, b FROM steps UNION SELECT r.a, s.b FROM reach r JOIN steps s ON s.a = r.b),
looped AS (
  SELECT x.a AS family, min(x.b) AS loop_id FROM reach x JOIN reach y ON y.a = x.b AND y.b = x.a GROUP BY x.a
),
finished AS (SELECT DISTINCT a AS family FROM reach WHERE b NOT IN (SELECT a FROM steps))
SELECT loop_id, list(family ORDER BY family) AS families,
       (SELECT count(*) FROM steps s JOIN looped i ON i.family = s.a AND i.loop_id = l.loop_id
        WHERE s.b NOT IN (SELECT family FROM looped o WHERE o.loop_id = l.loop_id)) AS n_exits,
       (SELECT count(*) FROM reach r WHERE r.b = l.loop_id AND r.a NOT IN (SELECT family FROM finished)
          AND r.a NOT IN (SELECT family FROM looped o WHERE o.loop_id = l.loop_id)) AS n_stuck
FROM looped l GROUP BY loop_id
"""

REQUEST_BURSTS_SQL = """
WITH hourly AS (
  SELECT game, CAST(floor(epoch(requested_at) / 3600) AS BIGINT) AS hour_no, count(DISTINCT request_id) AS n FROM team_requests GROUP BY ALL
),
begun AS (SELECT game, min(hour_no) AS first_hour FROM hourly GROUP BY game),
busy AS (
  SELECT h.* FROM hourly h JOIN begun f ON f.game IS NOT DISTINCT FROM h.game WHERE h.hour_no - f.first_hour >= 168 AND h.n > 3
),
judged AS (
  SELECT b.game, b.hour_no, b.n, median(coalesce(e.n, 0)) AS baseline
  FROM (SELECT *, unnest(range(hour_no - 168, hour_no)) AS earlier FROM busy) b
  LEFT JOIN hourly e ON e.hour_no = b.earlier AND e.game IS NOT DISTINCT FROM b.game
  GROUP BY ALL
)
SELECT game, to_timestamp(hour_no * 3600) AS hour, n AS n_requests, baseline FROM judged WHERE n > 3 * greatest(baseline, 1)
"""

CORRECT_ROSTER_NAMES_SQL = _with(
    CLEAN + "," + CONTEXTS + "," + ROSTER,
    """
SELECT u.member, u.n_rows, CAST(n.distance AS INTEGER) AS distance, coalesce(n.n_nearest, 0) AS n_nearest,
       CASE WHEN n.n_nearest = 1 THEN n.name END AS match_name
FROM unmatched u LEFT JOIN nearest n ON n.member = u.member
""",
    """
names AS (SELECT DISTINCT name, trim(regexp_replace(lower(strip_accents(name)), '\\s+', ' ', 'g')) AS plain FROM clean),
unmatched AS (
  SELECT member, trim(regexp_replace(lower(strip_accents(member)), '\\s+', ' ', 'g')) AS plain, count(*) AS n_rows
  FROM roster WHERE member NOT IN (SELECT name FROM names) GROUP BY member
  HAVING plain = '' OR plain NOT IN (SELECT plain FROM names)
),
near AS (
  SELECT u.member, n.name, levenshtein(u.plain, n.plain) AS distance
  FROM unmatched u JOIN names n ON abs(length(u.plain) - length(n.plain)) <= 2 AND u.plain <> '' AND n.plain <> ''
  WHERE levenshtein(u.plain, n.plain) <= 2
),
nearest AS (
  SELECT member, distance, count(*) AS n_nearest, min(name) AS name FROM near
  WHERE (member, distance) IN (SELECT (member, min(distance)) FROM near GROUP BY member) GROUP BY ALL
)""",
)

THREAT_COVERAGE_SQL = _with(
    _PIPE,
    """
SELECT s.game, s.starter_name, t.threat_rank, t.category, b.best AS best_multiplier,
       coalesce(b.best > 1.0, false) AS covered
FROM (SELECT DISTINCT game, starter_name FROM teams) s
JOIN threats t ON t.context = s.game
LEFT JOIN (
  SELECT c.game, c.starter_name, m.defender, max(m.multiplier) AS best
  FROM (SELECT DISTINCT game, starter_name, unnest(list_distinct([cat1, cat2])) AS attacker FROM teams) c
  JOIN long_matrix m ON m.attacker = c.attacker
  WHERE c.attacker IS NOT NULL AND c.attacker <> ''
  GROUP BY ALL
) b ON b.game = s.game AND b.starter_name = s.starter_name AND b.defender = t.category
""",
)

PIN_CONFLICTS_SQL = _with(
    _PIPE,
    """
SELECT e.game, e.starter_name, e.rule, e.replaced_slot, e.replaced_name, e.replaced_claim,
       CASE WHEN e.replaced_claim IS NULL THEN NULL
            ELSE NOT EXISTS (SELECT 1 FROM teams x WHERE x.game = e.game AND x.starter_name = e.starter_name
                             AND (x.cat1 = e.replaced_claim OR x.cat2 = e.replaced_claim)) END AS claim_lost
FROM pin_effects e
""",
    extra="""
pin_effects AS (
  SELECT t.game, t.starter_name,
    CASE WHEN t.pin_id IS NULL THEN 'none' WHEN t.size < 6 THEN 'append'
         WHEN EXISTS (SELECT 1 FROM greedy g WHERE g.context = t.game AND list_contains(t.pin_cats, g.claimed))
           THEN 'overlap'
         ELSE 'weakest' END AS rule,
    r.slot AS replaced_slot, r.name AS replaced_name, r.claimed AS replaced_claim
  FROM pin_target t
  LEFT JOIN greedy r ON r.context = t.game AND r.slot = t.target AND t.size >= 6 AND t.pin_id IS NOT NULL
)""",
)

OPPONENT_CREATURES = """
creatures AS (
  SELECT DISTINCT m.context, m.label, m.opponent, s.entity_id, s.name, s.cat1, s.cat2, s.score
  FROM matched m JOIN scoped s ON s.cohort = m.cohort AND s.name = m.member
),
hit AS (
  SELECT DISTINCT a.game, a.starter_name, k.cat1, k.cat2
  FROM (SELECT DISTINCT game, starter_name, unnest([cat1, cat2]) AS attacker FROM teams) a
  CROSS JOIN (SELECT DISTINCT cat1, cat2 FROM creatures) k
  LEFT JOIN long_matrix x ON x.attacker = a.attacker AND x.defender = k.cat1
  LEFT JOIN long_matrix y ON y.attacker = a.attacker AND y.defender = k.cat2 AND k.cat2 <> k.cat1
  WHERE coalesce(x.multiplier, 1) * coalesce(y.multiplier, 1) > 1
)"""

HARDEST_OPPONENTS_SQL = _with(
    _PIPE,
    """
SELECT * FROM (
  SELECT game, starter_name, row_number() OVER (PARTITION BY game, starter_name
           ORDER BY n_open DESC, open_score DESC, label, opponent) AS hard_rank,
         label, opponent, n_creatures, n_open, open_score
  FROM (
    SELECT t.game, t.starter_name, c.label, c.opponent, count(*) AS n_creatures,
           count(*) FILTER (WHERE h.cat1 IS NULL) AS n_open,
           CAST(coalesce(sum(c.score) FILTER (WHERE h.cat1 IS NULL), 0) AS BIGINT) AS open_score
    FROM (SELECT DISTINCT game, starter_name FROM teams) t
    JOIN creatures c ON c.context = t.game
    LEFT JOIN hit h ON h.game = t.game AND h.starter_name = t.starter_name AND h.cat1 = c.cat1 AND h.cat2 = c.cat2
    GROUP BY ALL) WHERE n_open > 0) WHERE hard_rank <= 6
""",
    extra=OPPONENT_CREATURES,
)

# Every starter on offer asks for a team, whatever was requested.
CHOOSE_STARTER_SQL = _with(
    FULL + "," + CANDIDATES + "," + RESOLVED.replace(
        "SELECT DISTINCT game, starter_name FROM team_requests", "SELECT DISTINCT context AS game, starter_name FROM offers") + "," + TEAMS,
    """
SELECT *, row_number() OVER (PARTITION BY context ORDER BY n_open, team_score DESC, option) AS starter_rank
FROM (
  SELECT f.context, f.option, f.starter_name,
         (SELECT count(*) FROM creatures c WHERE c.context = f.context AND NOT EXISTS (
            SELECT 1 FROM hit h WHERE h.game = f.context AND h.starter_name = f.starter_name
                                  AND h.cat1 = c.cat1 AND h.cat2 = c.cat2)) AS n_open,
         CAST(coalesce((SELECT sum(t.score) FROM teams t WHERE t.game = f.context AND t.starter_name = f.starter_name), 0) AS BIGINT) AS team_score
  FROM offers f)
""",
    extra=OPPONENT_CREATURES,
).replace("\ncands AS (", """
offers AS (
  SELECT c.context, o.option, min(o.name) AS starter_name
  FROM contexts c JOIN options o USING (cohort) WHERE c.cohort > 0 GROUP BY ALL
),
cands AS (""", 1)

# A document is there if the last change that can put it there or take it away put it there.
WITHDRAWN_DOCUMENTS_SQL = r"""
WITH log AS (SELECT DISTINCT * FROM document_changes WHERE change IN ('insert', 'revise', 'delete')),
fate AS (
  SELECT doc_id, arg_max(change, (changed_at, change_id)) FILTER (WHERE change <> 'revise') AS fate,
         max((changed_at, change_id)) FILTER (WHERE change <> 'delete') AS given
  FROM log GROUP BY doc_id
),
final AS (
  SELECT d.text, d.source, d.lang FROM documents d LEFT JOIN fate f USING (doc_id)
  WHERE f.doc_id IS NULL OR (f.fate IS NULL AND f.given IS NULL)
  UNION ALL
  SELECT l.text, l.source, l.lang FROM fate f JOIN log l ON l.doc_id = f.doc_id AND (l.changed_at, l.change_id) = f.given
  WHERE f.fate = 'insert' OR (f.fate IS NULL AND f.doc_id IN (SELECT doc_id FROM documents))
)
SELECT source, lang, count(*) AS n_documents,
       CAST(coalesce(sum(len(regexp_extract_all(text,
         '[^\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))), 0) AS BIGINT) AS n_tokens
FROM final GROUP BY source, lang
"""

EVOLUTION_FINAL_FORM_SQL = _with(
    SCOPED,
    """
SELECT f.cohort, f.entity_id, o.option, e.final_id, n.final_name
FROM named f
LEFT JOIN (SELECT DISTINCT cohort, entity_id, option FROM options) o USING (cohort, entity_id)
LEFT JOIN (
  SELECT a.cohort, a.entity_id, min(r.family) AS final_id
  FROM named a JOIN reached r ON r.entity_id = a.entity_id JOIN named b ON b.cohort = a.cohort AND b.entity_id = r.family
  WHERE r.family NOT IN (SELECT index_no FROM steps) GROUP BY ALL) e USING (cohort, entity_id)
LEFT JOIN named n ON n.cohort = f.cohort AND n.entity_id = e.final_id
""",
    extra="""
named AS (SELECT cohort, entity_id, min(name) AS final_name FROM scoped GROUP BY ALL),
steps AS (SELECT DISTINCT index_no, evolves_to FROM evolutions WHERE evolves_to <> index_no),
reached AS (
  SELECT DISTINCT entity_id, entity_id AS family FROM scoped
  UNION
  SELECT r.entity_id, s.evolves_to FROM reached r JOIN steps s ON s.index_no = r.family
)""",
).replace("WITH", "WITH RECURSIVE", 1)

QUERIES: dict[str, str] = {
    name: sql
    for name, sql in {
        "ingest_catalog": INGEST_CATALOG_SQL,
        "membership_as_of_request": MEMBERSHIP_AS_OF_REQUEST_SQL,
        "correct_roster_names": CORRECT_ROSTER_NAMES_SQL,
        "evolution_loops": EVOLUTION_LOOPS_SQL,
        "request_bursts": REQUEST_BURSTS_SQL,
        "similar_opponents": SIMILAR_OPPONENTS_SQL,
        "undominated_creatures": UNDOMINATED_CREATURES_SQL,
        "catalog_cleaning_counts": CATALOG_CLEANING_COUNTS_SQL,
        "family_sizes": FAMILY_SIZES_SQL,
        "drop_variants": DROP_VARIANTS_SQL,
        "drop_regional_variants": DROP_REGIONAL_VARIANTS_SQL,
        "catalog_category_stats": CATALOG_CATEGORY_STATS_SQL,
        "flag_by_id": FLAG_BY_ID_SQL,
        "ingest_cohort_membership": INGEST_COHORT_MEMBERSHIP_SQL,
        "membership_rejects": MEMBERSHIP_REJECTS_SQL,
        "cohort_summary": COHORT_SUMMARY_SQL,
        "page_fetch_audit": PAGE_FETCH_AUDIT_SQL,
        "id_from_url": ID_FROM_URL_SQL,
        "resolve_cohort": RESOLVE_COHORT_SQL,
        "ingest_rosters": INGEST_ROSTERS_SQL,
        "relabel_context": RELABEL_CONTEXT_SQL,
        "split_members": SPLIT_MEMBERS_SQL,
        "match_context": MATCH_CONTEXT_SQL,
        "roster_by_opponent": ROSTER_BY_OPPONENT_SQL,
        "ingest_type_chart": INGEST_TYPE_CHART_SQL,
        "best_attackers": BEST_ATTACKERS_SQL,
        "clean_numbers": CLEAN_NUMBERS_SQL,
        "type_effectiveness_summary": TYPE_EFFECTIVENESS_SUMMARY_SQL,
        "scope_to_cohort": SCOPE_TO_COHORT_SQL,
        "starter_options": STARTER_OPTIONS_SQL,
        "final_form": FINAL_FORM_SQL,
        "cohort_category_mix": COHORT_CATEGORY_MIX_SQL,
        "lookup_by_name": LOOKUP_BY_NAME_SQL,
        "opponent_entities": OPPONENT_ENTITIES_SQL,
        "type_histograms": TYPE_HISTOGRAMS_SQL,
        "rank_threats": RANK_THREATS_SQL,
        "vote_counters": VOTE_COUNTERS_SQL,
        "unknown_categories": UNKNOWN_CATEGORIES_SQL,
        "unmatched_opponents": UNMATCHED_OPPONENTS_SQL,
        "opponent_strength": OPPONENT_STRENGTH_SQL,
        "eligible_candidates": ELIGIBLE_CANDIDATES_SQL,
        "select_diverse": SELECT_DIVERSE_SQL,
        "counter_coverage": COUNTER_COVERAGE_SQL,
        "context_report": CONTEXT_REPORT_SQL,
        "resolve_starter": RESOLVE_STARTER_SQL,
        "pin_member": PIN_MEMBER_SQL,
        "recommend_teams": RECOMMEND_TEAMS_SQL,
        "recommend_from_store": RECOMMEND_TEAMS_SQL,
        "hardest_opponents": HARDEST_OPPONENTS_SQL,
        "choose_starter": CHOOSE_STARTER_SQL,
        "withdrawn_documents": WITHDRAWN_DOCUMENTS_SQL,
        "evolution_final_form": EVOLUTION_FINAL_FORM_SQL,
        "team_names": TEAM_NAMES_SQL,
        "team_envelope": TEAM_ENVELOPE_SQL,
        "team_category_mix": TEAM_CATEGORY_MIX_SQL,
        "recommend_alternatives": RECOMMEND_ALTERNATIVES_SQL,
        "alternatives_summary": ALTERNATIVES_SUMMARY_SQL,
        "recommend_rejects": RECOMMEND_REJECTS_SQL,
        "dedupe_requests": DEDUPE_REQUESTS_SQL,
        "serve_requests": SERVE_REQUESTS_SQL,
        "request_outcome_counts": REQUEST_OUTCOME_COUNTS_SQL,
        "session_summary": SESSION_SUMMARY_SQL,
        "popular_starters": POPULAR_STARTERS_SQL,
        "daily_request_volume": DAILY_REQUEST_VOLUME_SQL,
        "late_arrivals": LATE_ARRIVALS_SQL,
        "attach_assets": ATTACH_ASSETS_SQL,
        "entity_cards": ENTITY_CARDS_SQL,
        "sprite_status_counts": SPRITE_STATUS_COUNTS_SQL,
        "matrix_axis_mismatch": MATRIX_AXIS_MISMATCH_SQL,
        "what_if_pins": WHAT_IF_PINS_SQL,
        "threat_coverage": THREAT_COVERAGE_SQL,
        "pin_conflicts": PIN_CONFLICTS_SQL,
    }.items()
    if sql
}
