"""Reference SQL (DuckDB dialect) stating what each nest job returns.

Each constant is a complete query over views named after the input tables
(``nest_sheet``, ``chick_weights``). Shared steps are written once as CTE text
and spliced into the queries. The tests run them beside the Spark jobs.
"""

from fieldmark.config import Thresholds

_VISITS = "COLUMNS('^v[0-9]{2}$')"


def _in(codes: str) -> str:
    return "(" + ", ".join(f"'{c}'" for c in codes.split()) + ")"


# Code sets, exact text.
EGG = _in("E A*E 2AE 2E AE")
CHICK = _in("AD A*D AFE D FE C F AF 2AFE 2D 2F 2FE A*F A*FE")
PIP = _in("Ep Cw A*Ep")
DEATH = _in("X Eb Ex")
DOWN = _in("D DFC AD A*D 2AD")
FEATHEREMERGE = _in("FE PFC AFE 2AFE A*FE")
FEATHERED = _in("F MFC AF 2AF A*F")


def _recode(x: str) -> str:
    return f"CASE {x} WHEN 'RAZO colony' THEN 'MAIN' WHEN 'colony' THEN 'MAIN' WHEN 'RAZO Jumble' THEN 'JUMBLE' ELSE {x} END"


_KEY_EQ = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in ["year", "species", "plot", "nest_id", "chamber"])

_OBS_CTES = f"""
lab AS (
  SELECT sheet_id, CAST(substr(col, 2) AS INTEGER) AS visit, label,
         CASE WHEN regexp_full_match(trim(label, ' '), '[0-9]{{1,9}}') THEN CAST(trim(label, ' ') AS INTEGER) END AS doy
  FROM (SELECT sheet_id, {_VISITS} FROM nest_sheet WHERE line_no = 1)
       UNPIVOT INCLUDE NULLS (label FOR col IN ({_VISITS}))
),
filled AS (
  SELECT sheet_id, CAST(substr(col, 2) AS INTEGER) AS visit, count(*) AS n_filled
  FROM (UNPIVOT (SELECT sheet_id, {_VISITS} FROM nest_sheet WHERE line_no > 1)
        ON {_VISITS} INTO NAME col VALUE cell)
  WHERE cell <> '' GROUP BY ALL
),
sdl AS (
  SELECT l.sheet_id, l.visit, l.label, l.doy, coalesce(f.n_filled, 0) AS n_filled,
         CASE WHEN l.doy IS NULL AND coalesce(f.n_filled, 0) > 0 THEN 'rejected'
              WHEN l.doy IS NULL THEN 'unreadable'
              WHEN count(*) OVER (PARTITION BY l.sheet_id, l.doy) > 1 THEN 'repeated'
              ELSE 'ok' END AS status
  FROM lab l LEFT JOIN filled f ON l.sheet_id = f.sheet_id AND l.visit = f.visit
  WHERE l.label IS NOT NULL OR f.n_filled > 0
),
good AS (
  SELECT sheet_id, visit, doy FROM sdl
  WHERE doy IS NOT NULL AND sheet_id NOT IN (SELECT sheet_id FROM sdl WHERE status = 'rejected')
),
lines AS (
  SELECT sheet_id, line_no, year, NULLIF(species, '') AS species, {_recode("NULLIF(plot, '')")} AS plot,
         NULLIF(nest_id, '') AS nest_id, NULLIF(chamber, '') AS chamber, NULLIF(nest_type, '') AS nest_type, {_VISITS}
  FROM nest_sheet
  WHERE line_no > 1 AND species = 'RAZO' AND nest_type IS DISTINCT FROM 'Not Used'
),
obs AS (
  SELECT u.sheet_id, u.line_no, CAST(substr(u.col, 2) AS INTEGER) AS visit, u.year, u.species, u.plot,
         u.nest_id, u.chamber, u.nest_type,
         concat_ws('_', coalesce(u.nest_id, 'NA'), coalesce(u.chamber, 'NA'), coalesce(u.plot, 'NA')) AS nest_unique,
         g.doy, u.stage
  FROM (UNPIVOT lines ON {_VISITS} INTO NAME col VALUE stage) u
  JOIN good g ON g.sheet_id = u.sheet_id AND g.visit = CAST(substr(u.col, 2) AS INTEGER)
  WHERE u.stage <> ''
)
"""

_MILESTONE_CTES = f"""
ow AS (
  SELECT *, max(CASE WHEN stage IN {CHICK} THEN doy END)
              OVER (PARTITION BY year, species, plot, nest_id, chamber) AS cl
  FROM obs
),
ms0 AS (
  SELECT year, species, plot, nest_id, chamber,
         max(CASE WHEN stage IN {EGG} THEN doy END) AS e_last,
         min(CASE WHEN stage IN {CHICK} THEN doy END) AS c_first,
         max(CASE WHEN stage IN {CHICK} THEN doy END) AS c_last,
         min(CASE WHEN stage IN {PIP} THEN doy END) AS ep_date,
         min(CASE WHEN stage IN {DEATH} THEN doy END) AS death_date,
         max(doy) AS last_check,
         min(CASE WHEN stage = 'N' THEN doy END) AS n_first,
         max(CASE WHEN stage = 'N' THEN doy END) AS n_last,
         min(CASE WHEN stage = 'N' AND doy > cl THEN doy END) AS n_after_chick,
         min(CASE WHEN stage = 'U' AND doy > cl THEN doy END) AS u_any
  FROM ow GROUP BY year, species, plot, nest_id, chamber
),
ms AS (
  SELECT year, species, plot, nest_id, chamber, e_last, c_first, c_last, ep_date, death_date, last_check,
         n_first, n_last, n_after_chick, CASE WHEN n_after_chick IS NULL THEN u_any END AS u_after_chick
  FROM ms0
),
me AS (
  SELECT *,
         c_first - e_last AS hatch_interval,
         CASE WHEN ep_date IS NOT NULL THEN CAST(ep_date AS DOUBLE)
              WHEN e_last IS NOT NULL AND c_first IS NOT NULL THEN e_last + (c_first - e_last) / 2.0 END AS hatch_date,
         n_after_chick - c_last AS f_interval_n,
         u_after_chick - c_last AS f_interval_u,
         CASE WHEN death_date IS NULL THEN c_last - c_first END AS c_min_age,
         CASE WHEN death_date IS NULL THEN coalesce(n_after_chick, u_after_chick) - coalesce(e_last, c_first) END AS c_max_age
  FROM ms
),
fd AS (
  SELECT year, species, plot, nest_id, chamber, stage_group,
         min(doy) AS first_day, max(doy) AS last_day, max(doy) - min(doy) + 1 AS days
  FROM (SELECT *, CASE WHEN stage IN {DOWN} THEN 'down' WHEN stage IN {FEATHEREMERGE} THEN 'featheremerge'
                       WHEN stage IN {FEATHERED} THEN 'feathered' END AS stage_group FROM obs)
  WHERE stage_group IS NOT NULL
  GROUP BY year, species, plot, nest_id, chamber, stage_group
),
fw AS (
  SELECT year, species, plot, nest_id, chamber,
         max(CASE WHEN stage_group = 'down' THEN days END) AS down,
         max(CASE WHEN stage_group = 'featheremerge' THEN days END) AS featheremerge,
         max(CASE WHEN stage_group = 'feathered' THEN days END) AS feathered
  FROM fd GROUP BY year, species, plot, nest_id, chamber
)
"""

_MDY = "'^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4})$'"

_WEIGHT_CTES = f"""
cw0 AS (
  SELECT *, trim(date_clean, ' ' || chr(9) || chr(13) || chr(10)) AS t
  FROM chick_weights WHERE NOT (species = 'RAZO' AND year = 2019)
),
cw1 AS (
  SELECT *,
    CASE WHEN regexp_matches(t, {_MDY}) THEN TRY_CAST(printf('%04d-%02d-%02d',
      CASE WHEN length(regexp_extract(t, {_MDY}, 3)) = 4 THEN CAST(regexp_extract(t, {_MDY}, 3) AS INTEGER)
           WHEN CAST(regexp_extract(t, {_MDY}, 3) AS INTEGER) >= 69 THEN 1900 + CAST(regexp_extract(t, {_MDY}, 3) AS INTEGER)
           ELSE 2000 + CAST(regexp_extract(t, {_MDY}, 3) AS INTEGER) END,
      CAST(regexp_extract(t, {_MDY}, 1) AS INTEGER),
      CAST(regexp_extract(t, {_MDY}, 2) AS INTEGER)) AS DATE) END AS date
  FROM cw0
),
cw AS (
  SELECT row_seq, year, species, nest_id, plot, chamber, date, CAST(dayofyear(date) AS INTEGER) AS doy, chick_weight
  FROM cw1
)
"""


def _fledge_ctes(threshold: float) -> str:
    return f"""
w AS (SELECT * FROM cw WHERE chick_weight IS NOT NULL),
wg AS (
  SELECT year, species, nest_id, plot,
         bool_or(chick_weight >= {threshold}) AS ever_fledged_weight,
         CASE WHEN bool_or(chick_weight >= {threshold} AND doy IS NULL) THEN NULL
              ELSE min(CASE WHEN chick_weight >= {threshold} THEN doy END) END AS fledge_weight_day,
         max(chick_weight) AS max_weight
  FROM w GROUP BY year, species, nest_id, plot
),
wday AS (
  SELECT year, species, nest_id, plot, doy, arg_min(chick_weight, row_seq) AS v
  FROM w WHERE doy IS NOT NULL GROUP BY year, species, nest_id, plot, doy
),
fws AS (
  SELECT a.year, a.species, a.nest_id, a.plot, a.ever_fledged_weight, a.fledge_weight_day,
         b.v AS fledge_weight_value, a.max_weight
  FROM wg a LEFT JOIN wday b
    ON a.year IS NOT DISTINCT FROM b.year AND a.species IS NOT DISTINCT FROM b.species
   AND a.nest_id IS NOT DISTINCT FROM b.nest_id AND a.plot IS NOT DISTINCT FROM b.plot
   AND b.doy = a.fledge_weight_day
)
"""


_SUMMARY_CTE = f"""
types AS (SELECT DISTINCT year, species, plot, nest_id, chamber, nest_type, nest_unique FROM obs),
summary AS (
  SELECT a.nest_unique, a.species, a.chamber, a.nest_id, a.plot, a.nest_type, a.year,
         b.e_last, b.c_first, b.c_last, b.ep_date, b.death_date, b.last_check, b.n_first, b.n_last,
         b.n_after_chick, b.u_after_chick, b.hatch_interval, b.hatch_date, b.f_interval_n, b.f_interval_u,
         b.c_min_age, b.c_max_age, f.down, f.featheremerge, f.feathered,
         w.ever_fledged_weight, w.fledge_weight_day, w.fledge_weight_value, w.max_weight
  FROM types a
  JOIN me b ON {_KEY_EQ}
  LEFT JOIN fw f ON {_KEY_EQ.replace('b.', 'f.')}
  LEFT JOIN fws w ON a.year = w.year AND a.species = w.species AND a.nest_id = w.nest_id AND a.plot = w.plot
)
"""


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(p.strip() for p in parts)


def classification_cte(t: Thresholds) -> str:
    """CTE text `classified`: the summary rows with failure flags and the outcome label under ``t``."""
    left = "(n_after_chick IS NOT NULL OR u_after_chick IS NOT NULL)"
    plumage = f"(featheremerge >= {t.fe_duration} OR feathered <= {t.f_duration})"
    return f"""
classified AS (
  SELECT *,
    death_date IS NOT NULL AS fail_death,
    c_min_age < {t.reasonable_duration} AS fail_age,
    featheremerge IS NULL AND feathered IS NULL AS fail_feather_missing,
    CASE
      WHEN death_date IS NOT NULL OR c_min_age < {t.reasonable_duration} OR (featheremerge IS NULL AND feathered IS NULL) THEN 'Unsuccessful'
      WHEN n_after_chick IS NOT NULL AND c_min_age >= {t.min_duration} AND feathered IS NOT NULL AND ever_fledged_weight THEN 'Almost certainly successful'
      WHEN {left} AND c_min_age >= {t.min_duration} AND feathered IS NOT NULL AND ever_fledged_weight IS NULL THEN 'Most likely successful'
      WHEN {left} AND c_min_age >= {t.min_duration} AND (ever_fledged_weight OR {plumage}) THEN 'Probably successful'
      WHEN {left} AND c_min_age >= {t.reasonable_duration} AND (ever_fledged_weight OR {plumage}) THEN 'Decent chance successful'
      WHEN c_min_age >= {t.reasonable_duration} AND {plumage} THEN 'Possibly successful'
      WHEN (n_after_chick IS NULL OR u_after_chick IS NULL)
           AND (NOT ever_fledged_weight OR featheremerge < {t.weak_fe} OR feathered > {t.weak_f}) THEN 'Aspiring Fledger'
      WHEN c_min_age IS NULL AND featheremerge IS NULL AND feathered IS NULL THEN 'no_data'
      WHEN c_min_age < {t.reasonable_duration} THEN 'too_young'
      ELSE 'unclassified_other' END AS nest_success_class
  FROM summary
)
"""


_T = Thresholds()
_ALL = (_OBS_CTES, _MILESTONE_CTES, _WEIGHT_CTES, _fledge_ctes(_T.fledge_weight), _SUMMARY_CTE)
_ROW_KEY = "year, species, plot, nest_id, chamber, nest_type"

SHEET_DAY_LABELS_SQL = _with(_OBS_CTES) + "\nSELECT sheet_id, visit, label, doy, n_filled, status FROM sdl"
NEST_OBSERVATIONS_SQL = _with(_OBS_CTES) + "\nSELECT * FROM obs"
NEST_MILESTONES_SQL = _with(_OBS_CTES, _MILESTONE_CTES) + "\nSELECT * FROM ms"
HATCH_ESTIMATE_SQL = (
    _with(_OBS_CTES, _MILESTONE_CTES) + "\nSELECT year, species, plot, nest_id, chamber, hatch_interval, hatch_date FROM me"
)
FLEDGE_INTERVALS_SQL = (
    _with(_OBS_CTES, _MILESTONE_CTES) + "\nSELECT year, species, plot, nest_id, chamber, f_interval_n, f_interval_u FROM me"
)
CHICK_AGE_BOUNDS_SQL = (
    _with(_OBS_CTES, _MILESTONE_CTES) + "\nSELECT year, species, plot, nest_id, chamber, c_min_age, c_max_age FROM me"
)
FEATHER_DURATIONS_SQL = _with(_OBS_CTES, _MILESTONE_CTES) + "\nSELECT * FROM fd"
FEATHER_WIDE_SQL = _with(_OBS_CTES, _MILESTONE_CTES) + "\nSELECT * FROM fw"
CLEAN_WEIGHTS_SQL = _with(_WEIGHT_CTES) + "\nSELECT * FROM cw"
FLEDGE_WEIGHT_SUMMARY_SQL = _with(_WEIGHT_CTES, _fledge_ctes(_T.fledge_weight)) + "\nSELECT * FROM fws"
WEIGHT_DATE_AUDIT_SQL = (
    _with(_WEIGHT_CTES)
    + "\nSELECT date_clean, count(*) AS n_rows, count(chick_weight) AS n_with_weight FROM cw1 WHERE date IS NULL GROUP BY date_clean"
)
NEST_SUMMARY_SQL = _with(*_ALL) + "\nSELECT * FROM summary"
NEST_SUCCESS_SQL = _with(*_ALL, classification_cte(_T)) + "\nSELECT * FROM classified"
FAILURE_FLAGS_SQL = (
    _with(*_ALL, classification_cte(_T)) + f"\nSELECT {_ROW_KEY}, fail_death, fail_age, fail_feather_missing FROM classified"
)
CLASSIFY_WITH_THRESHOLDS_SQL = _with(*_ALL, classification_cte(_T)) + f"\nSELECT {_ROW_KEY}, nest_success_class FROM classified"
NEST_SUCCESS_COUNTS_SQL = (
    _with(*_ALL, classification_cte(_T))
    + """
SELECT year, plot, nest_success_class, count(*) AS n_nests,
       count(*) / sum(count(*)) OVER (PARTITION BY year, plot) AS share
FROM classified GROUP BY year, plot, nest_success_class"""
)
EVIDENCE_SIGNALS_SQL = (
    _with(*_ALL)
    + f"""
, sig AS (
  SELECT {_ROW_KEY},
         n_after_chick IS NOT NULL AS fledged_signal, death_date IS NOT NULL AS death_signal,
         c_min_age >= 16 AS min_age_met, c_min_age >= 13 AS reasonable_age_met,
         featheremerge >= 11 AS strong_fe, feathered <= 6 AS strong_f,
         featheremerge >= 11 OR feathered <= 6 AS strong_any,
         featheremerge < 6 AS weak_fe, feathered > 10 AS weak_f, featheremerge < 6 OR feathered > 10 AS weak_any,
         featheremerge >= 6 AND featheremerge < 11 AS neutral_fe, feathered > 6 AND feathered <= 10 AS neutral_f,
         (featheremerge >= 6 AND featheremerge < 11) OR (feathered > 6 AND feathered <= 10) AS neutral_any
  FROM summary
)
SELECT *, CASE WHEN strong_any THEN 2 WHEN neutral_any THEN 1 ELSE 0 END AS plumage_score FROM sig"""
)
NESTS_WITHOUT_CHICKS_SQL = (
    _with(_OBS_CTES)
    + f"""
SELECT year, species, plot, nest_id, chamber, nest_unique, count(*) AS n_observations
FROM obs GROUP BY year, species, plot, nest_id, chamber, nest_unique
HAVING NOT bool_or(stage IN {CHICK})"""
)
STAGE_GROUP_DAILY_COUNTS_SQL = (
    _with(_OBS_CTES)
    + f"""
SELECT year, doy, stage_group, count(*) AS n_nests FROM (
  SELECT DISTINCT year, doy, stage_group, species, plot, nest_id, chamber FROM (
    SELECT *, CASE WHEN stage IN {EGG} THEN 'egg' WHEN stage IN {CHICK} THEN 'chick' WHEN stage IN {PIP} THEN 'pip'
                   WHEN stage IN {DEATH} THEN 'death' WHEN stage = 'N' THEN 'empty' WHEN stage = 'U' THEN 'unknown'
              END AS stage_group FROM obs)
  WHERE stage_group IS NOT NULL)
GROUP BY year, doy, stage_group"""
)
NEST_LABEL_COLLISIONS_SQL = (
    _with(_OBS_CTES)
    + """
SELECT year, species, nest_unique, count(*) AS n_nests, CAST(sum(n) AS BIGINT) AS n_observations FROM (
  SELECT year, species, nest_unique, plot, nest_id, chamber, count(*) AS n FROM obs
  GROUP BY year, species, nest_unique, plot, nest_id, chamber)
GROUP BY year, species, nest_unique HAVING count(*) >= 2"""
)
STAGE_CODE_INVENTORY_SQL = f"""
WITH c AS (
  SELECT sheet_id, cell AS stage
  FROM (UNPIVOT (SELECT sheet_id, {_VISITS} FROM nest_sheet WHERE line_no > 1) ON {_VISITS} INTO NAME col VALUE cell)
  WHERE cell <> ''
),
s AS (
  SELECT stage, count(*) AS n_cells, count(DISTINCT sheet_id) AS n_sheets,
         list_sort(list_distinct([
           CASE WHEN stage IN {EGG} THEN 'egg' END, CASE WHEN stage IN {CHICK} THEN 'chick' END,
           CASE WHEN stage IN {PIP} THEN 'pip' END, CASE WHEN stage IN {DEATH} THEN 'death' END,
           CASE WHEN stage = 'N' THEN 'empty' END, CASE WHEN stage = 'U' THEN 'unknown' END,
           CASE WHEN stage IN {DOWN} THEN 'down' END, CASE WHEN stage IN {FEATHEREMERGE} THEN 'featheremerge' END,
           CASE WHEN stage IN {FEATHERED} THEN 'feathered' END])) AS sets
  FROM c GROUP BY stage
)
SELECT stage, n_cells, n_sheets, sets, len(sets) > 0 AS listed FROM s
"""
_CLEAN_LINE_COLS = ", ".join(f"NULLIF(v{i:02d}, '') AS v{i:02d}" for i in range(1, 31))
_CONTENT = ", ".join(
    ["year", "species", "plot", "nest_id", "chamber", "nest_type", "exclude", *[f"v{i:02d}" for i in range(1, 31)], "field_comment", "notes"]
)
NESTS_LISTED_TWICE_SQL = f"""
WITH l AS (
  SELECT sheet_id, line_no, year, NULLIF(species, '') AS species, {_recode("NULLIF(plot, '')")} AS plot,
         NULLIF(nest_id, '') AS nest_id, NULLIF(chamber, '') AS chamber, NULLIF(nest_type, '') AS nest_type,
         NULLIF(exclude, '') AS exclude, {_CLEAN_LINE_COLS},
         NULLIF(field_comment, '') AS field_comment, NULLIF(notes, '') AS notes
  FROM nest_sheet WHERE line_no > 1
)
SELECT year, species, plot, nest_id, chamber, count(*) AS n_lines, count(DISTINCT sheet_id) AS n_sheets,
       list_sort(list_distinct(list(nest_type))) AS nest_types,
       count(DISTINCT ({_CONTENT})) = 1 AS identical
FROM l GROUP BY year, species, plot, nest_id, chamber HAVING count(*) >= 2
"""
PLOT_ALIAS_AUDIT_SQL = f"""
SELECT 'nest_sheet' AS table_name, plot AS plot_raw, {_recode('plot')} AS plot,
       ({_recode('plot')}) IS DISTINCT FROM plot AS recoded, count(*) AS n_rows
FROM nest_sheet WHERE line_no > 1 GROUP BY plot
UNION ALL
SELECT 'chick_weights', plot, {_recode('plot')}, ({_recode('plot')}) IS DISTINCT FROM plot, count(*)
FROM chick_weights GROUP BY plot
"""
WEIGHTS_WITHOUT_NEST_SQL = (
    _with(_OBS_CTES, _WEIGHT_CTES)
    + f"""
, grp AS (
  SELECT year, species, nest_id, plot, count(*) AS n_weighings FROM cw WHERE chick_weight IS NOT NULL
  GROUP BY year, species, nest_id, plot
)
SELECT g.year, g.species, g.nest_id, g.plot, g.n_weighings, {_recode('g.plot')} AS plot_recoded,
       EXISTS (SELECT 1 FROM obs o WHERE o.year = g.year AND o.species = g.species AND o.nest_id = g.nest_id
                 AND o.plot = {_recode('g.plot')}) AS alias_match
FROM grp g
WHERE NOT EXISTS (SELECT 1 FROM obs o WHERE o.year = g.year AND o.species = g.species AND o.nest_id = g.nest_id
                    AND o.plot = g.plot)"""
)
CHICK_GROWTH_BY_AGE_SQL = (
    _with(_OBS_CTES, _MILESTONE_CTES, _WEIGHT_CTES)
    + """
, u AS (
  SELECT year, species, nest_id, plot, max(hatch_date) AS hd FROM me WHERE hatch_date IS NOT NULL
  GROUP BY year, species, nest_id, plot HAVING count(*) = 1
)
SELECT w.year, w.species, CAST(floor(w.doy - u.hd) AS INTEGER) AS age_days, count(*) AS n_weighings,
       avg(w.chick_weight) AS mean_weight, min(w.chick_weight) AS min_weight, max(w.chick_weight) AS max_weight
FROM cw w JOIN u ON w.year = u.year AND w.species = u.species AND w.nest_id = u.nest_id AND w.plot = u.plot
WHERE w.chick_weight IS NOT NULL AND w.doy IS NOT NULL
GROUP BY 1, 2, 3"""
)
NEST_SUCCESS_BY_TYPE_SQL = (
    _with(*_ALL, classification_cte(_T))
    + """
SELECT year, nest_type, nest_success_class, count(*) AS n_nests,
       count(*) / sum(count(*)) OVER (PARTITION BY year, nest_type) AS share
FROM classified GROUP BY year, nest_type, nest_success_class"""
)

_NEST = "year, species, plot, nest_id, chamber"

NEST_CONTRADICTIONS_SQL = (
    _with(_OBS_CTES, _MILESTONE_CTES)
    + f"""
, empty AS (
  SELECT a.year, a.species, a.plot, a.nest_id, a.chamber, min(a.doy) AS n_day
  FROM obs a JOIN ms b ON {_KEY_EQ}
  WHERE a.stage = 'N' AND a.doy > b.c_first AND a.doy < b.c_last
  GROUP BY ALL
)
SELECT {_NEST}, 'chick_after_death' AS problem, death_date AS day, c_last AS other_day FROM ms WHERE c_last > death_date
UNION ALL SELECT {_NEST}, 'egg_after_chick', c_first, e_last FROM ms WHERE e_last > c_first
UNION ALL SELECT {_NEST}, 'pip_after_chick', c_first, ep_date FROM ms WHERE ep_date > c_first
UNION ALL
SELECT {_NEST}, 'empty_between_chicks', n_day,
       (SELECT min(b.doy) FROM obs b WHERE {_KEY_EQ} AND b.stage IN {CHICK} AND b.doy > a.n_day)
FROM empty a
"""
)

MONITORING_END_SQL = (
    _with(_OBS_CTES, _MILESTONE_CTES)
    + f"""
, last_codes AS (
  SELECT b.year, b.species, b.plot, b.nest_id, b.chamber, b.last_check,
         min(CASE WHEN a.doy < b.last_check THEN 9 WHEN a.stage IN {DEATH} THEN 1 WHEN a.stage IN {CHICK} THEN 2
                  WHEN a.stage IN {PIP} THEN 3 WHEN a.stage IN {EGG} THEN 4 WHEN a.stage = 'N' THEN 5
                  WHEN a.stage = 'U' THEN 6 ELSE 7 END) AS code,
         max(s.sheet_end) AS sheet_end
  FROM obs a JOIN ms b ON {_KEY_EQ}
  JOIN (SELECT sheet_id, max(doy) AS sheet_end FROM lab GROUP BY sheet_id) s ON s.sheet_id = a.sheet_id
  GROUP BY ALL
)
SELECT {_NEST}, last_check, ['dead', 'chick', 'pip', 'egg', 'empty', 'unknown', 'other'][code] AS last_state, sheet_end,
       sheet_end - last_check AS days_unchecked, sheet_end > last_check AND code IN (2, 3, 4) AS stopped_early
FROM last_codes
"""
)

SEASON_REPORT_SQL = (
    _with(*_ALL, classification_cte(_T))
    + f"""
, h AS (SELECT DISTINCT year, band_number FROM banding WHERE band_number <> '' AND band_number <> '9999-99999'),
n AS (
  SELECT {_NEST}, any_value(c_first) AS c_first, any_value(hatch_date) AS hatch_date,
         bool_or(nest_success_class = 'Unsuccessful') AS failed
  FROM classified GROUP BY {_NEST}
),
years AS (
  SELECT year FROM banding UNION SELECT year FROM tagging UNION SELECT year FROM n
  UNION SELECT year FROM fws WHERE species = 'RAZO'
)
SELECT year,
  (SELECT count(*) FROM h WHERE h.year = y.year) AS birds_handled,
  (SELECT count(*) FROM (SELECT min(year) AS first FROM h GROUP BY band_number) WHERE first = y.year) AS birds_new,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM tagging) t WHERE t.year = y.year) AS loggers_deployed,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM tagging) t
   WHERE t.year = y.year AND coalesce(t.time_local_retrieve, '') = '') AS loggers_open,
  (SELECT count(*) FROM n WHERE n.year = y.year) AS nests_monitored,
  (SELECT count(c_first) FROM n WHERE n.year = y.year) AS nests_with_chicks,
  (SELECT count(*) FROM n WHERE n.year = y.year AND failed) AS nests_unsuccessful,
  (SELECT avg(hatch_date) FROM n WHERE n.year = y.year) AS mean_hatch_date,
  (SELECT count(*) FROM fws WHERE fws.year = y.year AND species = 'RAZO') AS nests_weighed,
  (SELECT count(*) FROM fws WHERE fws.year = y.year AND species = 'RAZO' AND ever_fledged_weight) AS nests_fledge_weight
FROM years y WHERE year IS NOT NULL
"""
)
