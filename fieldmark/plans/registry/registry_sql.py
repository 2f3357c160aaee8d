"""Reference SQL (DuckDB dialect) stating what each registry job returns.

Each constant is a complete query over views named after the input tables
(``banding``, ``sex_results``, ``tagging``). The tests run them next to the
Spark jobs and compare the results as multisets of rows.
"""

_OPEN = "(time_local_retrieve IS NULL OR time_local_retrieve = '')"

_CORE_CTES = f"""
b AS (
  SELECT NULLIF(species, '') AS species, NULLIF(band_number, '') AS band_number,
         NULLIF(prefix, '') AS prefix, NULLIF(suffix, '') AS suffix,
         blood_sample_taken, feather_sample_taken, tests_performed_desc
  FROM banding
),
flags AS (
  SELECT band_number,
         coalesce(bool_or(blood_sample_taken = 'Y'), false) AS blood_collected,
         coalesce(bool_or(feather_sample_taken = 'Y'), false) AS feather_collected,
         coalesce(bool_or(tests_performed_desc = 'FTA'), false) AS fta_test
  FROM b GROUP BY band_number
),
sx AS (
  SELECT NULLIF(band_number, '') AS band_number, NULLIF(sex, '') AS sex
  FROM sex_results WHERE NULLIF(band_number, '') IS NOT NULL
),
tg AS (
  SELECT NULLIF(band, '') AS band_number, true AS tagged,
         count(DISTINCT NULLIF(tag_id, '')) AS n_tags,
         bool_or({_OPEN}) AS tag_retrieval_needed
  FROM tagging WHERE NULLIF(band, '') IS NOT NULL GROUP BY 1
),
core AS (
  SELECT b.species, b.band_number, b.prefix, b.suffix, sx.sex,
         f.blood_collected, f.feather_collected, f.fta_test,
         tg.tagged, tg.n_tags, tg.tag_retrieval_needed
  FROM b
  JOIN flags f ON b.band_number IS NOT DISTINCT FROM f.band_number
  LEFT JOIN sx ON b.band_number = sx.band_number
  LEFT JOIN tg ON b.band_number = tg.band_number
),
od AS (
  SELECT band AS band_number, NULLIF(burrow_id, '') AS burrow_id, NULLIF(bird_field_id, '') AS bird_field_id,
         NULLIF(tag_id, '') AS tag_id, NULLIF(tag_model, '') AS tag_model,
         NULLIF(time_utc_deploy, '') AS time_utc_deploy, NULLIF(time_local_deploy, '') AS time_local_deploy,
         NULLIF(time_local_retrieve, '') AS time_local_retrieve, NULLIF(data_downloaded, '') AS data_downloaded
  FROM tagging WHERE NULLIF(band, '') IS NOT NULL AND {_OPEN}
),
retrieve AS (
  SELECT c.species, c.band_number, c.prefix, c.suffix, od.burrow_id, od.bird_field_id, c.sex,
         od.tag_id, od.tag_model, od.time_utc_deploy, od.time_local_deploy, od.time_local_retrieve,
         od.data_downloaded, c.blood_collected, c.feather_collected, c.fta_test,
         c.tagged, c.n_tags, c.tag_retrieval_needed
  FROM core c JOIN od ON c.band_number = od.band_number
)
"""

CORE_BIRD_TABLE_SQL = f"WITH {_CORE_CTES} SELECT * FROM core"
CORE_BIRD_TABLE_DISTINCT_SQL = f"WITH {_CORE_CTES} SELECT DISTINCT * FROM core"
TAGS_TO_RETRIEVE_SQL = f"WITH {_CORE_CTES} SELECT * FROM retrieve"
TAGS_TO_RETRIEVE_DISTINCT_SQL = f"WITH {_CORE_CTES} SELECT DISTINCT * FROM retrieve"

SAMPLE_SUMMARY_SQL = """
SELECT NULLIF(band_number, '') AS band_number,
       coalesce(bool_or(blood_sample_taken = 'Y'), false) AS blood_collected,
       coalesce(bool_or(feather_sample_taken = 'Y'), false) AS feather_collected,
       coalesce(bool_or(tests_performed_desc = 'FTA'), false) AS fta_test
FROM banding GROUP BY 1
"""

TAG_SUMMARY_SQL = """
SELECT NULLIF(band, '') AS band_number, true AS tagged, count(DISTINCT NULLIF(tag_id, '')) AS n_tags
FROM tagging GROUP BY 1
"""

TAG_STATUS_SQL = f"""
SELECT NULLIF(band, '') AS band_number, bool_or({_OPEN}) AS tag_retrieval_needed
FROM tagging GROUP BY 1
"""

RESOLVE_SEX_SQL = """
WITH sx AS (
  SELECT NULLIF(band_number, '') AS band_number, NULLIF(sex, '') AS sex
  FROM sex_results WHERE NULLIF(band_number, '') IS NOT NULL
)
SELECT NULLIF(b.band_number, '') AS band_number, NULLIF(b.species, '') AS species,
       NULLIF(b.prefix, '') AS prefix, NULLIF(b.suffix, '') AS suffix, b.year, b.handling_date,
       NULLIF(b.colony, '') AS colony, NULLIF(b.burrow_id, '') AS burrow_id,
       NULLIF(b.capture_type, '') AS capture_type, NULLIF(b.age_class, '') AS age_class,
       b.mass_g, b.wing_mm, NULLIF(b.blood_sample_taken, '') AS blood_sample_taken,
       NULLIF(b.feather_sample_taken, '') AS feather_sample_taken,
       NULLIF(b.fecal_sample_taken, '') AS fecal_sample_taken,
       NULLIF(b.tests_performed_desc, '') AS tests_performed_desc, NULLIF(b.bander, '') AS bander,
       NULLIF(b.notes, '') AS notes, b.entered_at, sx.sex
FROM banding b LEFT JOIN sx ON NULLIF(b.band_number, '') = sx.band_number
"""

BANDING_INGEST_SQL = """
SELECT NULLIF(band_number, '') AS band_number, NULLIF(species, '') AS species,
       NULLIF(prefix, '') AS prefix, NULLIF(suffix, '') AS suffix, year, handling_date,
       NULLIF(colony, '') AS colony, NULLIF(burrow_id, '') AS burrow_id,
       NULLIF(capture_type, '') AS capture_type, NULLIF(age_class, '') AS age_class,
       NULLIF(sex, '') AS sex, mass_g, wing_mm, NULLIF(blood_sample_taken, '') AS blood_sample_taken,
       NULLIF(feather_sample_taken, '') AS feather_sample_taken,
       NULLIF(fecal_sample_taken, '') AS fecal_sample_taken,
       NULLIF(tests_performed_desc, '') AS tests_performed_desc, NULLIF(bander, '') AS bander,
       NULLIF(notes, '') AS notes, entered_at
FROM banding WHERE NULLIF(band_number, '') IS NOT NULL
"""

TAGGING_INGEST_SQL = """
SELECT NULLIF(band, '') AS band_number, NULLIF(species, '') AS species, NULLIF(prefix, '') AS prefix,
       NULLIF(suffix, '') AS suffix, year, NULLIF(colony, '') AS colony, NULLIF(burrow_id, '') AS burrow_id,
       NULLIF(bird_field_id, '') AS bird_field_id, NULLIF(tag_id, '') AS tag_id,
       NULLIF(tag_model, '') AS tag_model, deploy_date, NULLIF(time_utc_deploy, '') AS time_utc_deploy,
       NULLIF(time_local_deploy, '') AS time_local_deploy, retrieve_date,
       NULLIF(time_local_retrieve, '') AS time_local_retrieve, NULLIF(data_downloaded, '') AS data_downloaded,
       NULLIF(notes, '') AS notes, entered_at
FROM tagging WHERE NULLIF(band, '') IS NOT NULL
"""

BIRDS_NEEDING_SEX_RESULTS_SQL = """
WITH per_band AS (
  SELECT band_number,
         coalesce(bool_or(blood_sample_taken = 'Y'), false) AS blood_collected,
         coalesce(bool_or(feather_sample_taken = 'Y'), false) AS feather_collected,
         coalesce(bool_or(tests_performed_desc = 'FTA'), false) AS fta_test,
         count(*) AS n_handlings, max(year) AS last_year
  FROM banding WHERE NULLIF(band_number, '') IS NOT NULL GROUP BY band_number
)
SELECT * FROM per_band p
WHERE (blood_collected OR feather_collected OR fta_test)
  AND NOT EXISTS (SELECT 1 FROM sex_results s WHERE s.band_number = p.band_number)
"""

SEX_RESULT_CONFLICTS_SQL = """
SELECT NULLIF(band_number, '') AS band_number, count(*) AS n_results,
       list_sort(list_distinct(list(NULLIF(sex, '')))) AS sexes,
       len(list_distinct(list(NULLIF(sex, '')))) >= 2 AS conflicting
FROM sex_results WHERE NULLIF(band_number, '') IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
"""

FIELD_VS_LAB_SEX_SQL = """
WITH lab AS (
  SELECT band_number, min(sex) AS lab_sex
  FROM sex_results WHERE NULLIF(band_number, '') IS NOT NULL AND sex IN ('M', 'F')
  GROUP BY band_number HAVING count(DISTINCT sex) = 1
),
hand AS (
  SELECT b.band_number, l.lab_sex,
         count(*) FILTER (WHERE b.sex IN ('M', 'F') AND b.sex <> l.lab_sex) AS n_disagree,
         count(*) AS n_handlings
  FROM banding b JOIN lab l ON b.band_number = l.band_number
  GROUP BY b.band_number, l.lab_sex
)
SELECT band_number, lab_sex, n_disagree, n_handlings FROM hand WHERE n_disagree > 0
"""

ORPHAN_DEPLOYMENTS_SQL = """
SELECT NULLIF(band, '') AS band, NULLIF(tag_id, '') AS tag_id, NULLIF(tag_model, '') AS tag_model, year,
       NULLIF(colony, '') AS colony, deploy_date, NULLIF(time_local_retrieve, '') AS time_local_retrieve,
       NULLIF(time_local_retrieve, '') IS NULL AS open, entered_at
FROM tagging t
WHERE NULLIF(band, '') IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM banding b WHERE b.band_number = t.band)
"""

ORPHAN_SEX_RESULTS_SQL = """
SELECT NULLIF(lab_sample_id, '') AS lab_sample_id, NULLIF(band_number, '') AS band_number,
       NULLIF(species, '') AS species, NULLIF(sex, '') AS sex, NULLIF(method, '') AS method, result_date
FROM sex_results s
WHERE NULLIF(band_number, '') IS NULL
   OR NOT EXISTS (SELECT 1 FROM banding b WHERE b.band_number = s.band_number)
"""

TAG_REDEPLOYMENTS_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM tagging WHERE NULLIF(tag_id, '') IS NOT NULL)
SELECT tag_id, count(DISTINCT NULLIF(band, '')) AS n_birds, count(*) AS n_deployments,
       min(deploy_date) AS first_deploy, max(deploy_date) AS last_deploy,
       count(*) FILTER (WHERE {_OPEN}) AS n_open
FROM t GROUP BY tag_id HAVING count(DISTINCT NULLIF(band, '')) >= 2
"""

TAG_OUTCOMES_SQL = f"""
WITH t AS (
  SELECT year, tag_model,
         CASE WHEN {_OPEN} THEN 'open' WHEN time_local_retrieve = 'L' THEN 'lost'
              WHEN time_local_retrieve = 'N' THEN 'presumed' ELSE 'retrieved' END AS outcome
  FROM (SELECT DISTINCT * FROM tagging)
)
SELECT year, tag_model, count(*) AS n_deployments,
       count(*) FILTER (WHERE outcome = 'open') AS n_open,
       count(*) FILTER (WHERE outcome = 'lost') AS n_lost,
       count(*) FILTER (WHERE outcome = 'presumed') AS n_presumed,
       count(*) FILTER (WHERE outcome = 'retrieved') AS n_retrieved
FROM t GROUP BY year, tag_model
"""

OPEN_TAGS_BY_COLONY_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM tagging WHERE {_OPEN})
SELECT colony, year, count(*) AS n_open, count(DISTINCT NULLIF(band, '')) AS n_birds,
       count(DISTINCT NULLIF(burrow_id, '')) AS n_burrows
FROM t GROUP BY colony, year
"""

LATE_ENTRIES_SQL = """
WITH d AS (
  SELECT 'banding' AS table_name, year, handling_date AS field_day,
         CAST(datediff('day', handling_date, CAST(timezone('UTC', entered_at) AS DATE)) AS INTEGER) AS delay
  FROM banding
  UNION ALL
  SELECT 'tagging', year, deploy_date,
         CAST(datediff('day', deploy_date, CAST(timezone('UTC', entered_at) AS DATE)) AS INTEGER)
  FROM tagging
)
SELECT table_name, year, count(*) AS n_rows, count(field_day) AS n_dated,
       count(*) FILTER (WHERE delay > 30) AS n_late, max(delay) AS max_delay_days
FROM d GROUP BY table_name, year
"""

SAMPLING_COVERAGE_BY_YEAR_SQL = """
SELECT year, species, count(DISTINCT band_number) AS n_birds,
       count(DISTINCT band_number) FILTER (WHERE blood_sample_taken = 'Y') AS n_blood,
       count(DISTINCT band_number) FILTER (WHERE feather_sample_taken = 'Y') AS n_feather,
       count(DISTINCT band_number) FILTER (WHERE tests_performed_desc = 'FTA') AS n_fta
FROM banding WHERE NULLIF(band_number, '') IS NOT NULL
GROUP BY year, species
"""

BIRD_HANDLING_HISTORY_SQL = """
SELECT band_number, count(*) AS n_handlings, count(DISTINCT year) AS n_seasons,
       min(year) AS first_year, max(year) AS last_year,
       count(DISTINCT NULLIF(colony, '')) AS n_colonies,
       min(handling_date) AS first_handled, max(handling_date) AS last_handled
FROM banding WHERE NULLIF(band_number, '') IS NOT NULL
GROUP BY band_number
"""

TAG_DEPLOYMENT_DURATIONS_SQL = """
WITH t AS (
  SELECT DISTINCT * FROM tagging WHERE deploy_date IS NOT NULL AND retrieve_date IS NOT NULL
),
d AS (SELECT year, tag_model, CAST(retrieve_date - deploy_date AS INTEGER) AS days FROM t)
SELECT year, tag_model, count(*) AS n_deployments, avg(days) FILTER (WHERE days >= 0) AS mean_days,
       min(days) FILTER (WHERE days >= 0) AS min_days, max(days) FILTER (WHERE days >= 0) AS max_days, count(*) FILTER (WHERE days < 0) AS n_negative
FROM d GROUP BY year, tag_model
"""

RETURN_RATES_SQL = """
WITH b AS (SELECT * FROM banding WHERE band_number NOT IN ('', '9999-99999') AND year IS NOT NULL),
f AS (SELECT band_number, min(year) AS first_year FROM b GROUP BY band_number),
s AS (SELECT DISTINCT colony, year, band_number FROM b)
SELECT s.colony, s.year, count(*) AS n_birds, count(*) FILTER (WHERE s.year > f.first_year) AS n_returning,
       (count(*) FILTER (WHERE s.year > f.first_year)) / count(*) AS share_returning
FROM s JOIN f ON s.band_number = f.band_number
GROUP BY s.colony, s.year
"""

LOGGER_DATA_RECOVERY_SQL = """
WITH t AS (
  SELECT DISTINCT * FROM tagging
  WHERE NULLIF(time_local_retrieve, '') IS NOT NULL AND time_local_retrieve NOT IN ('L', 'N')
)
SELECT year, tag_model, count(*) AS n_retrieved,
       count(*) FILTER (WHERE data_downloaded = 'Y') AS n_downloaded,
       count(*) FILTER (WHERE data_downloaded = 'Partial') AS n_partial,
       count(*) FILTER (WHERE data_downloaded = 'N') AS n_not_downloaded,
       count(*) FILTER (WHERE data_downloaded IS NULL OR data_downloaded NOT IN ('Y', 'Partial', 'N')) AS n_unknown
FROM t GROUP BY year, tag_model
"""

_BIRD = "band_number <> '' AND band_number <> '9999-99999'"


def _trim(x: str) -> str:
    return f"trim({x}, ' ' || chr(9) || chr(13) || chr(10))"


_CODE = f"NULLIF(upper({_trim('species')}), '')"

OPEN_TAG_LAST_SIGHTING_SQL = f"""
WITH d AS (
  SELECT DISTINCT band AS band_number, NULLIF(tag_id, '') AS tag_id, deploy_date
  FROM tagging WHERE {_OPEN} AND {_BIRD.replace('band_number', 'band')}
),
s AS (
  SELECT d.*, b.handling_date, b.colony, b.burrow_id,
         max(b.handling_date) OVER (PARTITION BY d.band_number, d.tag_id, d.deploy_date) AS last_seen
  FROM d LEFT JOIN banding b ON b.band_number = d.band_number AND b.handling_date > d.deploy_date
)
SELECT band_number, tag_id, deploy_date, count(DISTINCT handling_date) AS n_days_handled, last_seen,
       coalesce(list_sort(list(DISTINCT colony) FILTER (handling_date = last_seen AND colony <> '')), []) AS colonies,
       coalesce(list_sort(list(DISTINCT burrow_id) FILTER (handling_date = last_seen AND burrow_id <> '')), []) AS burrows
FROM s GROUP BY ALL
"""

LOGGER_EFFECT_ON_RETURN_SQL = f"""
WITH b AS (SELECT *, {_CODE} AS code FROM banding WHERE {_BIRD} AND year IS NOT NULL),
bird AS (
  SELECT band_number, min(code) AS species, max(year) AS last_year FROM b GROUP BY 1 HAVING count(DISTINCT code) = 1
),
adult AS (SELECT DISTINCT band_number, year FROM b WHERE age_class = 'Adult')
SELECT species, year,
       EXISTS (FROM tagging t WHERE t.band = a.band_number AND t.year = a.year) AS with_logger,
       count(*) AS n_birds, count(*) FILTER (last_year > a.year) AS n_returned, avg((last_year > a.year)::INT) AS return_share
FROM adult a JOIN bird USING (band_number)
WHERE year < (SELECT max(year) FROM banding)
GROUP BY ALL
"""

RING_TYPO_CANDIDATES_SQL = f"""
WITH orphan AS (
  SELECT DISTINCT * FROM tagging
  WHERE band <> '' AND band NOT IN (SELECT band_number FROM banding WHERE band_number IS NOT NULL)
),
o AS (SELECT DISTINCT band, {_CODE} AS code FROM orphan),
r AS (SELECT DISTINCT band_number AS ring, {_CODE} AS code FROM banding WHERE {_BIRD}),
pairs AS (
  SELECT DISTINCT band, ring FROM o JOIN r USING (code)
  WHERE length(band) = length(ring) AND (hamming(band, ring) = 1
    OR (hamming(band, ring) = 2 AND damerau_levenshtein(band, ring) = 1))
)
SELECT p.band AS band_number, p.ring AS candidate,
       (SELECT count(*) FROM orphan t WHERE t.band = p.band) AS n_deployments,
       (SELECT count(*) FROM orphan t WHERE t.band = p.band AND {_OPEN}) AS n_open,
       EXISTS (FROM orphan t JOIN banding b ON t.year = b.year AND t.colony = b.colony
               WHERE t.band = p.band AND b.band_number = p.ring) AS same_season
FROM pairs p
"""


def _repairs(table: str, ring: str) -> str:
    filled = lambda c: f"NULLIF({_trim(c)}, '')"
    repaired = f"coalesce({filled(ring)}, {filled('prefix')} || '-' || {filled('suffix')})"
    return f"SELECT '{table}' AS table_name, {ring} AS stored_band, {repaired} AS repaired_band FROM {table}"


REGISTRY_REPAIR_RUN_SQL = f"""
SELECT table_name, stored_band, repaired_band, count(*) AS n_rows,
       repaired_band IN (SELECT band_number FROM banding WHERE band_number IS NOT NULL) AS in_banding
FROM ({_repairs('banding', 'band_number')} UNION ALL {_repairs('sex_results', 'band_number')} UNION ALL {_repairs('tagging', 'band')})
WHERE repaired_band IS NOT NULL AND repaired_band IS DISTINCT FROM stored_band
GROUP BY ALL
"""

UNREAD_RING_MATCHES_SQL = f"""
WITH b AS (
  SELECT *, row_number() OVER () AS id, {_CODE} AS code, CASE WHEN sex IN ('M', 'F') THEN sex END AS known_sex, floor(wing_mm / 10) AS wing
  FROM (SELECT DISTINCT * FROM banding WHERE age_class = 'Adult' AND colony <> '' AND burrow_id <> '')
),
unread AS (FROM b WHERE {_trim('band_number')} = '9999-99999'),
known AS (FROM b WHERE {_trim('band_number')} <> '9999-99999' AND band_number <> ''),
pairs AS (
  SELECT x.band_number = y.band_number AS same, x.code = y.code AS species, x.known_sex = y.known_sex AS sex, x.wing = y.wing AS wing
  FROM known x JOIN known y ON x.id < y.id
),
chance AS (
  SELECT same, (count(*) FILTER (species) + 1) / (count(species) + 2) AS species, (count(*) FILTER (sex) + 1) / (count(sex) + 2) AS sex,
         (count(*) FILTER (wing) + 1) / (count(wing) + 2) AS wing
  FROM pairs GROUP BY same
),
none AS (SELECT 0.5 AS species, 0.5 AS sex, 0.5 AS wing),
m AS (SELECT coalesce(c.species, n.species) AS species, coalesce(c.sex, n.sex) AS sex, coalesce(c.wing, n.wing) AS wing FROM none n LEFT JOIN chance c ON same),
u AS (SELECT coalesce(c.species, n.species) AS species, coalesce(c.sex, n.sex) AS sex, coalesce(c.wing, n.wing) AS wing FROM none n LEFT JOIN chance c ON NOT same),
birds AS (
  SELECT x.id, k.band_number, max(
    CASE WHEN x.code = k.code THEN m.species / u.species WHEN x.code <> k.code THEN (1 - m.species) / (1 - u.species) ELSE 1 END
    * CASE WHEN x.known_sex = k.known_sex THEN m.sex / u.sex WHEN x.known_sex <> k.known_sex THEN (1 - m.sex) / (1 - u.sex) ELSE 1 END
    * CASE WHEN x.wing = k.wing THEN m.wing / u.wing WHEN x.wing <> k.wing THEN (1 - m.wing) / (1 - u.wing) ELSE 1 END) AS weight
  FROM unread x JOIN known k USING (colony, burrow_id), m, u GROUP BY ALL
),
matched AS (SELECT id, band_number, weight / (1 + sum(weight) OVER (PARTITION BY id)) AS p_match FROM birds)
SELECT p.band_number, p_match, handling_date, colony, burrow_id, species, sex, wing_mm, entered_at
FROM matched p JOIN unread USING (id) WHERE p_match > 0.5
"""

BREEDING_PAIRS_SQL = f"""
WITH b AS (
  SELECT *, {_CODE} AS code FROM banding
  WHERE {_BIRD} AND age_class = 'Adult' AND year IS NOT NULL AND colony <> '' AND burrow_id <> ''
),
lab AS (SELECT band_number, min(sex) AS sex FROM sex_results WHERE sex IN ('M', 'F') GROUP BY 1 HAVING count(DISTINCT sex) = 1),
bird AS (SELECT band_number, min(code) AS species, lab.sex FROM b JOIN lab USING (band_number) GROUP BY ALL HAVING count(DISTINCT code) = 1),
pairs AS (
  SELECT m.band_number AS male, f.band_number AS female, x.species, count(DISTINCT m.year) AS n_seasons, min(m.year) AS first_year, max(m.year) AS last_year
  FROM b m JOIN b f USING (year, colony, burrow_id) JOIN bird x ON x.band_number = m.band_number JOIN bird y ON y.band_number = f.band_number
  WHERE x.sex = 'M' AND y.sex = 'F' AND x.species = y.species GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY male) AS male_partners, count(*) OVER (PARTITION BY female) AS female_partners FROM pairs
"""

LOGGER_OVERLAPS_SQL = """
WITH d AS (
  SELECT DISTINCT tag_id, band, deploy_date AS s, retrieve_date AS r, coalesce(retrieve_date, DATE '9999-12-31') AS e FROM tagging
  WHERE tag_id <> '' AND band <> '' AND deploy_date IS NOT NULL AND (retrieve_date IS NULL OR retrieve_date >= deploy_date)
)
SELECT a.tag_id, a.band AS band_number, a.s AS deploy_date, a.r AS retrieve_date, b.band AS other_band, b.s AS other_deploy, b.r AS other_retrieve,
       CASE WHEN a.r IS NOT NULL OR b.r IS NOT NULL THEN least(a.e, b.e) - b.s END AS overlap_days
FROM d a JOIN d b ON a.tag_id = b.tag_id AND a.band <> b.band AND a.s < b.e AND b.s < a.e AND (a.s < b.s OR (a.s = b.s AND a.band < b.band))
"""

LOGGER_MASS_CHANGE_SQL = f"""
WITH w AS (
  SELECT band_number, handling_date AS day, avg(DISTINCT mass_g) AS mass FROM banding
  WHERE {_BIRD} AND handling_date IS NOT NULL AND mass_g IS NOT NULL GROUP BY ALL
),
d AS (SELECT DISTINCT band AS band_number, nullif(tag_id, '') AS tag_id, deploy_date FROM tagging WHERE deploy_date IS NOT NULL AND band NOT IN ('', '9999-99999')),
days AS (
  SELECT d.*, max(day) FILTER (day <= deploy_date) AS day_before, min(day) FILTER (day > deploy_date) AS day_after
  FROM d LEFT JOIN w USING (band_number) GROUP BY ALL
)
SELECT x.band_number, tag_id, deploy_date, day_before, a.mass AS mass_before, day_after, b.mass AS mass_after, b.mass - a.mass AS mass_change
FROM days x LEFT JOIN w a ON a.band_number = x.band_number AND a.day = day_before LEFT JOIN w b ON b.band_number = x.band_number AND b.day = day_after
"""

LOGGER_RETURN_CURVE_SQL = """
WITH t AS (
  SELECT tag_model, coalesce(time_local_retrieve, '') IN ('', 'L') AS still_out,
         CASE WHEN still_out THEN (SELECT greatest(max(deploy_date), max(retrieve_date)) FROM tagging) ELSE retrieve_date END - deploy_date AS days
  FROM (SELECT DISTINCT * FROM tagging WHERE deploy_date IS NOT NULL)
),
k AS (FROM t WHERE days >= 0),
c AS (
  SELECT tag_model, days, count(*) AS n_returned,
         (SELECT count(*) FROM k x WHERE x.tag_model IS NOT DISTINCT FROM k.tag_model AND x.days >= k.days) AS n_at_risk
  FROM k WHERE NOT still_out GROUP BY ALL
)
SELECT *, (SELECT product(1 - n_returned / n_at_risk) FROM c x WHERE x.tag_model IS NOT DISTINCT FROM c.tag_model AND x.days <= c.days) AS share_out FROM c
"""

FIELD_TRIPS_SQL = """
WITH RECURSIVE b AS (SELECT DISTINCT * FROM banding WHERE handling_date IS NOT NULL AND colony <> ''),
starts AS (
  SELECT DISTINCT colony, handling_date AS first_day FROM b
  WHERE NOT EXISTS (FROM b x WHERE x.colony = b.colony AND x.handling_date < b.handling_date AND x.handling_date >= b.handling_date - 3)
)
SELECT b.colony, first_day, max(handling_date) AS last_day, count(DISTINCT handling_date) AS n_days, count(*) AS n_handlings,
       count(DISTINCT band_number) FILTER (band_number NOT IN ('', '9999-99999')) AS n_birds,
       coalesce(list_sort(list(DISTINCT bander) FILTER (bander <> '')), []) AS banders
FROM b ASOF JOIN starts s ON b.colony = s.colony AND b.handling_date >= s.first_day GROUP BY ALL
"""

IMPLAUSIBLE_MEASUREMENTS_SQL = f"""
WITH b AS (
  SELECT nullif(band_number, '') AS band_number, {_CODE} AS code, age_class, handling_date, mass_g, wing_mm
  FROM (SELECT DISTINCT * FROM banding WHERE mass_g IS NOT NULL AND wing_mm IS NOT NULL) WHERE age_class <> '' AND code <> ''
),
x AS (SELECT *, mass_g - median(mass_g) OVER g AS x, wing_mm - median(wing_mm) OVER g AS y FROM b WINDOW g AS (PARTITION BY code, age_class)),
s AS (SELECT *, median(abs(x)) OVER g AS mx, median(abs(y)) OVER g AS my, avg(sign(x) * sign(y)) OVER g AS q FROM x WINDOW g AS (PARTITION BY code, age_class)),
d AS (SELECT *, x / (1.4826 * mx) AS a, y / (1.4826 * my) AS b, sin(q * pi() / 2) AS r FROM s WHERE mx > 0 AND my > 0 AND abs(q) < 1)
SELECT band_number, code AS species, age_class, handling_date, mass_g, wing_mm, sqrt((a * a - 2 * r * a * b + b * b) / (1 - r * r)) AS distance
FROM d WHERE distance > 3.717
"""
