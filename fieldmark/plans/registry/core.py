"""Registry outputs: the core bird table and the logger retrieval list.

Data flow (one shuffle of the large banding log, everything else per band):

    banding --agg per band--> sample flags --+
    tagging --agg per band--> logger facts --+--> bird facts (per band x lab result)
    sex_results (per band) ------------------+            |
    banding identity columns ----------------- join on band (null-safe) --> core table

Per-band aggregates are combined map-side before their shuffle, so a ring that
holds a large share of all handlings (the unreadable-ring placeholder, or rows
without a ring) is reduced to one row per task before it moves. The final join
streams banding against one facts row per band and lab result; adaptive
execution splits a hot band's partition across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldmark.functions.text import blank_to_null, is_blank
from fieldmark.operators.clean import blanks_to_null, tag_quarantine
from fieldmark.operators.timeline import any_match

BAND = "band_number"
IDENTITY = ["species", BAND, "prefix", "suffix"]
FLAG_COLS = ["blood_collected", "feather_collected", "fta_test"]
TAG_COLS = ["tagged", "n_tags", "tag_retrieval_needed"]
CORE_COLUMNS = ["species", BAND, "prefix", "suffix", "sex", *FLAG_COLS, *TAG_COLS]
DEPLOYMENT_COLS = [
    "burrow_id",
    "bird_field_id",
    "tag_id",
    "tag_model",
    "time_utc_deploy",
    "time_local_deploy",
    "time_local_retrieve",
    "data_downloaded",
]
RETRIEVAL_COLUMNS = [
    "species",
    BAND,
    "prefix",
    "suffix",
    "burrow_id",
    "bird_field_id",
    "sex",
    "tag_id",
    "tag_model",
    "time_utc_deploy",
    "time_local_deploy",
    "time_local_retrieve",
    "data_downloaded",
    *FLAG_COLS,
    *TAG_COLS,
]


# ---------------------------------------------------------------- ingest

def banding_with_reason(banding: DataFrame) -> DataFrame:
    """Banding rows with every blank text as null and a ``quarantine_reason``
    (null band or blank band) for rows that cannot be keyed."""
    return blanks_to_null(tag_quarantine(banding, BAND))


def banding_ingest(banding: DataFrame) -> DataFrame:
    """Clean handling table: rows with a band, every ``''`` as null, text otherwise as written."""
    return blanks_to_null(banding.where(~is_blank(BAND)))


def tagging_with_reason(tagging: DataFrame) -> DataFrame:
    """Deployments keyed by ``band_number``, blanks as null, with a ``quarantine_reason``."""
    renamed = tagging.withColumnRenamed("band", BAND)
    return blanks_to_null(tag_quarantine(renamed, BAND))


def tagging_ingest(tagging: DataFrame) -> DataFrame:
    """Clean deployment table keyed by ``band_number``; rows without a band are left out."""
    return blanks_to_null(tagging.withColumnRenamed("band", BAND).where(~is_blank(BAND)))


# ---------------------------------------------------------------- per-band facts

def is_open(retrieve_time: str = "time_local_retrieve") -> Column:
    """A deployment is still out when its retrieval time is null or blank.

    ``L`` (lost), ``N`` (probably retrieved) and any other text close it.
    """
    return is_blank(retrieve_time)


def sample_summary(banding: DataFrame) -> DataFrame:
    """Per band (blank as null; null-band rows form one group): blood, feather and
    FTA flags. Only exactly ``Y`` / ``FTA`` count; a flag is false, never null."""
    b = banding.select(
        blank_to_null(BAND).alias(BAND),
        "blood_sample_taken",
        "feather_sample_taken",
        "tests_performed_desc",
    )
    return b.groupBy(BAND).agg(
        any_match(F.col("blood_sample_taken") == "Y").alias("blood_collected"),
        any_match(F.col("feather_sample_taken") == "Y").alias("feather_collected"),
        any_match(F.col("tests_performed_desc") == "FTA").alias("fta_test"),
    )


def logger_facts(tagging: DataFrame) -> DataFrame:
    """Per band of the deployment log (blank as null; null bands one group):
    tagged (always true), distinct non-blank tag ids, and whether one is still out."""
    t = tagging.select(
        blank_to_null("band").alias(BAND),
        blank_to_null("tag_id").alias("tag_id"),
        is_open().alias("__open"),
    )
    return t.groupBy(BAND).agg(
        F.lit(True).alias("tagged"),
        F.count_distinct("tag_id").alias("n_tags"),
        F.bool_or("__open").alias("tag_retrieval_needed"),
    )


def tag_summary(tagging: DataFrame) -> DataFrame:
    """Per tagged band: tagged flag and the number of distinct loggers carried."""
    return logger_facts(tagging).select(BAND, "tagged", "n_tags")


def tag_status(tagging: DataFrame) -> DataFrame:
    """Per tagged band: whether any of its loggers is still out."""
    t = tagging.select(blank_to_null("band").alias(BAND), is_open().alias("__open"))
    return t.groupBy(BAND).agg(F.bool_or("__open").alias("tag_retrieval_needed"))


def lab_sexes(sex_results: DataFrame, distinct: bool = False) -> DataFrame:
    """(band_number, sex) per laboratory result with a band; blank text as null."""
    s = sex_results.select(blank_to_null(BAND).alias(BAND), blank_to_null("sex").alias("sex")).where(
        F.col(BAND).isNotNull()
    )
    return s.distinct() if distinct else s


def bird_facts(banding: DataFrame, sex_results: DataFrame, tagging: DataFrame, distinct: bool = False) -> DataFrame:
    """One row per band of banding and lab result of that band (one row if none):
    lab sex, sample flags and logger facts. Logger and sex columns are null for
    the null-band group, which matches nothing."""
    flags = sample_summary(banding)
    tags = logger_facts(tagging).where(F.col(BAND).isNotNull())
    sexes = lab_sexes(sex_results, distinct=distinct)
    return flags.join(tags, BAND, "left").join(sexes, BAND, "left")


def identities(banding: DataFrame, distinct: bool = False) -> DataFrame:
    ids = banding.select(*[blank_to_null(c).alias(c) for c in IDENTITY])
    return ids.distinct() if distinct else ids


def join_on_band(left: DataFrame, right: DataFrame, null_safe: bool) -> DataFrame:
    """Inner join whose sides are both shuffled for it, so that a hot band can be split among tasks.

    A side already arranged by the plain band would keep that order and could
    not be split; a key of another form (here a struct) asks for a new one.
    """
    r = right.withColumnRenamed(BAND, "__band")
    key = lambda band: F.struct(band.alias("band"))
    cond = left[BAND].eqNullSafe(r["__band"]) if null_safe else key(left[BAND]) == key(r["__band"])
    return left.join(r, cond, "inner").drop("__band")


def resolve_sex(banding: DataFrame, sex_results: DataFrame) -> DataFrame:
    """Banding handlings with the field sex replaced by the laboratory result.

    One row per handling and lab result of its band (one row if none); a null
    band matches nothing. Blank text is null. The few results of each task's bands
    are held in memory, so that the wide handling rows need not be sorted.
    """
    hand = blanks_to_null(banding.drop("sex"))
    return hand.join(lab_sexes(sex_results).hint("shuffle_hash"), BAND, "left").select(*[c for c in banding.columns if c != "sex"], "sex")


def core_bird_table(banding: DataFrame, sex_results: DataFrame, tagging: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """Registry output 1: every handling with the bird's lab sex, sample flags and logger summary.

    Rows repeat per handling and per lab result of the band. ``tagged``,
    ``n_tags`` and ``tag_retrieval_needed`` are null for birds never tagged.
    ``facts`` may be a stored :func:`bird_facts` table to build several outputs from.
    """
    facts = facts if facts is not None else bird_facts(banding, sex_results, tagging)
    return join_on_band(identities(banding), facts, null_safe=True).select(*CORE_COLUMNS)


def core_bird_table_distinct(banding: DataFrame, sex_results: DataFrame, tagging: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """The core bird table without repeated rows.

    De-duplicates the inputs before the join (distinct identities x distinct lab
    sexes per band), which equals de-duplicating the output but never builds the
    repeated rows.
    """
    facts = facts.distinct() if facts is not None else bird_facts(banding, sex_results, tagging, distinct=True)
    return join_on_band(identities(banding, distinct=True), facts, null_safe=True).select(*CORE_COLUMNS)


def open_deployments(tagging: DataFrame, distinct: bool = False) -> DataFrame:
    """Deployments still out with a band, as (band_number, deployment columns), blanks as null."""
    t = tagging.where(is_open() & ~is_blank("band")).select(
        F.col("band").alias(BAND), *[blank_to_null(c).alias(c) for c in DEPLOYMENT_COLS]
    )
    return t.distinct() if distinct else t


def tags_to_retrieve(banding: DataFrame, sex_results: DataFrame, tagging: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """Registry output 2: each handling row of a bird paired with each of its open deployments.

    Open deployments are filtered before pairing, and the per-band side (facts x
    open deployments) is built before the large banding log is joined once.
    Deployments on rings absent from banding never appear.
    """
    facts = facts if facts is not None else bird_facts(banding, sex_results, tagging)
    facts = facts.where(F.col(BAND).isNotNull())
    per_band = facts.join(open_deployments(tagging), BAND, "inner")
    ids = identities(banding).where(F.col(BAND).isNotNull())
    return join_on_band(ids, per_band, null_safe=False).select(*RETRIEVAL_COLUMNS)


def tags_to_retrieve_distinct(banding: DataFrame, sex_results: DataFrame, tagging: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """The retrieval list without repeated rows, sorted by band number."""
    facts = facts.distinct() if facts is not None else bird_facts(banding, sex_results, tagging, distinct=True)
    facts = facts.where(F.col(BAND).isNotNull())
    per_band = facts.join(open_deployments(tagging, distinct=True), BAND, "inner")
    ids = identities(banding, distinct=True).where(F.col(BAND).isNotNull())
    return join_on_band(ids, per_band, null_safe=False).select(*RETRIEVAL_COLUMNS).orderBy(F.col(BAND).asc_nulls_last())
