"""Jobs that build and audit the survey star schema.

The dimensions are numbered in grain order with range-partitioned dense keys
(no single-task window), and the fact swaps each cleaned row's natural
attributes for four keys through null-safe equi-joins. Dimensions below the
session's broadcast limit are broadcast; larger ones fall back to a shuffle
join on the full grain, where adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecard.operators.joins import broadcast_if_small, null_safe_join
from scorecard.operators.keys import extend_keys, with_surrogate_key
from scorecard.operators.star import (
    STAR_JOIN_COLUMNS,
    StarSchema,
    build_star_schema,
    check_keys,
)
from scorecard.plans.common import (
    CLEAN_ROWS_CTE,
    FACT_SELECT_COLUMNS,
    STAR_CTES,
    STAR_SCHEMA_CTES,
    cleaned_rows,
    keyed_rows_sql,
    output_dir,
    star_schema,
    survey_rows,
)
from scorecard.schema import COUNTRY_NAME, FACT_COLUMNS, GEOGRAPHY_GRAIN, HOSPITAL_GRAIN, MEASURE_GRAIN, SURVEY_GRAIN
from scorecard.sources.tables import read_table, write_table

# Rows received before this instant form the first load of an incremental build.
INCREMENTAL_CUTOFF = "2018-01-01 00:00:00"


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geography dimension: distinct state, city and padded ZIP, dense ``country_id``."""
    return star_schema(spark, data_dir).geography


def dim_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospital dimension on its full grain, campuses of one provider kept apart."""
    return star_schema(spark, data_dir).hospital


def dim_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure dimension: distinct code and parsed reporting period."""
    return star_schema(spark, data_dir).measure


def dim_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey dimension: distinct question, answer and star-rating footnote."""
    return star_schema(spark, data_dir).survey


def fact_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact: one row per cleaned row with its four keys and typed values."""
    return star_schema(spark, data_dir).fact()


def fact_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact with the survey dimension matched by plain equality (NULL footnotes drop)."""
    return star_schema(spark, data_dir).fact(survey_match="strict")


def fact_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows that report a response rate."""
    return fact_survey(spark, data_dir).filter(F.col("survey_response_rate_percent").isNotNull())


def fact_question_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact with the survey matched on question and answer only, fanning out over footnotes."""
    return star_schema(spark, data_dir).fact(survey_match="question_answer")


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact joined back to its four dimensions for reporting."""
    return star_schema(spark, data_dir).keyed_rows().select(*STAR_JOIN_COLUMNS)


def inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact row with the state, city and ZIP code of its geography."""
    return star_schema(spark, data_dir).keyed_rows().select(*FACT_COLUMNS, *GEOGRAPHY_GRAIN)


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider numbers with a dense key in code-point order."""
    providers = survey_rows(spark, data_dir).select("provider_id").distinct()
    return with_surrogate_key(providers, ["provider_id"], "provider_key")


def key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate keys, orphan keys and shared provider numbers of the star schema."""
    star = star_schema(spark, data_dir)
    return check_keys(star.geography, star.hospital, star.measure, star.survey, star.fact())


def assert_fact_keys_found(spark: SparkSession, paths: dict[str, str]) -> None:
    """Fail when a stored fact key is NULL or missing from its stored dimension."""
    t = {name: read_table(spark, p) for name, p in paths.items()}
    audit = check_keys(t["dim_geography"], t["dim_hospital"], t["dim_measure"], t["dim_survey"], t["fact_survey"])
    bad = audit.filter(F.col("violations") > 0).filter(F.col("check") != "dim_hospital shared provider_id")
    failures = bad.collect()
    if failures:
        raise AssertionError(f"star schema keys do not hold: {[(r.check, r.violations) for r in failures]}")


def star_schema_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the four dimensions and the fact; return the stored fact.

    The dimensions are written first and read back, so the fact join uses the
    stored (and counted) tables rather than recomputing them.
    """
    out = output_dir(spark, "star_schema", out_dir)
    built = build_star_schema(cleaned_rows(spark, data_dir))
    dims = {
        "dim_geography": built.geography,
        "dim_hospital": built.hospital,
        "dim_measure": built.measure,
        "dim_survey": built.survey,
    }
    paths = {name: write_table(df, f"{out}/{name}") for name, df in dims.items()}
    stored = StarSchema(
        clean=built.clean,
        geography=read_table(spark, paths["dim_geography"]),
        hospital=read_table(spark, paths["dim_hospital"]),
        measure=read_table(spark, paths["dim_measure"]),
        survey=read_table(spark, paths["dim_survey"]),
    )
    paths["fact_survey"] = write_table(stored.fact(), f"{out}/fact_survey")
    assert_fact_keys_found(spark, paths)
    return read_table(spark, paths["fact_survey"])


def _split_loads(clean: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    before = F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz")
    return clean.filter(before), clean.filter(~before)


class ExtendedStarSchema(StarSchema):
    """The dimensions of a first load, extended with the grains of all rows, each on first use.

    Grains of the first load keep their ids; those first seen later are numbered
    after them in grain order.
    """

    def __init__(self, clean: DataFrame, first: StarSchema) -> None:
        super().__init__(clean)
        self.first = first
        self.natural = clean.withColumnsRenamed({"measure_id": "source_measure_id", "question": "survey_question"})

    @cached_property
    def geography(self) -> DataFrame:
        grown = extend_keys(self.first.geography, self.clean, GEOGRAPHY_GRAIN, "country_id")
        grown = grown.select("country_id", F.lit(COUNTRY_NAME).alias("country_name"), *GEOGRAPHY_GRAIN)
        return broadcast_if_small(grown.checkpoint())

    @cached_property
    def hospital(self) -> DataFrame:
        # The first load's geography ids are unchanged, so comparing hospitals by the extended id is the same.
        sites = self.clean.select("provider_id", "hospital_name", "city", "location", "state", "zip_code").distinct()
        places = self.geography.select("country_id", *GEOGRAPHY_GRAIN)
        located = null_safe_join(sites, places, GEOGRAPHY_GRAIN, broadcast_right=False)
        grown = extend_keys(self.first.hospital, located.select(*HOSPITAL_GRAIN), HOSPITAL_GRAIN, "hospital_id")
        columns = ["hospital_id", "country_id", "provider_id", "hospital_name", "city", "location"]
        return broadcast_if_small(grown.select(*columns).checkpoint())

    @cached_property
    def measure(self) -> DataFrame:
        return broadcast_if_small(extend_keys(self.first.measure, self.natural, MEASURE_GRAIN, "measure_id").checkpoint())

    @cached_property
    def survey(self) -> DataFrame:
        return broadcast_if_small(extend_keys(self.first.survey, self.natural, SURVEY_GRAIN, "survey_id").checkpoint())


def dimension_key_extend(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Extend the geography and hospital dimensions with a later load, keeping every id."""
    out = output_dir(spark, "dimension_key_extend", out_dir)
    clean = cleaned_rows(spark, data_dir)
    first_rows, _ = _split_loads(clean, INCREMENTAL_CUTOFF)
    extended = ExtendedStarSchema(clean, build_star_schema(first_rows))
    write_table(extended.geography, f"{out}/dim_geography")
    return read_table(spark, write_table(extended.hospital, f"{out}/dim_hospital"))


def fact_incremental_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the first part of the fact, then append rows received later with extended keys.

    Returns the appended rows. The first load's fact rows are written with
    first-load keys, which the extension leaves unchanged.
    """
    out = output_dir(spark, "fact_incremental_load", out_dir)
    clean = cleaned_rows(spark, data_dir)
    first_rows, later_rows = _split_loads(clean, INCREMENTAL_CUTOFF)
    first = build_star_schema(first_rows)
    fact_path = write_table(first.fact(), f"{out}/fact_survey")
    extended = ExtendedStarSchema(clean, first)
    for name, df in [
        ("dim_geography", extended.geography),
        ("dim_hospital", extended.hospital),
        ("dim_measure", extended.measure),
        ("dim_survey", extended.survey),
    ]:
        write_table(df, f"{out}/{name}")
    batch = write_table(extended.fact(later_rows), f"{out}/fact_batch")
    new_rows = read_table(spark, batch)
    write_table(new_rows, fact_path, mode="append", schema=read_table(spark, fact_path).schema)
    return new_rows


# --- SQL statements of the results -----------------------------------------

DIM_GEOGRAPHY_SQL = f"WITH {CLEAN_ROWS_CTE},\n    {STAR_SCHEMA_CTES}\nSELECT * FROM dim_geography"
DIM_HOSPITAL_SQL = f"WITH {CLEAN_ROWS_CTE},\n    {STAR_SCHEMA_CTES}\nSELECT * FROM dim_hospital"
DIM_MEASURE_SQL = f"WITH {CLEAN_ROWS_CTE},\n    {STAR_SCHEMA_CTES}\nSELECT * FROM dim_measure"
DIM_SURVEY_SQL = f"WITH {CLEAN_ROWS_CTE},\n    {STAR_SCHEMA_CTES}\nSELECT * FROM dim_survey"
FACT_SURVEY_SQL = f"WITH {STAR_CTES}\nSELECT * FROM fact_survey"
FACT_STRICT_SQL = (
    f"WITH {CLEAN_ROWS_CTE},\n    {STAR_SCHEMA_CTES}\n"
    f"SELECT {FACT_SELECT_COLUMNS} FROM {keyed_rows_sql(survey_on='strict')}"
)
FACT_AVAILABLE_SQL = f"WITH {STAR_CTES}\nSELECT * FROM fact_survey WHERE survey_response_rate_percent IS NOT NULL"
FACT_QUESTION_MATCH_SQL = (
    f"WITH {CLEAN_ROWS_CTE},\n    {STAR_SCHEMA_CTES}\n"
    f"SELECT {FACT_SELECT_COLUMNS} FROM {keyed_rows_sql(survey_on='question_answer')}"
)
STAR_JOIN_SQL = f"WITH {STAR_CTES}\nSELECT * FROM star_join"
INNER_JOIN_SQL = (
    f"WITH {STAR_CTES}\nSELECT f.*, g.state, g.city, g.zip_code "
    "FROM fact_survey f JOIN dim_geography g ON f.country_id = g.country_id"
)
SURROGATE_KEYS_SQL = """SELECT CAST(row_number() OVER (ORDER BY provider_id ASC NULLS FIRST) AS BIGINT) AS provider_key,
       provider_id
FROM (SELECT DISTINCT provider_id FROM survey_rows)"""
KEY_INTEGRITY_SQL = f"""WITH {STAR_CTES},
    dup AS (
      SELECT 'dim_geography duplicate key' AS "check", (SELECT count(*) FROM (SELECT country_id FROM dim_geography GROUP BY 1 HAVING count(*) > 1)) AS v
      UNION ALL SELECT 'dim_hospital duplicate key', (SELECT count(*) FROM (SELECT hospital_id FROM dim_hospital GROUP BY 1 HAVING count(*) > 1))
      UNION ALL SELECT 'dim_measure duplicate key', (SELECT count(*) FROM (SELECT measure_id FROM dim_measure GROUP BY 1 HAVING count(*) > 1))
      UNION ALL SELECT 'dim_survey duplicate key', (SELECT count(*) FROM (SELECT survey_id FROM dim_survey GROUP BY 1 HAVING count(*) > 1))
      UNION ALL SELECT 'fact orphan country_id', (SELECT count(*) FROM fact_survey WHERE country_id IS NULL OR country_id NOT IN (SELECT country_id FROM dim_geography))
      UNION ALL SELECT 'fact orphan hospital_id', (SELECT count(*) FROM fact_survey WHERE hospital_id IS NULL OR hospital_id NOT IN (SELECT hospital_id FROM dim_hospital))
      UNION ALL SELECT 'fact orphan measure_id', (SELECT count(*) FROM fact_survey WHERE measure_id IS NULL OR measure_id NOT IN (SELECT measure_id FROM dim_measure))
      UNION ALL SELECT 'fact orphan survey_id', (SELECT count(*) FROM fact_survey WHERE survey_id IS NULL OR survey_id NOT IN (SELECT survey_id FROM dim_survey))
      UNION ALL SELECT 'dim_hospital orphan country_id', (SELECT count(*) FROM dim_hospital WHERE country_id IS NULL OR country_id NOT IN (SELECT country_id FROM dim_geography))
      UNION ALL SELECT 'dim_hospital shared provider_id', (SELECT count(*) FROM (SELECT provider_id FROM dim_hospital WHERE provider_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT hospital_id) > 1)))
SELECT "check", CAST(v AS BIGINT) AS violations FROM dup"""
STAR_SCHEMA_BUILD_SQL = FACT_SURVEY_SQL

_FIRST_LOAD = f"survey_clean_first AS (SELECT * FROM survey_clean WHERE received_at < TIMESTAMP '{INCREMENTAL_CUTOFF}')"


def _extension_sql(first: str, table_all: str, grain: list[str], key: str, select_grain: str) -> str:
    """SQL: ``first`` dimension extended by grains of ``table_all`` not in it."""
    asc = ", ".join(f"{c} ASC NULLS FIRST" for c in grain)
    match = " AND ".join(f"n.{c} IS NOT DISTINCT FROM f.{c}" for c in grain)
    return f"""SELECT {key}, {', '.join(grain)} FROM {first}
      UNION ALL
      SELECT (SELECT count(*) FROM {first}) + CAST(row_number() OVER (ORDER BY {asc}) AS BIGINT) AS {key}, {', '.join(grain)}
      FROM (SELECT DISTINCT {select_grain} FROM {table_all}) n
      WHERE NOT EXISTS (SELECT 1 FROM {first} f WHERE {match})"""


_EXTENDED_CTES = f"""{CLEAN_ROWS_CTE},
    {_FIRST_LOAD},
    {STAR_SCHEMA_CTES},
    {STAR_SCHEMA_CTES.replace('dim_geography', 'dim_geography_f').replace('hospital_sites', 'hospital_sites_f').replace('dim_hospital', 'dim_hospital_f').replace('dim_measure', 'dim_measure_f').replace('dim_survey', 'dim_survey_f').replace('FROM survey_clean', 'FROM survey_clean_first')},
    geo_x AS ({_extension_sql('dim_geography_f', 'survey_clean', ['state', 'city', 'zip_code'], 'country_id', 'state, city, zip_code')}),
    sites_x AS (
      SELECT DISTINCT c.provider_id, c.hospital_name, c.city, c.location, g.country_id
      FROM survey_clean c JOIN geo_x g ON c.state IS NOT DISTINCT FROM g.state
        AND c.city IS NOT DISTINCT FROM g.city AND c.zip_code IS NOT DISTINCT FROM g.zip_code),
    hosp_x AS ({_extension_sql('dim_hospital_f', 'sites_x', ['provider_id', 'hospital_name', 'city', 'location', 'country_id'], 'hospital_id', 'provider_id, hospital_name, city, location, country_id')}),
    meas_x AS ({_extension_sql('dim_measure_f', '(SELECT measure_id AS source_measure_id, measure_start_date, measure_end_date FROM survey_clean)', ['source_measure_id', 'measure_start_date', 'measure_end_date'], 'measure_id', 'source_measure_id, measure_start_date, measure_end_date')}),
    surv_x AS ({_extension_sql('dim_survey_f', '(SELECT question AS survey_question, answer_description, patient_survey_star_rating_footnote FROM survey_clean)', ['survey_question', 'answer_description', 'patient_survey_star_rating_footnote'], 'survey_id', 'survey_question, answer_description, patient_survey_star_rating_footnote')})"""

DIMENSION_KEY_EXTEND_SQL = f"""WITH {_EXTENDED_CTES}
SELECT hospital_id, country_id, provider_id, hospital_name, city, location FROM hosp_x"""

FACT_INCREMENTAL_LOAD_SQL = f"""WITH {_EXTENDED_CTES},
    later AS (SELECT * FROM survey_clean WHERE received_at >= TIMESTAMP '{INCREMENTAL_CUTOFF}')
SELECT {FACT_SELECT_COLUMNS}
FROM {keyed_rows_sql(clean='later').replace('dim_geography g', 'geo_x g').replace('dim_hospital h', 'hosp_x h').replace('dim_measure m', 'meas_x m').replace('FROM dim_survey', 'FROM surv_x')}"""
