"""Join-based updates of the fact and the measure dimension.

Stored tables are immutable, so each update returns a new DataFrame with the
target's row count. Sources are first reduced to one row per key, chosen by
a total order (earliest receipt, then smallest value), which makes the
result independent of partitioning and arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecard.operators.clean import replace_with_empty
from scorecard.operators.joins import null_safe_join
from scorecard.operators.star import StarSchema, by_hospital
from scorecard.operators.updates import first_by_key, stored_side, update_from
from scorecard.plans.common import star_schema, with_star
from scorecard.schema import FACT_COLUMNS, MEASURE_GRAIN

RATE = "survey_response_rate_percent"
DERIVED_RATE = "survey_response_rate_float"


def _target(star: StarSchema) -> DataFrame:
    """The fact with its derived rate, next to the natural attributes of its rows."""
    return star.keyed_rows().withColumn(DERIVED_RATE, F.col(RATE))


def _with_provider_rate(spark: SparkSession, data_dir: str, when: str) -> DataFrame:
    """The fact's derived rate updated from the first valid rate of each row's provider number."""
    star = star_schema(spark, data_dir)
    first = first_by_key(star.clean, ["provider_id"], RATE, ["received_at"], out="_rate")
    return update_from(_target(star), first, ["provider_id"], DERIVED_RATE, "_rate", when).select(*FACT_COLUMNS, DERIVED_RATE)


def backfill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill only NULL derived rates from the provider's first valid raw rate."""
    return _with_provider_rate(spark, data_dir, "null")


def update_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the derived rate where the provider has a valid raw rate."""
    return _with_provider_rate(spark, data_dir, "matched")


def add_drop_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the fact's derived rate and add it back empty; what it held is never worked out."""
    return replace_with_empty(_target(star_schema(spark, data_dir)), DERIVED_RATE, "double").select(*FACT_COLUMNS, DERIVED_RATE)


def backfill_via_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill NULL fact rates from raw rows with the same ZIP, hospital name, measure code and question.

    These are the attributes that a fact row's four keys stand for. Plain
    equality: a NULL among them matches nothing. Only rows without a rate are looked
    up, and only in raw rows of hospitals that have such rows.
    """
    star = star_schema(spark, data_dir)
    natural = {"zip_code": "zip_code", "hospital_name": "hospital_name", "measure_id": "source_measure_id", "question": "survey_question"}
    site = ["zip_code", "hospital_name"]
    lacking = stored_side(star.clean.filter(F.col(RATE).isNull()).select(*site).distinct())
    candidates = first_by_key(star.clean.join(lacking, site, "left_semi"), list(natural), RATE, ["received_at"], out="_rate")
    rows = star.keyed_rows()
    filled = update_from(rows.filter(F.col(RATE).isNull()), candidates.withColumnsRenamed(natural), list(natural.values()), RATE, "_rate", "null")
    return rows.filter(F.col(RATE).isNotNull()).unionByName(filled).select(*FACT_COLUMNS)


def _per_measure(star: StarSchema, values: DataFrame) -> DataFrame:
    """The measure dimension with the ``_rate`` that ``values`` has for each natural measure."""
    joined = null_safe_join(star.measure, values, MEASURE_GRAIN, "left")
    return joined.select(*star.measure.columns, F.col("_rate").alias(DERIVED_RATE))


def text_start(column: str) -> F.Column:
    """The first seven bytes of a text as a number that sorts like them; -1 for NULL.

    Hash tables can keep the least number per group, but not the least text.
    """
    head = F.rpad(F.hex(F.substring(F.col(column).cast("binary"), 1, 7)), 14, "0")
    return F.coalesce(F.conv(head, 16, 10).cast("bigint"), F.lit(-1))


def dim_enrich_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each measure with the rate of its fact row of smallest hospital id (then rate).

    Hospital ids follow the provider numbers, so only rows whose provider number
    begins like their measure's first one can hold that id. Just these are reduced to
    one rate per measure and hospital, whose ids are then looked up.
    """
    star = star_schema(spark, data_dir)
    rated = by_hospital(star.clean).filter(F.col(RATE).isNotNull()).withColumn("_start", text_start("provider_id"))
    first = rated.groupBy(*MEASURE_GRAIN).agg(F.min("_start").alias("_first"))
    rated = null_safe_join(rated, first, MEASURE_GRAIN).filter("_start = _first")
    smallest = star.with_hospital_ids(rated.groupBy(*MEASURE_GRAIN, "hospital_id").agg(F.min(RATE).alias(RATE)))
    return _per_measure(star, first_by_key(smallest, MEASURE_GRAIN, RATE, ["hospital_id"], out="_rate"))


def dim_enrich_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each measure with the mean fact rate of its rows, which needs no ids."""
    star = star_schema(spark, data_dir)
    return _per_measure(star, by_hospital(star.clean).groupBy(*MEASURE_GRAIN).agg(F.avg(RATE).alias("_rate")))


# --- SQL statements of the results -----------------------------------------

_PROVIDER_FIRST = """provider_first AS (
      SELECT provider_id, arg_min(survey_response_rate_percent, (received_at, survey_response_rate_percent)) AS rate
      FROM survey_clean WHERE survey_response_rate_percent IS NOT NULL GROUP BY provider_id),
    hospital_rate AS (
      SELECT h.hospital_id, p.rate FROM dim_hospital h JOIN provider_first p ON h.provider_id = p.provider_id)"""
BACKFILL_NULLS_SQL = with_star(
    f""", {_PROVIDER_FIRST}
SELECT f.*, coalesce(f.survey_response_rate_percent, r.rate) AS survey_response_rate_float
FROM fact_survey f LEFT JOIN hospital_rate r ON f.hospital_id = r.hospital_id"""
).replace("s.survey_id)\n,", "s.survey_id),", 1)
UPDATE_MATCHED_SQL = with_star(
    f""", {_PROVIDER_FIRST}
SELECT f.*, CASE WHEN r.hospital_id IS NOT NULL THEN r.rate ELSE f.survey_response_rate_percent END AS survey_response_rate_float
FROM fact_survey f LEFT JOIN hospital_rate r ON f.hospital_id = r.hospital_id"""
).replace("s.survey_id)\n,", "s.survey_id),", 1)
ADD_DROP_COLUMN_SQL = with_star("SELECT *, CAST(NULL AS DOUBLE) AS survey_response_rate_float FROM fact_survey")
BACKFILL_VIA_DIMS_SQL = with_star(
    """, cand AS (
      SELECT zip_code, hospital_name, measure_id AS source_measure_id, question AS survey_question,
             arg_min(survey_response_rate_percent, (received_at, survey_response_rate_percent)) AS rate
      FROM survey_clean WHERE survey_response_rate_percent IS NOT NULL AND zip_code IS NOT NULL
      GROUP BY ALL)
SELECT f.country_id, f.hospital_id, f.measure_id, f.survey_id, f.number_of_completed_surveys,
       coalesce(f.survey_response_rate_percent, c.rate) AS survey_response_rate_percent,
       f.linear_mean_value, f.answer_percent, f.patient_survey_star_rating,
       f.number_of_completed_surveys_footnote, f.survey_response_rate_percent_footnote
FROM fact_survey f
JOIN dim_geography g ON f.country_id = g.country_id
JOIN dim_hospital h ON f.hospital_id = h.hospital_id
JOIN dim_measure m ON f.measure_id = m.measure_id
JOIN dim_survey s ON f.survey_id = s.survey_id
LEFT JOIN cand c ON c.zip_code = g.zip_code AND c.hospital_name = h.hospital_name
  AND c.source_measure_id = m.source_measure_id AND c.survey_question = s.survey_question"""
).replace("s.survey_id)\n,", "s.survey_id),", 1)
DIM_ENRICH_FIRST_SQL = with_star(
    """, firsts AS (
      SELECT measure_id, arg_min(survey_response_rate_percent, (hospital_id, survey_response_rate_percent)) AS rate
      FROM fact_survey WHERE survey_response_rate_percent IS NOT NULL GROUP BY measure_id)
SELECT m.*, r.rate AS survey_response_rate_float FROM dim_measure m LEFT JOIN firsts r ON m.measure_id = r.measure_id"""
).replace("s.survey_id)\n,", "s.survey_id),", 1)
DIM_ENRICH_AVG_SQL = with_star(
    """, means AS (SELECT measure_id, avg(survey_response_rate_percent) AS rate FROM fact_survey GROUP BY measure_id)
SELECT m.*, r.rate AS survey_response_rate_float FROM dim_measure m LEFT JOIN means r ON m.measure_id = r.measure_id"""
).replace("s.survey_id)\n,", "s.survey_id),", 1)
