"""Profiles of the survey data: counts, domains, means and key overlaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecard.operators import profile
from scorecard.operators.joins import null_safe_join
from scorecard.operators.star import by_hospital
from scorecard.plans.common import cleaned_rows, star_schema, survey_rows, with_star
from scorecard.schema import MEASURE_GRAIN
from scorecard.sources.tables import read_input


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per raw star-rating value and footnote, NULL included."""
    rows = survey_rows(spark, data_dir)
    return profile.value_counts(rows, ["patient_survey_star_rating", "patient_survey_star_rating_footnote"])


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean response rate over all cleaned rows; sentinels are missing, not zero."""
    return cleaned_rows(spark, data_dir).agg(F.avg("survey_response_rate_percent").alias("avg_response_rate"))


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean response rate per measure of the measure dimension."""
    star = star_schema(spark, data_dir)
    rows = star.clean.withColumnRenamed("measure_id", "source_measure_id")
    means = (
        rows.filter(F.col("survey_response_rate_percent").isNotNull())
        .groupBy(*MEASURE_GRAIN)
        .agg(F.avg("survey_response_rate_percent").alias("avg_response_rate"))
    )
    return null_safe_join(means, star.measure, MEASURE_GRAIN, broadcast_right=False).select("measure_id", "avg_response_rate")


def distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct response rates in the fact."""
    return cleaned_rows(spark, data_dir).agg(F.count_distinct("survey_response_rate_percent").alias("n_distinct"))


def distinct_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct response rates per hospital: one value means the hospital determines it."""
    star = star_schema(spark, data_dir)
    counted = profile.distinct_per_group(by_hospital(star.clean), ["hospital_id"], "survey_response_rate_percent")
    return star.with_hospital_ids(counted)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, non-null count, minimum and maximum of the fact's response rate."""
    return profile.column_profile(cleaned_rows(spark, data_dir), "survey_response_rate_percent")


def approx_distinct_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct hospitals and provider numbers per state, from mergeable sketches."""
    rows = by_hospital(cleaned_rows(spark, data_dir))
    return profile.approx_distinct_per_group(
        rows, ["state"], {"approx_hospitals": "hospital_id", "approx_providers": "provider_id"}
    )


def unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider numbers reporting surveys but absent from the provider registry."""
    registry = read_input(spark, data_dir, "provider_registry")
    return profile.unmatched_keys(survey_rows(spark, data_dir), registry, "provider_id")


def matched_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey rows whose provider is in the registry, and all survey rows."""
    registry = read_input(spark, data_dir, "provider_registry")
    return profile.matched_count(survey_rows(spark, data_dir), registry, "provider_id")


def exists_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospitals with at least one reported star rating."""
    star = star_schema(spark, data_dir)
    rated = by_hospital(star.clean).filter(F.col("patient_survey_star_rating").isNotNull())
    return star.hospital.join(star.with_hospital_ids(rated.select("hospital_id").distinct()), "hospital_id", "left_semi")


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty smallest provider numbers."""
    providers = survey_rows(spark, data_dir).select("provider_id").filter(F.col("provider_id").isNotNull()).distinct()
    return profile.preview(providers, 20, ["provider_id"])


# --- SQL statements of the results -----------------------------------------

VALUE_COUNTS_SQL = """SELECT patient_survey_star_rating, patient_survey_star_rating_footnote, count(*) AS n
FROM survey_rows GROUP BY ALL"""
GLOBAL_MEAN_SQL = with_star("SELECT avg(survey_response_rate_percent) AS avg_response_rate FROM survey_clean")
GROUP_MEAN_SQL = with_star(
    "SELECT measure_id, avg(survey_response_rate_percent) AS avg_response_rate FROM fact_survey "
    "WHERE survey_response_rate_percent IS NOT NULL GROUP BY measure_id"
)
DISTINCT_COUNT_SQL = with_star("SELECT count(DISTINCT survey_response_rate_percent) AS n_distinct FROM fact_survey")
DISTINCT_PER_GROUP_SQL = with_star(
    "SELECT hospital_id, count(DISTINCT survey_response_rate_percent) AS n_distinct FROM fact_survey GROUP BY hospital_id"
)
COLUMN_PROFILE_SQL = with_star(
    "SELECT count(*) AS total_rows, count(survey_response_rate_percent) AS non_null_count, "
    "min(survey_response_rate_percent) AS min_value, max(survey_response_rate_percent) AS max_value FROM fact_survey"
)
UNMATCHED_KEYS_SQL = """SELECT DISTINCT provider_id FROM survey_rows
WHERE provider_id IS NOT NULL AND provider_id NOT IN (SELECT provider_id FROM provider_registry WHERE provider_id IS NOT NULL)"""
MATCHED_COUNT_SQL = """SELECT count(*) FILTER (WHERE provider_id IN (SELECT provider_id FROM provider_registry)) AS matched_rows,
       count(*) AS total_rows
FROM survey_rows"""
EXISTS_FILTER_SQL = with_star(
    "SELECT * FROM dim_hospital h WHERE EXISTS "
    "(SELECT 1 FROM fact_survey f WHERE f.hospital_id = h.hospital_id AND f.patient_survey_star_rating IS NOT NULL)"
)
PREVIEW_ROWS_SQL = "SELECT DISTINCT provider_id FROM survey_rows WHERE provider_id IS NOT NULL ORDER BY provider_id LIMIT 20"
# Exact counts that the estimates of approx_distinct_per_group approximate.
DISTINCT_PER_STATE_EXACT_SQL = with_star(
    "SELECT state, count(DISTINCT hospital_id) AS hospitals, count(DISTINCT provider_id) AS providers FROM star_join GROUP BY state"
)
