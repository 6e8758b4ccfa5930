"""The survey star schema: four dimensions with dense keys and one fact table.

Every dimension is numbered 1..n in ascending order of its grain (NULL first,
text by code point), so keys depend only on the data. The fact swaps each
cleaned row's natural attributes for the four keys, matching NULL to NULL on
the full grain, so it has exactly one row per cleaned row.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecard.operators.joins import broadcast_if_small, null_safe_join
from scorecard.operators.keys import with_surrogate_key
from scorecard.schema import (
    COUNTRY_NAME,
    FACT_COLUMNS,
    GEOGRAPHY_GRAIN,
    HOSPITAL_GRAIN,
    MEASURE_GRAIN,
    SURVEY_GRAIN,
)

# Columns of the denormalized fact, as reports read it.
STAR_JOIN_COLUMNS = [
    "hospital_id",
    "provider_id",
    "hospital_name",
    "state",
    "city",
    "zip_code",
    "source_measure_id",
    "measure_start_date",
    "measure_end_date",
    "survey_question",
    "answer_description",
    "patient_survey_star_rating_footnote",
    "number_of_completed_surveys",
    "survey_response_rate_percent",
    "linear_mean_value",
    "answer_percent",
    "patient_survey_star_rating",
]

# What tells one hospital campus from another in the cleaned rows.
HOSPITAL_ATTRIBUTES = ["provider_id", "hospital_name", "city", "location", "state", "zip_code"]

SURVEY_MATCHES = ("null_safe", "strict", "question_answer")


def _natural(clean: DataFrame) -> DataFrame:
    """Cleaned rows with the measure code and question under their dimension names."""
    return clean.withColumnRenamed("measure_id", "source_measure_id").withColumnRenamed(
        "question", "survey_question"
    )


def build_dimension(rows: DataFrame, grain: list[str], key: str) -> DataFrame:
    """Distinct ``grain`` tuples of ``rows`` with a dense ``key`` in grain order."""
    return with_surrogate_key(rows.select(*grain).distinct(), grain, key)


def dim_geography(clean: DataFrame) -> DataFrame:
    """Distinct state, city and ZIP code, with ``country_id`` and the constant country."""
    keyed = build_dimension(clean, GEOGRAPHY_GRAIN, "country_id")
    return keyed.select("country_id", F.lit(COUNTRY_NAME).alias("country_name"), *GEOGRAPHY_GRAIN)


def dim_hospital(clean: DataFrame, geography: DataFrame) -> DataFrame:
    """Distinct hospitals on their full grain, with ``hospital_id``.

    The grain is provider number, name, city, location and geography, so the
    campuses of one provider number stay apart.
    """
    sites = clean.select("provider_id", "hospital_name", "city", "location", "state", "zip_code").distinct()
    # Geography is one-to-one with (state, city, zip_code), so the join keeps the rows distinct.
    located = null_safe_join(sites, geography.select("country_id", *GEOGRAPHY_GRAIN), GEOGRAPHY_GRAIN)
    keyed = with_surrogate_key(located.select(*HOSPITAL_GRAIN), HOSPITAL_GRAIN, "hospital_id")
    return keyed.select("hospital_id", "country_id", "provider_id", "hospital_name", "city", "location")


def dim_measure(clean: DataFrame) -> DataFrame:
    """Distinct measure code and reporting period, with ``measure_id``."""
    return build_dimension(_natural(clean), MEASURE_GRAIN, "measure_id")


def dim_survey(clean: DataFrame) -> DataFrame:
    """Distinct question, answer and star-rating footnote, with ``survey_id``."""
    return build_dimension(_natural(clean), SURVEY_GRAIN, "survey_id")


class StarSchema:
    """Cleaned rows and the four dimensions over them.

    A dimension that isn't given is built from the rows on first use, so a
    report pays only for those it reads. A small one carries a broadcast hint
    into every join; a large one is shuffle-joined.
    """

    def __init__(
        self,
        clean: DataFrame,
        geography: DataFrame | None = None,
        hospital: DataFrame | None = None,
        measure: DataFrame | None = None,
        survey: DataFrame | None = None,
    ) -> None:
        self.clean = clean
        self._given = {"geography": geography, "hospital": hospital, "measure": measure, "survey": survey}

    def _dimension(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        given = self._given[name]
        return broadcast_if_small(build() if given is None else given)

    @cached_property
    def geography(self) -> DataFrame:
        return self._dimension("geography", lambda: dim_geography(self.clean))

    @cached_property
    def hospital(self) -> DataFrame:
        return self._dimension("hospital", lambda: dim_hospital(self.clean, self.geography))

    @cached_property
    def measure(self) -> DataFrame:
        return self._dimension("measure", lambda: dim_measure(self.clean))

    @cached_property
    def survey(self) -> DataFrame:
        return self._dimension("survey", lambda: dim_survey(self.clean))

    def with_hospital_ids(self, rows: DataFrame) -> DataFrame:
        """Aggregated rows of ``by_hospital`` with the dimension's id in place of the hospital's attributes."""
        sites = null_safe_join(
            self.hospital, self.geography.select("country_id", "state", "zip_code"), ["country_id"], broadcast_right=False
        )
        ids = sites.select(F.col("hospital_id").alias("_id"), F.struct(*HOSPITAL_ATTRIBUTES).alias("_site"))
        found = rows.join(broadcast_if_small(ids), rows["hospital_id"] == ids["_site"])
        return found.withColumn("hospital_id", F.col("_id")).select(*rows.columns)

    def keyed_rows(
        self,
        rows: DataFrame | None = None,
        survey_match: str = "null_safe",
        survey: DataFrame | None = None,
    ) -> DataFrame:
        """Cleaned rows (all, or the subset ``rows``) with their four dimension keys.

        ``survey_match`` chooses how rows find their survey dimension row:
        ``"null_safe"`` on all three grain columns, ``"strict"`` with plain
        equality (a NULL footnote matches nothing), or ``"question_answer"``
        ignoring the footnote, so a row appears once per footnote variant.
        ``survey`` may replace the survey dimension by one with extra columns
        (such as topic flags), which are carried onto the rows.
        """
        if survey_match not in SURVEY_MATCHES:
            raise ValueError(f"survey_match must be one of {SURVEY_MATCHES}")
        out = _natural(self.clean if rows is None else rows)
        sized = {"broadcast_right": False}
        out = null_safe_join(out, self.geography.select("country_id", *GEOGRAPHY_GRAIN), GEOGRAPHY_GRAIN, **sized)
        out = null_safe_join(out, self.hospital.select("hospital_id", *HOSPITAL_GRAIN), HOSPITAL_GRAIN, **sized)
        out = null_safe_join(out, self.measure.select("measure_id", *MEASURE_GRAIN), MEASURE_GRAIN, **sized)
        surveys = self.survey if survey is None else survey
        if survey_match == "null_safe":
            return null_safe_join(out, surveys, SURVEY_GRAIN, **sized)
        if survey_match == "strict":
            side = surveys.select(*[F.col(c).alias(f"_s_{c}") for c in surveys.columns])
            cond = None
            for c in SURVEY_GRAIN:
                e = F.col(c) == F.col(f"_s_{c}")
                cond = e if cond is None else cond & e
            extra = [F.col(f"_s_{c}").alias(c) for c in surveys.columns if c not in SURVEY_GRAIN]
            return out.join(side, cond, "inner").select(*out.columns, *extra)
        pair = ["survey_question", "answer_description"]
        variants = surveys.drop("patient_survey_star_rating_footnote")
        return null_safe_join(out, variants, pair, **sized)

    def fact(self, rows: DataFrame | None = None, survey_match: str = "null_safe") -> DataFrame:
        """The fact table: four keys, five typed values and two footnotes per row."""
        return self.keyed_rows(rows, survey_match).select(*FACT_COLUMNS)


def build_star_schema(clean: DataFrame) -> StarSchema:
    """The star schema over cleaned survey rows."""
    return StarSchema(clean)


def by_hospital(clean: DataFrame) -> DataFrame:
    """Cleaned rows with their natural attributes and these of their hospital as ``hospital_id``.

    Reports group by it as it is, without joining any dimension to the rows;
    ``StarSchema.with_hospital_ids`` then puts in the ids of the result.
    """
    return _natural(clean).withColumn("hospital_id", F.struct(*HOSPITAL_ATTRIBUTES))


def duplicate_keys(dim: DataFrame, key: str) -> DataFrame:
    """One row: how many ``key`` values appear more than once."""
    return (
        dim.groupBy(key)
        .count()
        .agg(F.count(F.when(F.col("count") > 1, 1)).cast("bigint").alias("violations"))
    )


def orphan_rows(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """One row: child rows whose ``key`` is NULL or absent from ``parent``.

    Child rows are first counted per key value, so a hot key becomes one row
    before anything is shuffled.
    """
    per_key = child.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    known = parent.select(F.col(key).alias("_parent_key")).distinct().withColumn("_found", F.lit(True))
    joined = per_key.join(known, per_key[key] == known["_parent_key"], "left")
    return joined.agg(
        F.coalesce(F.sum(F.when(F.col("_found").isNull(), F.col("_rows"))), F.lit(0))
        .cast("bigint")
        .alias("violations")
    )


def orphan_counts(child: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Per key column of ``child``: rows whose value is NULL or absent from its parent.

    One pass over ``child``: its key columns are unpivoted to
    ``(key, value)`` pairs and counted per pair before anything is shuffled,
    so the join to the parents' keys sees one row per distinct key value.
    Returns ``(key, violations)`` with a row for every key in ``parents``.
    """
    keys = list(parents)
    pairs = child.select(*[F.col(k).cast("bigint").alias(k) for k in keys]).unpivot([], keys, "key", "value")
    per_value = pairs.groupBy("key", "value").agg(F.count(F.lit(1)).alias("_rows"))
    known = None
    for k, parent in parents.items():
        ids = parent.select(F.lit(k).alias("_pkey"), F.col(k).cast("bigint").alias("_pvalue")).distinct()
        known = ids if known is None else known.unionByName(ids)
    known = known.withColumn("_found", F.lit(True))
    joined = per_value.join(
        known, (per_value["key"] == known["_pkey"]) & (per_value["value"] == known["_pvalue"]), "left"
    )
    counted = joined.groupBy("key").agg(
        F.sum(F.when(F.col("_found").isNull(), F.col("_rows")).otherwise(F.lit(0))).cast("bigint").alias("violations")
    )
    every = child.sparkSession.createDataFrame([(k,) for k in keys], "key string")
    return every.join(counted, "key", "left").select("key", F.coalesce("violations", F.lit(0)).alias("violations"))


def shared_values(dim: DataFrame, value: str, key: str) -> DataFrame:
    """One row: non-null ``value``s that appear on more than one ``key``."""
    per_value = dim.filter(F.col(value).isNotNull()).groupBy(value).agg(F.count_distinct(key).alias("_n"))
    return per_value.agg(F.count(F.when(F.col("_n") > 1, 1)).cast("bigint").alias("violations"))


def check_keys(
    geography: DataFrame,
    hospital: DataFrame,
    measure: DataFrame,
    survey: DataFrame,
    fact: DataFrame,
) -> DataFrame:
    """Audit a star schema: duplicate keys, orphan keys and shared provider numbers."""
    checks = [
        ("dim_geography duplicate key", duplicate_keys(geography, "country_id")),
        ("dim_hospital duplicate key", duplicate_keys(hospital, "hospital_id")),
        ("dim_measure duplicate key", duplicate_keys(measure, "measure_id")),
        ("dim_survey duplicate key", duplicate_keys(survey, "survey_id")),
        ("dim_hospital orphan country_id", orphan_rows(hospital, geography, "country_id")),
        ("dim_hospital shared provider_id", shared_values(hospital, "provider_id", "hospital_id")),
    ]
    out = None
    for name, df in checks:
        row = df.select(F.lit(name).alias("check"), "violations")
        out = row if out is None else out.unionByName(row)
    parents = {"country_id": geography, "hospital_id": hospital, "measure_id": measure, "survey_id": survey}
    orphans = orphan_counts(fact, parents).select(
        F.concat(F.lit("fact orphan "), F.col("key")).alias("check"), "violations"
    )
    return out.unionByName(orphans)
