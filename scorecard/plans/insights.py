"""What hospital scores are worth: percentiles, ranges, a robust model, and who unlisted hospitals are."""

from __future__ import annotations

from functools import cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from scorecard.functions.labels import label_residual
from scorecard.functions.numbers import as_value_decimal, trim_whitespace
from scorecard.operators.backtest import Moments, moments_by
from scorecard.operators.names import plain_name, similar_names
from scorecard.operators.reports import topic_flag
from scorecard.operators.robust import fit_robust
from scorecard.operators.stats import fit_ols, with_residuals
from scorecard.plans.common import cleaned_rows, star_schema, survey_rows
from scorecard.plans.ingest import registry_current
from scorecard.plans.model import MODEL_COLUMNS, stored_hospital_scores
from scorecard.plans.profiles import unmatched_keys
from scorecard.plans.reports import HOSPITAL_COLUMNS, hospital_scores_from, scores_by_attributes, tagged_rows
from scorecard.plans.trends import PERIOD
from scorecard.schema import MODEL_FEATURES, MODEL_TARGET, SCORE_COLUMNS, TOPICS

PERCENTILES = (10, 25, 50, 75, 90)
# Rank error of a percentile: one in so many.
PERCENTILE_ACCURACY = 1000
RESAMPLES = 4000


def long_scores(scores: DataFrame, ids: list[str]) -> DataFrame:
    """One row per hospital and topic that has a score."""
    return scores.select(*ids, *SCORE_COLUMNS).unpivot(ids, SCORE_COLUMNS, "topic", "score").filter(F.col("score").isNotNull())


def score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles of each topic score over the hospitals of each state, and of the country (state NULL).

    Each task summarises its scores in sketches of bounded size, which are merged.
    """
    scores = long_scores(scores_by_attributes(cleaned_rows(spark, data_dir)), ["state"])
    found = F.percentile_approx("score", [p / 100 for p in PERCENTILES], PERCENTILE_ACCURACY).alias("_found")
    grouped = scores.groupingSets([["state", "topic"], ["topic"]], "state", "topic").agg(F.count("score").alias("hospitals"), found)
    return grouped.select("state", "topic", "hospitals", *[F.get("_found", F.lit(i)).alias(f"p{p}") for i, p in enumerate(PERCENTILES)])


@cache
def _draws(periods: int) -> np.ndarray:
    """How often each of ``periods`` is drawn in each resample; the same in every run."""
    return np.random.default_rng(periods).multinomial(periods, np.full(periods, 1 / periods), size=RESAMPLES).astype(float)


@F.arrow_udf(StructType([StructField("low", DoubleType()), StructField("high", DoubleType())]))
def _resampled_range(sums: pa.Array, counts: pa.Array) -> pa.Array:
    """The 2.5th and 97.5th percentile of the means of resampled periods."""
    rows = [(np.array(s), np.array(n, float)) for s, n in zip(sums.to_pylist(), counts.to_pylist())]
    means = [(_draws(len(s)) @ s) / (_draws(len(s)) @ n) for s, n in rows]
    low, high = ([float(np.quantile(m, q, method="inverted_cdf")) for m in means] for q in (0.025, 0.975))
    return pa.StructArray.from_arrays([pa.array(low, pa.float64()), pa.array(high, pa.float64())], ["low", "high"])


def hospital_score_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 95% range for each topic score of each hospital, from resampling its reporting periods.

    Values are first summed per period, so a resample only adds up a few sums.
    Scores of a single period have no range.
    """
    star = star_schema(spark, data_dir)
    rows = tagged_rows(star.clean.filter(F.col("linear_mean_value") > 0))

    def per_topic(aggregate, value: Column, prefix: str) -> list[Column]:
        return [aggregate(F.when(F.col(topic_flag(label)), value)).alias(f"{prefix}{c}") for label, c in TOPICS]

    value = as_value_decimal("linear_mean_value")
    sums = rows.groupBy(*HOSPITAL_COLUMNS, *PERIOD).agg(*per_topic(F.sum, value, "_s_"), *per_topic(F.count, value, "_n_"))
    parts = F.array(*[F.struct(F.lit(c).alias("topic"), F.col(f"_s_{c}").cast("double").alias("sum"), F.col(f"_n_{c}").alias("n")) for c in SCORE_COLUMNS])
    by_period = star.with_hospital_ids(sums).select("hospital_id", *PERIOD, F.inline(parts)).filter("n > 0")
    periods = F.sort_array(F.collect_list(F.struct(*PERIOD, "sum", "n"))).alias("_periods")  # as many as the calendar has
    scores = long_scores(hospital_scores_from(star), ["hospital_id"]).join(by_period.groupBy("hospital_id", "topic").agg(periods), ["hospital_id", "topic"])
    found = scores.withColumn("_range", _resampled_range(F.col("_periods.sum"), F.col("_periods.n")))
    count = F.size("_periods")
    ends = [F.when(count > 1, F.col(f"_range.{c}")).alias(c) for c in ("low", "high")]
    return found.select("hospital_id", "topic", "score", count.cast("bigint").alias("periods"), *ends)


def robust_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label hospitals by a model that a few extreme ones can't bend, next to their ordinary labels."""
    scores = stored_hospital_scores(spark, data_dir).dropna(subset=MODEL_COLUMNS)
    ordinary = with_residuals(scores, fit_ols(scores, MODEL_FEATURES, MODEL_TARGET), "_expected", "_diff")
    labelled = with_residuals(ordinary, fit_robust(scores, MODEL_FEATURES, MODEL_TARGET))
    return labelled.select(
        "hospital_id",
        "hospital_name",
        "state",
        "overall_score",
        "expected_overall_score",
        "performance_diff",
        label_residual("performance_diff").alias("performance_label"),
        label_residual("_diff").alias("ordinary_label"),
    )


def improvement_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hospital, the topics below average, ordered by what reaching the average would add to its expected overall score.

    The gain is negative where the model's coefficient is. Topics with the same
    gain share a priority.
    """
    scores = stored_hospital_scores(spark, data_dir).dropna(subset=MODEL_COLUMNS)
    model = fit_ols(scores, MODEL_FEATURES, MODEL_TARGET)
    means = scores.agg(*[F.avg(c) for c in MODEL_FEATURES]).first()
    topics = F.array(
        *[
            F.struct(F.lit(c).alias("topic"), F.col(c).alias("score"), F.lit(mean).alias("mean_score"), ((mean - F.col(c)) * slope).alias("expected_gain"))
            for c, mean, slope in zip(MODEL_FEATURES, means, model.coefficients)
        ]
    )
    below = scores.select("hospital_id", "hospital_name", "state", F.inline(topics)).filter(F.col("mean_score") - F.col("score") > 1e-9)
    order = Window.partitionBy("hospital_id").orderBy(F.desc("expected_gain"))  # at most a row per topic
    return below.withColumn("priority", F.rank().over(order).cast("bigint"))


def explained_shares(moments: Moments) -> dict[frozenset[int], float]:
    """For every set of features, the share of the target's variance that a fit on it explains."""
    n, sums = moments.rows, moments.sums
    spread = np.array([[float(n * p - a * b) for p, b in zip(row, sums)] for row, a in zip(moments.products, sums)])
    features = range(len(sums) - 1)
    shares = {}
    for size in range(len(sums)):
        for some in map(list, combinations(features, size)):
            own = spread[some, -1]
            shares[frozenset(some)] = float(own @ np.linalg.pinv(spread[np.ix_(some, some)], rcond=1e-10, hermitian=True) @ own / spread[-1, -1]) if some else 0.0
    return shares


def score_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each topic explains of the differences in overall score, averaged over all orders of adding topics.

    One aggregation gives the sums that all 32 sets of topics need. No complete
    hospital at all is an error; NULL when the overall score never differs.
    """
    complete = scores_by_attributes(cleaned_rows(spark, data_dir)).dropna(subset=MODEL_COLUMNS)
    moments = moments_by(complete, [], MODEL_COLUMNS)[()]
    if not moments.rows:
        raise ValueError("no complete rows to compare topics on")
    importances: list[float | None] = [None] * len(MODEL_FEATURES)
    if moments.rows * moments.products[-1][-1] != moments.sums[-1] ** 2:
        shares, count = explained_shares(moments), len(MODEL_FEATURES)
        for i in range(count):
            without = [s for s in shares if i not in s]
            importances[i] = sum((shares[s | {i}] - shares[s]) / (count * comb(count - 1, len(s))) for s in without)
    total = sum(x for x in importances if x is not None)
    rows = [(c, x, x / total if x is not None and total else None) for c, x in zip(MODEL_FEATURES, importances)]
    return spark.createDataFrame(rows, "topic string, importance double, share double")


def unlisted_provider_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each surveyed hospital whose provider number isn't registered, the listed provider it most likely is.

    That is the one in the same state whose name takes the fewest edits, if these
    are at most a third of the longer name; then one in the same city.
    """
    unlisted = survey_rows(spark, data_dir).join(unmatched_keys(spark, data_dir), "provider_id", "left_semi")
    asked = unlisted.select("provider_id", trim_whitespace("hospital_name").alias("hospital_name"), "city", "state").distinct()
    asked = asked.withColumn("name", plain_name("hospital_name"))
    listed = registry_current(spark, data_dir).select("state", "city", "provider_id", "hospital_name", plain_name("hospital_name").alias("other"))
    names = similar_names(asked.select("state", "name").distinct(), listed.select("state", F.col("other").alias("name")).distinct(), "state")
    candidates = listed.select("state", "other", F.struct("city", "provider_id", "hospital_name").alias("_listed"))
    met = asked.join(names, ["state", "name"]).join(candidates, ["state", "other"])
    same = F.coalesce(F.col("city") == F.col("_listed.city"), F.lit(False))
    best = F.min(F.struct("edits", (~same).alias("elsewhere"), F.col("_listed.provider_id").alias("id"), F.col("_listed.hospital_name").alias("name")))
    keys = ["provider_id", "hospital_name", "city", "state"]
    found = met.groupBy(*keys).agg(best.alias("_best"))
    matched = found.select(
        F.struct(*keys).alias("_key"),
        F.col("_best.id").alias("registry_provider_id"),
        F.col("_best.name").alias("registry_name"),
        F.col("_best.edits").alias("edits"),
        (~F.col("_best.elsewhere")).alias("same_city"),
    )
    return asked.join(matched, F.struct(*[asked[k] for k in keys]) == F.col("_key"), "left").select(*[asked[k] for k in keys], *matched.columns[1:])
