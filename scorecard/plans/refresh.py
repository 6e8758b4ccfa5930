"""The performance model over time: tested on later periods, and published again after new deliveries."""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecard.functions.numbers import trim_whitespace
from scorecard.operators.backtest import Moments, moments_by
from scorecard.operators.joins import broadcast_if_small, null_safe_join
from scorecard.operators.merge import latest_per_key
from scorecard.operators.reports import topic_scores
from scorecard.operators.stats import performance_table
from scorecard.plans.common import cleaned_rows, output_dir, star_schema
from scorecard.plans.ingest import HOSPITAL_PARTS, merge_key_columns
from scorecard.plans.model import MODEL_COLUMNS
from scorecard.plans.reports import tagged_rows
from scorecard.plans.trends import CAMPUS, PERIOD, period_scores
from scorecard.schema import MODEL_FEATURES, MODEL_TARGET
from scorecard.session import checkpoint_root
from scorecard.sources.tables import replace_table

# Rows received before this instant made up the previous publication.
PREVIOUS_CUTOFF = "2018-01-01 00:00:00"
PUBLISHED = ["overall_score", "performance_diff", "performance_label"]


def performance_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each period with earlier ones, how well a model of those predicts its overall scores.

    The sums that a fit needs are taken once per period and added up in order of
    the periods' ends, so a further period costs no further pass over the earlier
    ones. Only they reach the driver.
    """
    checkpoint_root(spark)
    rows = period_scores(star_schema(spark, data_dir)).dropna(subset=MODEL_COLUMNS).select(*PERIOD, *MODEL_COLUMNS).checkpoint()
    periods = moments_by(rows, PERIOD, MODEL_COLUMNS)
    by_end = sorted(periods, key=lambda p: p[1])
    running = list(accumulate((periods[p] for p in by_end), initial=Moments.none(len(MODEL_COLUMNS))))
    models = []
    for start, end in periods:
        earlier = running[bisect_left([e for _, e in by_end], start)]
        if earlier.rows:
            models.append((start, end, earlier.rows, earlier.target_mean(), earlier.solve()))
    fitted = spark.createDataFrame(
        models, "measure_start_date date, measure_end_date date, train_rows long, _mean double, _model array<double>"
    )
    expected = F.get("_model", F.lit(0))
    for i, feature in enumerate(MODEL_FEATURES, 1):
        expected = expected + F.get("_model", F.lit(i)) * F.col(feature)
    missed, plain = F.col(MODEL_TARGET) - expected, F.col(MODEL_TARGET) - F.col("_mean")
    return (
        rows.join(broadcast_if_small(fitted), PERIOD)
        .groupBy(*PERIOD, "train_rows")
        .agg(
            F.count(F.lit(1)).alias("test_rows"),
            F.sqrt(F.avg(missed * missed)).alias("rmse"),
            F.avg(F.abs(missed)).alias("mae"),
            F.sqrt(F.avg(plain * plain)).alias("baseline_rmse"),
        )
    )


def publication(clean: DataFrame) -> DataFrame:
    """Labelled performance per hospital campus, each result counting once in its latest delivery.

    A campus is a provider number and a hospital name without surrounding white
    space. Without campuses that have all scores of the model, the publication is empty.
    """
    current = latest_per_key(clean.filter(F.col("received_at").isNotNull()), merge_key_columns(), "received_at", HOSPITAL_PARTS)
    rows = tagged_rows(current.withColumn("hospital_name", trim_whitespace("hospital_name")).filter(F.col("linear_mean_value") > 0))
    checkpoint_root(clean.sparkSession)
    scores = topic_scores(rows.withColumn("hospital_id", F.struct(*CAMPUS)), ["hospital_id"]).dropna(subset=MODEL_COLUMNS).checkpoint()
    if scores.isEmpty():
        nothing = {"performance_diff": F.lit(None).cast("double"), "performance_label": F.lit(None).cast("string")}
        return scores.select("hospital_id.*", "*").drop("hospital_id").withColumns(nothing).select(*CAMPUS, *PUBLISHED)
    labelled, _ = performance_table(scores, MODEL_FEATURES, MODEL_TARGET)
    return labelled.select("hospital_id.*", *PUBLISHED)


def scorecard_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None, cutoff: str = PREVIOUS_CUTOFF) -> DataFrame:
    """Publish performance from all deliveries, and show how each campus moved since the publication before ``cutoff``.

    Writes the current publication as the table ``performance``. The result has
    every campus of either publication; what one of them lacks is NULL there.
    """
    clean = cleaned_rows(spark, data_dir)
    target = output_dir(spark, "scorecard_refresh", out_dir)
    now = replace_table(publication(clean), f"{target}/performance")
    before = publication(clean.filter(F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz")))

    def named(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(*CAMPUS, *[F.col(c).alias(f"{prefix}_{c}") for c in PUBLISHED])

    campuses = now.select(*CAMPUS).union(before.select(*CAMPUS)).distinct()
    for prefix, df in (("previous", before), ("current", now)):
        campuses = null_safe_join(campuses, named(df, prefix), CAMPUS, "left", broadcast_right=False)
    return campuses
