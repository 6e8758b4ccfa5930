"""Star ratings estimated where they were suppressed or not delivered."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecard.operators.joins import broadcast_if_small
from scorecard.plans import ingest
from scorecard.plans.common import output_dir
from scorecard.plans.trends import CAMPUS, PERIOD
from scorecard.sources.tables import read_input, replace_table


def with_monotone_estimates(rows: DataFrame, examples: DataFrame, topics: list[str]) -> DataFrame:
    """Add ``estimated_rating`` to rows (topic, linear_mean_value, ...), from examples (topic, linear_mean_value, rating, weight).

    Each topic's estimate is the non-decreasing function of the score that fits
    its examples best by squares, a straight line between example scores. It is
    NULL for topics without examples.
    """
    fit = IsotonicRegression(featuresCol="linear_mean_value", labelCol="rating", weightCol="weight", predictionCol="estimated_rating")
    known = {r.topic for r in examples.select("topic").distinct().collect()}
    parts = [rows.filter(~F.col("topic").isin(list(known))).withColumn("estimated_rating", F.lit(None).cast("double"))]
    parts += [fit.fit(examples.filter(F.col("topic") == t)).transform(rows.filter(F.col("topic") == t)) for t in topics if t in known]
    return reduce(DataFrame.unionByName, parts)


def suppressed_star_estimates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Estimate the star rating of each linear score whose own rating is missing.

    Only linear scores and star ratings are merged; a measure's code is part of the
    merge key, so that other measures don't matter to them.
    The current rows of a hospital, period and topic are brought together once:
    scores with a rating are examples, scores without one get an estimate. Such a
    group holds at most a row per measure of the catalog. Names count as delivered.
    """
    catalog = read_input(spark, data_dir, "measure_catalog").filter("active and topic is not null").select("measure_id", "measure_kind", "topic")
    topics = [r.topic for r in catalog.select("topic").distinct().collect()]
    used = catalog.filter(F.col("measure_kind").isin("linear", "star")).select("measure_id").distinct()
    merged = ingest.survey_redelivery_merge(spark, data_dir, measures=[r.measure_id for r in used.collect()])
    rows = merged.join(broadcast_if_small(catalog), "measure_id")
    score = F.when((F.col("measure_kind") == "linear") & F.col("linear_mean_value").isNotNull(), F.struct("measure_id", "linear_mean_value"))
    star = F.when(F.col("measure_kind") == "star", F.col("patient_survey_star_rating").cast("double"))
    keys = [*CAMPUS, *PERIOD]
    met = rows.groupBy(*keys, "topic").agg(F.collect_list(score).alias("scores"), F.collect_list(star).alias("ratings"))
    met = replace_table(met.filter(F.size("scores") > 0), f"{output_dir(spark, 'star_estimates', out_dir)}/scores_and_ratings")
    pairs = met.select("topic", F.inline("scores"), "ratings").select("topic", "linear_mean_value", F.explode("ratings").alias("rating"))
    examples = pairs.groupBy("topic", "linear_mean_value", "rating").agg(F.count("*").cast("double").alias("weight"))
    missing = met.filter(F.size("ratings") == 0).select(*keys, "topic", F.inline("scores"))
    return with_monotone_estimates(missing, examples, topics).select(*keys, "measure_id", "topic", "linear_mean_value", "estimated_rating")


# --- SQL statement of the result --------------------------------------------

# The best non-decreasing fit at a score is the highest, over all starts up to it,
# of the lowest mean over all ends from it.
SUPPRESSED_STAR_ESTIMATES_SQL = f"""WITH cur AS ({ingest.SURVEY_REDELIVERY_MERGE_SQL}),
    rated AS (SELECT cur.*, measure_kind, topic FROM cur JOIN measure_catalog USING (measure_id) WHERE active AND topic IS NOT NULL),
    scores AS (SELECT * FROM rated WHERE measure_kind = 'linear' AND linear_mean_value IS NOT NULL),
    stars AS (SELECT * FROM rated WHERE measure_kind = 'star' AND patient_survey_star_rating IS NOT NULL),
    met AS (SELECT l.*, s.patient_survey_star_rating AS rating FROM scores l LEFT JOIN stars s ON l.topic = s.topic
            AND {' AND '.join(f'l.{c} IS NOT DISTINCT FROM s.{c}' for c in [*CAMPUS, *PERIOD])}),
    examples AS (SELECT topic, linear_mean_value AS x, sum(rating) AS s, count(*) AS n FROM met WHERE rating IS NOT NULL GROUP BY ALL),
    spans AS (SELECT a.topic, a.x AS low, b.x AS high, sum(c.s) / sum(c.n) AS mean FROM examples a
              JOIN examples b ON a.topic = b.topic AND a.x <= b.x JOIN examples c ON a.topic = c.topic AND c.x BETWEEN a.x AND b.x GROUP BY ALL),
    lowest AS (SELECT e.topic, e.x, low, min(mean) AS mean FROM examples e JOIN spans s ON e.topic = s.topic AND e.x BETWEEN low AND high GROUP BY ALL),
    fit AS (SELECT topic, x, max(mean) AS y FROM lowest GROUP BY ALL),
    missing AS (SELECT {', '.join([*CAMPUS, *PERIOD])}, measure_id, topic, linear_mean_value FROM met WHERE rating IS NULL),
    asked AS (SELECT DISTINCT topic, linear_mean_value AS v FROM missing),
    ends AS (SELECT a.topic, v, max(x) FILTER (WHERE x <= v) AS x0, arg_max(y, x) FILTER (WHERE x <= v) AS y0,
             min(x) FILTER (WHERE x >= v) AS x1, arg_min(y, x) FILTER (WHERE x >= v) AS y1 FROM asked a LEFT JOIN fit f ON a.topic = f.topic GROUP BY ALL)
SELECT m.*, CASE WHEN x0 IS NULL THEN y1 WHEN x1 IS NULL OR x0 = x1 THEN y0 ELSE y0 + (y1 - y0) * (v - x0) / (x1 - x0) END AS estimated_rating
FROM missing m JOIN ends e ON m.topic = e.topic AND m.linear_mean_value = v"""
