"""Hospital sites and their competitors nearby."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecard.functions.numbers import ratio_rounded_units, units_to_value, value_to_units
from scorecard.operators.nearby import near_pairs, with_coordinates
from scorecard.operators.reports import topic_scores
from scorecard.plans.common import CLEAN_ROWS_CTE, cleaned_rows, rounded_ratio_sql
from scorecard.plans.reports import OVERALL_TOPIC, scores_sql, tagged_rows
from scorecard.session import checkpoint_root

MARKET_KM = 50.0
SITE = ["provider_id", "latitude", "longitude"]


def site_scores(clean: DataFrame) -> DataFrame:
    """The gated overall score of each site: a provider number at one pair of coordinates."""
    rows = tagged_rows(with_coordinates(clean.filter(F.col("linear_mean_value") > 0)))
    sites = rows.dropna(subset=["latitude", "longitude"]).withColumn("hospital_id", F.struct(*SITE))
    scores = topic_scores(sites, ["hospital_id"], OVERALL_TOPIC)
    return scores.filter(F.col("overall_score").isNotNull()).select("hospital_id.*", "overall_score")


def local_market_rank(spark: SparkSession, data_dir: str, km: float = MARKET_KM) -> DataFrame:
    """Each site's overall score against those of other providers' sites at most ``km`` away.

    Sites of the same provider aren't rivals. A site without rivals ranks first.
    """
    checkpoint_root(spark)
    sites = site_scores(cleaned_rows(spark, data_dir)).checkpoint()
    rival = ~F.col("place.provider_id").eqNullSafe(F.col("other.provider_id"))  # each site also meets itself
    score = F.when(rival, value_to_units("other.overall_score"))
    better = rival & (F.col("other.overall_score") > F.col("place.overall_score"))
    market = near_pairs(sites, km).groupBy("place").agg(
        F.count(score).alias("rivals"), F.sum(score).alias("_sum"), F.count(F.when(better, 1)).alias("_better")
    )
    mean = units_to_value(ratio_rounded_units(F.col("_sum"), F.col("rivals"), places=0)).alias("rival_mean_score")
    return market.select("place.*", "rivals", mean, (F.col("_better") + 1).alias("market_rank"))


# --- SQL statements of the results -----------------------------------------

_COORDINATE = r"regexp_extract(location, '\(\s*([-+0-9.]+)\s*,\s*([-+0-9.]+)\s*\)\s*$', {})"
_APART = """2 * 6371 * asin(least(1, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
      + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))"""
LOCAL_MARKET_RANK_SQL = f"""WITH {CLEAN_ROWS_CTE},
    located AS (SELECT *, question AS survey_question, TRY_CAST({_COORDINATE.format(1)} AS DOUBLE) AS latitude,
                TRY_CAST({_COORDINATE.format(2)} AS DOUBLE) AS longitude FROM survey_clean WHERE linear_mean_value > 0),
    placed AS (SELECT *, struct_pack(p := provider_id, a := latitude, b := longitude) AS hospital_id FROM located
               WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
    sites AS (SELECT hospital_id.p AS provider_id, hospital_id.a AS latitude, hospital_id.b AS longitude, overall_score
              FROM ({scores_sql(['hospital_id'], 'placed', OVERALL_TOPIC)}) WHERE overall_score IS NOT NULL)
SELECT a.*, count(b.provider_id) AS rivals,
    {rounded_ratio_sql('sum(CAST(b.overall_score AS DECIMAL(10,2)))', 'count(b.provider_id)')} AS rival_mean_score,
    1 + count(*) FILTER (WHERE b.overall_score > a.overall_score) AS market_rank
FROM sites a LEFT JOIN sites b ON a.provider_id <> b.provider_id AND {_APART} <= {MARKET_KM}
GROUP BY ALL"""
