"""Hospitals over time: scores per reporting period, comparison with peers, and periods without results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorecard.functions.numbers import trim_whitespace, units_to_value, value_to_units
from scorecard.operators.joins import broadcast_if_small
from scorecard.operators.keys import ascending, with_position
from scorecard.operators.reports import topic_scores, with_standing
from scorecard.operators.star import StarSchema
from scorecard.operators.versions import as_of
from scorecard.plans.common import CLEAN_ROWS_CTE, cleaned_rows, rounded_ratio_sql, star_schema, trimmed_sql, with_star
from scorecard.plans.reports import HOSPITAL_COLUMNS, scores_sql, tagged_rows
from scorecard.schema import SCORE_COLUMNS, TOPICS
from scorecard.session import checkpoint_root
from scorecard.sources.tables import read_input

PERIOD = ["measure_start_date", "measure_end_date"]
CAMPUS = ["provider_id", "hospital_name"]
CHANGE_COLUMNS = [c.replace("_score", "_change") for c in SCORE_COLUMNS]
RESULT_COLUMNS = ["patient_survey_star_rating", "answer_percent", "linear_mean_value"]


def period_scores(star: StarSchema) -> DataFrame:
    """Ten gated topic scores per hospital and reporting period."""
    rows = tagged_rows(star.clean.filter(F.col("linear_mean_value") > 0).dropna(subset=PERIOD))
    return star.with_hospital_ids(topic_scores(rows, [*HOSPITAL_COLUMNS, *PERIOD], TOPICS))


def hospital_scores_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten topic scores per hospital and period, with the change since the hospital's last score of the topic.

    Periods without a score are skipped, so a change bridges them. The window
    runs per hospital, whose rows are one per period.
    """
    earlier = Window.partitionBy("hospital_id").orderBy(*PERIOD).rowsBetween(Window.unboundedPreceding, -1)
    changes = [
        units_to_value(value_to_units(score) - value_to_units(F.last(score, ignorenulls=True).over(earlier))).alias(change)
        for score, change in zip(SCORE_COLUMNS, CHANGE_COLUMNS)
    ]
    return period_scores(star_schema(spark, data_dir)).select(*HOSPITAL_COLUMNS, *PERIOD, *SCORE_COLUMNS, *changes)


def peer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hospital's overall score per period against hospitals of the same type and ownership.

    Type and ownership are those registered at the end of the period. Hospitals
    that aren't in the registry are each other's peers.
    """
    star = star_schema(spark, data_dir)
    scores = period_scores(star).filter(F.col("overall_score").isNotNull()).select("hospital_id", *PERIOD, "overall_score")
    providers = star.hospital.select("hospital_id", "provider_id")
    registry = read_input(spark, data_dir, "provider_registry")
    kinds = ["hospital_type", "ownership"]
    checkpoint_root(spark)
    rows = as_of(scores.join(providers, "hospital_id"), registry, "provider_id", F.date_add("measure_end_date", 1), "updated_at", kinds).checkpoint()
    ranked = with_standing(rows, [*PERIOD, *kinds], "overall_score", ("peer_hospitals", "peer_mean_score", "peer_rank"))
    return ranked.select("hospital_id", *PERIOD, *kinds, "overall_score", "peer_hospitals", "peer_mean_score", "peer_rank")


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unbroken run of periods that a hospital campus didn't report, after the first one that it did.

    All periods that any row mentions are numbered in order. A gap lies between a
    campus's reported period and its next one, or the end of the calendar. A
    period with suppressed values alone isn't reported.
    """
    rows = cleaned_rows(spark, data_dir).dropna(subset=PERIOD)
    periods = with_position(rows.select(*PERIOD).distinct(), ascending(PERIOD), "number")
    last = periods.count()
    reported = rows.filter(F.coalesce(*[F.col(c).cast("double") for c in RESULT_COLUMNS]).isNotNull())
    campuses = reported.select("provider_id", trim_whitespace("hospital_name").alias("hospital_name"), *PERIOD).distinct()
    numbered = campuses.join(broadcast_if_small(periods), PERIOD)
    following = F.lead("number").over(Window.partitionBy(*CAMPUS).orderBy("number"))
    gaps = numbered.withColumn("_next", following).select(
        *CAMPUS,
        (F.col("number") + 1).alias("_first"),
        (F.coalesce("_next", F.lit(last + 1)) - 1).alias("_last"),
        F.col("_next").isNotNull().alias("reported_again"),
    ).filter("_first <= _last")
    for end in ("first", "last"):
        dates = periods.select(F.col("number").alias(f"_{end}"), *[F.col(c).alias(c.replace("measure", end)) for c in PERIOD])
        gaps = gaps.join(broadcast_if_small(dates), f"_{end}")
    missed = (F.col("_last") - F.col("_first") + 1).alias("missed_periods")
    return gaps.select(*CAMPUS, "first_start_date", "first_end_date", "last_start_date", "last_end_date", missed, "reported_again")


# --- SQL statements of the results -----------------------------------------

_PERIOD_SCORES = f"""qual AS (SELECT * FROM star_join WHERE linear_mean_value > 0
      AND measure_start_date IS NOT NULL AND measure_end_date IS NOT NULL),
    scored AS ({scores_sql([*HOSPITAL_COLUMNS, *PERIOD], 'qual', TOPICS)})"""


def _change_sql(score: str, change: str) -> str:
    return f"""CAST(CAST({score} AS DECIMAL(10,2)) - CAST(last_value({score} IGNORE NULLS) OVER (
      PARTITION BY hospital_id ORDER BY measure_start_date, measure_end_date
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS DECIMAL(10,2)) AS DOUBLE) AS {change}"""


HOSPITAL_SCORES_TREND_SQL = with_star(
    f"SELECT *, {', '.join(map(_change_sql, SCORE_COLUMNS, CHANGE_COLUMNS))} FROM scored", _PERIOD_SCORES
)
PEER_BENCHMARK_SQL = with_star(
    f"""SELECT hospital_id, measure_start_date, measure_end_date, v.hospital_type, v.ownership, overall_score,
    count(*) OVER peers AS peer_hospitals,
    {rounded_ratio_sql('sum(CAST(overall_score AS DECIMAL(10,2))) OVER peers', 'count(*) OVER peers')} AS peer_mean_score,
    rank() OVER (PARTITION BY measure_start_date, measure_end_date, v.hospital_type, v.ownership ORDER BY overall_score DESC) AS peer_rank
FROM asked LEFT JOIN valid v USING (provider_id, measure_end_date)
WINDOW peers AS (PARTITION BY measure_start_date, measure_end_date, v.hospital_type, v.ownership)""",
    f"""{_PERIOD_SCORES},
    asked AS (SELECT s.*, h.provider_id FROM scored s JOIN dim_hospital h USING (hospital_id) WHERE overall_score IS NOT NULL),
    valid AS (
      SELECT DISTINCT ON (a.provider_id, measure_end_date) a.provider_id, measure_end_date, hospital_type, ownership
      FROM asked a JOIN provider_registry r ON a.provider_id = r.provider_id
      ORDER BY a.provider_id, measure_end_date, updated_at < measure_end_date + 1 DESC,
        CASE WHEN updated_at < measure_end_date + 1 THEN -epoch_us(updated_at) ELSE epoch_us(updated_at) END)""",
)
REPORTING_GAPS_SQL = f"""WITH {CLEAN_ROWS_CTE},
    dated AS (SELECT *, {trimmed_sql('hospital_name')} AS campus FROM survey_clean
              WHERE measure_start_date IS NOT NULL AND measure_end_date IS NOT NULL),
    periods AS (SELECT *, row_number() OVER (ORDER BY measure_start_date, measure_end_date) AS number
                FROM (SELECT DISTINCT measure_start_date, measure_end_date FROM dated)),
    reported AS (SELECT DISTINCT provider_id, campus, number FROM dated JOIN periods USING (measure_start_date, measure_end_date)
                 WHERE coalesce(patient_survey_star_rating, answer_percent, linear_mean_value) IS NOT NULL),
    spans AS (SELECT provider_id, campus, min(number) AS first, max(number) AS last FROM reported GROUP BY ALL),
    missed AS (SELECT s.*, p.number FROM spans s JOIN periods p ON p.number > s.first
               ANTI JOIN reported r ON r.provider_id = s.provider_id AND r.campus = s.campus AND r.number = p.number),
    runs AS (SELECT *, number - row_number() OVER (PARTITION BY provider_id, campus ORDER BY number) AS run FROM missed),
    gaps AS (SELECT provider_id, campus, min(number) AS a, max(number) AS b, count(*) AS missed_periods, max(last) > max(number) AS reported_again
             FROM runs GROUP BY provider_id, campus, run)
SELECT provider_id, campus AS hospital_name, f.measure_start_date AS first_start_date, f.measure_end_date AS first_end_date,
    l.measure_start_date AS last_start_date, l.measure_end_date AS last_end_date, missed_periods, reported_again
FROM gaps JOIN periods f ON f.number = a JOIN periods l ON l.number = b"""
