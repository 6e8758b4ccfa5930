"""Score reports over the cleaned survey rows.

Rows are aggregated by their own attributes; reports per hospital look up the
dimension's ids for the few result rows, and reports per state need none.
Aggregation runs in two steps: per report group and gate entity (hospital
and period) with map-side partial sums, then per report group. The hot
provider is many hospitals, so no entity holds a large share of rows after
the first step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorecard.functions.numbers import units_to_value, value_to_units
from scorecard.functions.text import contains_ignoring_ascii_case, equals_ignoring_case_and_space
from scorecard.operators.joins import null_safe_join
from scorecard.operators.keys import with_position
from scorecard.operators.reports import (
    GATE_ENTITY,
    plain_mean,
    tag_topics,
    topic_flags,
    top_k,
    top_k_with_overall,
    topic_flag,
    topic_scores,
    volume_gate,
    weighted_mean as weighted_mean_by,
)
from scorecard.operators.star import StarSchema, by_hospital
from scorecard.plans.common import (
    CLEAN_ROWS_CTE,
    STAR_CTES,
    STAR_SCHEMA_CTES,
    cleaned_rows,
    keyed_rows_sql,
    output_dir,
    rounded_ratio_sql,
    star_schema,
    survey_clean_select,
    with_star,
)
from scorecard.schema import STATE_SCORE_COLUMNS, SURVEY_GRAIN, TOPICS, topic_pattern
from scorecard.session import checkpoint_root
from scorecard.sources.csv import read_csv, write_csv

HOSPITAL_COLUMNS = ["hospital_id", "hospital_name", "zip_code", "state"]
STATE_TOPICS = [t for t in TOPICS if t[1] in STATE_SCORE_COLUMNS]
OVERALL_LABEL = "All States Average"
DEFAULT_DRILLDOWN_STATE = "TX"


def tagged_rows(clean: DataFrame) -> DataFrame:
    """Cleaned rows by hospital, carrying one flag per topic."""
    return by_hospital(clean).withColumns(topic_flags("survey_question"))


def min_volume_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed surveys per hospital, each hospital and period once, against the minimum."""
    star = star_schema(spark, data_dir)
    return star.with_hospital_ids(volume_gate(by_hospital(star.clean), ["hospital_id"], flag=True))


def scores_by_attributes(clean: DataFrame) -> DataFrame:
    """Ten gated topic scores per hospital over positive linear scores, with its attributes for an id."""
    return topic_scores(tagged_rows(clean.filter(F.col("linear_mean_value") > 0)), HOSPITAL_COLUMNS, TOPICS)


def hospital_scores_from(star: StarSchema) -> DataFrame:
    """Ten gated topic scores per hospital, with the dimension's ids."""
    return star.with_hospital_ids(scores_by_attributes(star.clean))


def hospital_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten topic scores per hospital with enough surveys."""
    return hospital_scores_from(star_schema(spark, data_dir))


def state_scores_from(clean: DataFrame, weighted: bool = False) -> DataFrame:
    """Six gated topic scores per state, plain or weighted by completed surveys."""
    qualifying = tagged_rows(clean.filter(F.col("linear_mean_value").isNotNull()))
    weight = "number_of_completed_surveys" if weighted else None
    return topic_scores(qualifying, ["state"], STATE_TOPICS, weight=weight)


def state_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six topic scores per state, plain means."""
    return state_scores_from(cleaned_rows(spark, data_dir))


def state_scores_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six topic scores per state, weighted by completed surveys."""
    return state_scores_from(cleaned_rows(spark, data_dir), weighted=True)


def hospital_question_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hospital and linear-score question, the mean in that question's topic column."""
    star = star_schema(spark, data_dir)
    rows = tagged_rows(star.clean).filter(
        F.col("linear_mean_value").isNotNull()
        & contains_ignoring_ascii_case("survey_question", "linear mean score")
    )
    scores = star.with_hospital_ids(topic_scores(rows, [*HOSPITAL_COLUMNS, "survey_question"], TOPICS))
    return scores.select(*HOSPITAL_COLUMNS, *[c for _, c in TOPICS], "survey_question")


def state_weighted_rates(clean: DataFrame) -> DataFrame:
    """Response rate per state weighted by completed surveys, rounded to two places."""
    return weighted_mean_by(
        clean, ["state"], "survey_response_rate_percent", "number_of_completed_surveys", "avg_survey_response_rate"
    )


def weighted_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response rate per state weighted by completed surveys."""
    return state_weighted_rates(cleaned_rows(spark, data_dir))


def weighted_state_top3_from(clean: DataFrame) -> DataFrame:
    """The three best states by weighted response rate, then the all-states average."""
    return top_k_with_overall(state_weighted_rates(clean), "state", "avg_survey_response_rate", 3, OVERALL_LABEL)


def weighted_state_top3(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The three best states by weighted response rate plus the average, written as CSV."""
    report = weighted_state_top3_from(cleaned_rows(spark, data_dir))
    path = write_csv(report, f"{output_dir(spark, 'weighted_state_top3', out_dir)}/report", single_file=True)
    return read_csv(spark, path, schema=report.schema, multi_line=True)


def city_star_rating(spark: SparkSession, data_dir: str, city: str | None = None) -> DataFrame:
    """Mean star rating and survey volume of the hospitals in one city.

    Without ``city`` the city with the most survey rows is used.
    """
    rows = by_hospital(cleaned_rows(spark, data_dir))
    if city is None:
        top = rows.groupBy("city").count().orderBy(F.col("count").desc(), F.col("city").asc_nulls_last()).first()
        city = top["city"] if top is not None else ""
    chosen = rows.filter(equals_ignoring_case_and_space("city", city))
    entity = chosen.groupBy(*GATE_ENTITY).agg(
        F.max("number_of_completed_surveys").alias("_v"),
        F.sum("patient_survey_star_rating").alias("_stars"),
        F.count("patient_survey_star_rating").alias("_n"),
    )
    return entity.agg(
        F.lit(city).alias("city"),
        (F.sum("_stars") / F.sum("_n")).cast("double").alias("avg_star_rating"),
        F.sum("_v").cast("bigint").alias("completed_surveys"),
    )


def state_scores_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """State topic scores under the earlier report rules, for reconciling with reports made by them.

    Missing numbers count as zero, a row counts once per star-rating footnote that
    its question and answer ever came with, and the gate adds the survey count of
    every row. The footnotes are counted first, so that no row is repeated.
    """
    checkpoint_root(spark)
    question = ["survey_question", "answer_description"]
    footnotes = by_hospital(cleaned_rows(spark, data_dir)).select(*SURVEY_GRAIN).distinct()
    repeats = footnotes.groupBy(*question).agg(F.count("*").alias("_repeats")).checkpoint()
    rows = by_hospital(cleaned_rows(spark, data_dir, on_invalid="zero"))
    rows = null_safe_join(rows, tag_topics(repeats, STATE_TOPICS), question)
    rows = rows.withColumn("number_of_completed_surveys", F.col("number_of_completed_surveys") * F.col("_repeats"))
    return topic_scores(rows, ["state"], STATE_TOPICS, weight="_repeats", gate="row_sum")


def _state_plain_rates(clean: DataFrame) -> DataFrame:
    return plain_mean(clean, ["state"], "survey_response_rate_percent", "avg_survey_response_rate")


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three states with the highest plain mean response rate."""
    rates = _state_plain_rates(cleaned_rows(spark, data_dir))
    return top_k(rates, "avg_survey_response_rate", 3, ["state"])


def top_states_with_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best states by plain mean response rate, then the mean over all states."""
    rates = _state_plain_rates(cleaned_rows(spark, data_dir))
    return top_k_with_overall(rates, "state", "avg_survey_response_rate", 3, OVERALL_LABEL)


def state_drilldown(spark: SparkSession, data_dir: str, state: str = DEFAULT_DRILLDOWN_STATE) -> DataFrame:
    """The hundred lowest linear scores of one state, with hospital and question."""
    star = star_schema(spark, data_dir)
    rows = star.with_hospital_ids(
        by_hospital(star.clean).filter(
            (F.col("state") == state)
            & F.col("linear_mean_value").isNotNull()
            & contains_ignoring_ascii_case("survey_question", "linear mean score")
        )
    )
    cols = ["hospital_id", "hospital_name", "source_measure_id", "measure_start_date", "survey_question", "linear_mean_value"]
    order = [
        F.col("linear_mean_value").asc(),
        *[F.col(c).asc_nulls_first() for c in ["hospital_id", "source_measure_id", "measure_start_date", "survey_question"]],
    ]
    return rows.select(*cols).orderBy(*order).limit(100)


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospitals ranked by overall score, highest first, ties by id, with positions.

    Positions come from a range-partitioned sort with per-partition offsets,
    so the ranking never passes through one task.
    """
    scores = hospital_scores(spark, data_dir).select("hospital_id", "hospital_name", "overall_score")
    ranked = with_position(
        scores, [F.col("overall_score").desc_nulls_last(), F.col("hospital_id").asc()], "position"
    )
    return ranked.select("position", "hospital_id", "hospital_name", "overall_score")


def state_scores_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weighted state topic scores written as a headed CSV report, read back."""
    report = state_scores_weighted(spark, data_dir)
    path = write_csv(report, f"{output_dir(spark, 'state_scores_export', out_dir)}/state_scores", single_file=True)
    return read_csv(spark, path, schema=report.schema, multi_line=True)


def hospital_scores_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hospital topic scores written as headed CSV files, read back with their types."""
    report = hospital_scores(spark, data_dir)
    path = write_csv(report, f"{output_dir(spark, 'hospital_scores_export', out_dir)}/hospital_scores")
    return read_csv(spark, path, schema=report.schema, multi_line=True)


TREND_GROUP = ["hospital_id", "hospital_name", "measure_start_date"]
OVERALL_TOPIC = [t for t in TOPICS if t[1] == "overall_score"]


def hospital_overall_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hospital's gated overall score per reporting period and its change since the last one.

    Scores are gated per hospital and period like the hospital report. The
    previous period is the hospital's latest earlier reported period; the
    window runs per hospital, whose rows are one per period.
    """
    star = star_schema(spark, data_dir)
    rows = tagged_rows(star.clean.filter(F.col("linear_mean_value") > 0))
    per_period = star.with_hospital_ids(topic_scores(rows, TREND_GROUP, OVERALL_TOPIC))
    previous = F.lag("overall_score").over(Window.partitionBy("hospital_id").orderBy(F.col("measure_start_date").asc_nulls_first()))
    change = units_to_value(value_to_units("overall_score") - value_to_units(previous))
    return per_period.select(*TREND_GROUP, "overall_score", previous.alias("previous_overall_score"), change.alias("change"))


def state_topic_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and topic score, the best and the worst gated hospital.

    Hospital scores are unpivoted to one row per hospital and topic; the
    best and worst pick is a ``max``/``min`` over a struct (score, then the
    smaller hospital id on ties), aggregated partially before the shuffle.
    """
    scores = hospital_scores(spark, data_dir)
    score_cols = [c for _, c in TOPICS]
    long = scores.select("state", "hospital_id", *score_cols).unpivot(
        ["state", "hospital_id"], score_cols, "topic", "score"
    ).filter(F.col("score").isNotNull())
    best = F.max(F.struct(F.col("score"), (-F.col("hospital_id")).alias("neg_id")))
    worst = F.min(F.struct(F.col("score"), F.col("hospital_id").alias("id")))
    picked = long.groupBy("state", "topic").agg(best.alias("_best"), worst.alias("_worst"))
    return picked.select(
        "state",
        "topic",
        (-F.col("_best.neg_id")).alias("best_hospital_id"),
        F.col("_best.score").alias("best_score"),
        F.col("_worst.id").alias("worst_hospital_id"),
        F.col("_worst.score").alias("worst_score"),
    )


# --- SQL statements of the results -----------------------------------------


def _flag_sql(label: str, col: str = "survey_question") -> str:
    return f"contains(lower({col}), '{topic_pattern(label).lower()}')"


def _gate_sql(group: list[str], rows: str) -> str:
    """SQL: per-group volume, each hospital and period counted once with its largest count."""
    g = ", ".join(group)
    entity = "".join(f", {c}" for c in GATE_ENTITY if c not in group)
    return f"""(SELECT {g}, CAST(sum(v) AS BIGINT) AS volume FROM (
        SELECT {g}{entity}, max(number_of_completed_surveys) AS v
        FROM {rows} GROUP BY ALL) GROUP BY ALL)"""


def scores_sql(group: list[str], rows: str, topics, weighted: bool = False) -> str:
    """SQL: gated topic scores of ``rows`` per ``group``."""
    g = ", ".join(group)
    on = " AND ".join(f"q.{c} IS NOT DISTINCT FROM v.{c}" for c in group)
    cols = []
    for label, out in topics:
        f = _flag_sql(label, "q.survey_question")
        if weighted:
            both = f"{f} AND q.linear_mean_value IS NOT NULL AND q.number_of_completed_surveys IS NOT NULL"
            num = f"sum(CASE WHEN {both} THEN CAST(q.linear_mean_value AS DECIMAL(20,6)) * q.number_of_completed_surveys END)"
            den = f"sum(CASE WHEN {both} THEN q.number_of_completed_surveys END)"
        else:
            num = f"sum(CASE WHEN {f} THEN CAST(q.linear_mean_value AS DECIMAL(20,6)) END)"
            den = f"count(CASE WHEN {f} THEN q.linear_mean_value END)"
        cols.append(f"{rounded_ratio_sql(num, den)} AS {out}")
    sel = ", ".join(f"q.{c}" for c in group)
    return f"""SELECT {sel}, {', '.join(cols)}
FROM {rows} q JOIN {_gate_sql(group, rows)} v ON {on}
WHERE v.volume >= 100
GROUP BY {sel}"""


MIN_VOLUME_GATE_SQL = with_star(
    f"SELECT hospital_id, volume AS completed_surveys, coalesce(volume >= 100, false) AS passes FROM {_gate_sql(['hospital_id'], 'star_join')}"
)
HOSPITAL_SCORES_SQL = with_star(
    "\n, qual AS (SELECT * FROM star_join WHERE linear_mean_value > 0)\n"
    + scores_sql(HOSPITAL_COLUMNS, "qual", TOPICS)
).replace("\n, qual", ",\n    qual", 1).replace(")\n,", "),", 1)
STATE_SCORES_SQL = with_star(
    f"SELECT * FROM ({scores_sql(['state'], '(SELECT * FROM star_join WHERE linear_mean_value IS NOT NULL)', STATE_TOPICS)})"
)
STATE_SCORES_WEIGHTED_SQL = with_star(
    f"SELECT * FROM ({scores_sql(['state'], '(SELECT * FROM star_join WHERE linear_mean_value IS NOT NULL)', STATE_TOPICS, weighted=True)})"
)
HOSPITAL_QUESTION_SCORES_SQL = with_star(
    f"""SELECT {', '.join(HOSPITAL_COLUMNS)}, {', '.join(c for _, c in TOPICS)}, survey_question FROM ({scores_sql([*HOSPITAL_COLUMNS, 'survey_question'],
        "(SELECT * FROM star_join WHERE linear_mean_value IS NOT NULL AND contains(lower(survey_question), 'linear mean score'))", TOPICS)})"""
)
_STATE_WEIGHTED_RATES = f"""SELECT g.state, {rounded_ratio_sql('sum(CAST(f.survey_response_rate_percent AS DECIMAL(20,6)) * f.number_of_completed_surveys)', 'sum(f.number_of_completed_surveys)')} AS avg_survey_response_rate
    FROM fact_survey f JOIN dim_geography g ON f.country_id = g.country_id
    WHERE f.survey_response_rate_percent IS NOT NULL AND f.number_of_completed_surveys IS NOT NULL
    GROUP BY g.state"""
WEIGHTED_MEAN_SQL = with_star(_STATE_WEIGHTED_RATES)
_STATE_PLAIN_RATES = f"""SELECT g.state, {rounded_ratio_sql('sum(CAST(f.survey_response_rate_percent AS DECIMAL(20,6)))', 'count(*)')} AS avg_survey_response_rate
    FROM fact_survey f JOIN dim_geography g ON f.country_id = g.country_id
    WHERE f.survey_response_rate_percent IS NOT NULL
    GROUP BY g.state"""


def _top3_with_overall_sql(rates: str) -> str:
    return with_star(
        f""", rates AS ({rates}),
    known AS (SELECT * FROM rates WHERE avg_survey_response_rate IS NOT NULL)
SELECT * FROM (SELECT state, avg_survey_response_rate FROM known
               ORDER BY avg_survey_response_rate DESC, state ASC NULLS FIRST LIMIT 3)
UNION ALL
SELECT '{OVERALL_LABEL}', {rounded_ratio_sql('sum(CAST(round(avg_survey_response_rate * 100) AS BIGINT))', 'count(*) * 100')}
FROM known HAVING count(*) > 0"""
    ).replace("\n, rates", ",\n    rates", 1).replace("JOIN dim_survey s ON f.survey_id = s.survey_id)\n,", "JOIN dim_survey s ON f.survey_id = s.survey_id),")


WEIGHTED_STATE_TOP3_SQL = _top3_with_overall_sql(_STATE_WEIGHTED_RATES)
TOP_STATES_WITH_OVERALL_SQL = _top3_with_overall_sql(_STATE_PLAIN_RATES)
TOP_STATES_SQL = with_star(
    f"SELECT * FROM ({_STATE_PLAIN_RATES}) ORDER BY avg_survey_response_rate DESC NULLS LAST, state ASC NULLS FIRST LIMIT 3"
)
STATE_DRILLDOWN_SQL = with_star(
    """SELECT hospital_id, hospital_name, source_measure_id, measure_start_date, survey_question, linear_mean_value
FROM star_join
WHERE state = 'TX' AND linear_mean_value IS NOT NULL AND contains(lower(survey_question), 'linear mean score')
ORDER BY linear_mean_value, hospital_id, source_measure_id, measure_start_date NULLS FIRST, survey_question NULLS FIRST
LIMIT 100"""
)
STATE_SCORES_AS_WRITTEN_SQL = f"""WITH {CLEAN_ROWS_CTE},
    {STAR_SCHEMA_CTES},
    zeroed AS ({survey_clean_select(zero=True)}),
    rows AS (SELECT g.state, h.hospital_id, c.measure_start_date, c.measure_end_date, c.linear_mean_value,
                    c.number_of_completed_surveys, s.survey_question
             FROM {keyed_rows_sql(clean='zeroed', survey_on='question_answer')}),
    vol AS (SELECT state, sum(number_of_completed_surveys) AS volume FROM rows GROUP BY state)
SELECT r.state, {', '.join(f"{rounded_ratio_sql(f'sum(CASE WHEN {_flag_sql(label)} THEN CAST(linear_mean_value AS DECIMAL(20,6)) END)', f'count(CASE WHEN {_flag_sql(label)} THEN linear_mean_value END)')} AS {out}" for label, out in STATE_TOPICS)}
FROM rows r JOIN vol v ON r.state IS NOT DISTINCT FROM v.state
WHERE v.volume >= 100
GROUP BY r.state"""
SORT_ROWS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY overall_score DESC NULLS LAST, hospital_id ASC) AS BIGINT) AS position,
    hospital_id, hospital_name, overall_score
FROM ({HOSPITAL_SCORES_SQL})"""
_CITY_MATCH = "lower(regexp_replace(city, '^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$', '', 'g'))"
CITY_STAR_RATING_SQL = f"""WITH {STAR_CTES},
    pick AS (SELECT city FROM star_join GROUP BY city ORDER BY count(*) DESC, city ASC NULLS LAST LIMIT 1),
    chosen AS (SELECT * FROM star_join WHERE {_CITY_MATCH} = (SELECT {_CITY_MATCH} FROM pick)),
    entity AS (SELECT hospital_id, measure_start_date, measure_end_date, max(number_of_completed_surveys) AS v
               FROM chosen GROUP BY ALL)
SELECT (SELECT city FROM pick) AS city, CAST(avg(patient_survey_star_rating) AS DOUBLE) AS avg_star_rating,
       CAST((SELECT sum(v) FROM entity) AS BIGINT) AS completed_surveys
FROM chosen"""
HOSPITAL_SCORES_EXPORT_SQL = HOSPITAL_SCORES_SQL
STATE_SCORES_EXPORT_SQL = STATE_SCORES_WEIGHTED_SQL
HOSPITAL_OVERALL_TREND_SQL = with_star(
    "\n, qual AS (SELECT * FROM star_join WHERE linear_mean_value > 0),\n"
    + f"    scored AS ({scores_sql(TREND_GROUP, 'qual', OVERALL_TOPIC)})\n"
    + """SELECT *, lag(overall_score) OVER w AS previous_overall_score,
       round(overall_score - lag(overall_score) OVER w, 2) AS change
FROM scored WINDOW w AS (PARTITION BY hospital_id ORDER BY measure_start_date ASC NULLS FIRST)"""
).replace("\n, qual", ",\n    qual", 1).replace(")\n,", "),", 1)
_TOPIC_ROWS = " UNION ALL ".join(
    f"SELECT state, hospital_id, '{c}' AS topic, {c} AS score FROM scores WHERE {c} IS NOT NULL" for _, c in TOPICS
)
STATE_TOPIC_EXTREMES_SQL = f"""WITH scores AS ({HOSPITAL_SCORES_SQL}),
    long AS ({_TOPIC_ROWS}),
    best AS (SELECT state, topic, max(score) AS best_score FROM long GROUP BY ALL),
    worst AS (SELECT state, topic, min(score) AS worst_score FROM long GROUP BY ALL)
SELECT b.state, b.topic,
       (SELECT min(hospital_id) FROM long l WHERE l.state IS NOT DISTINCT FROM b.state AND l.topic = b.topic AND l.score = b.best_score) AS best_hospital_id,
       b.best_score,
       (SELECT min(hospital_id) FROM long l WHERE l.state IS NOT DISTINCT FROM b.state AND l.topic = b.topic AND l.score = w.worst_score) AS worst_hospital_id,
       w.worst_score
FROM best b JOIN worst w ON b.state IS NOT DISTINCT FROM w.state AND b.topic = w.topic"""
