"""Cleaning, validating and merging delivered survey rows; the provider registry.

Every job here is a narrow pass over the raw rows (typing, filters) or picks a
version per key of a small grain, so work splits evenly over tasks however the
rows are skewed across providers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorecard.functions.numbers import parse_number, trim_whitespace
from scorecard.operators.clean import (
    clean_survey,
    distinct_values as distinct_tuples,
    is_available,
    matching_questions,
    positive_with_rate,
)
from scorecard.operators.joins import broadcast_if_small
from scorecard.operators.merge import latest_per_key
from scorecard.operators.updates import update_from
from scorecard.plans.common import (
    CLEAN_ROWS_CTE,
    cleaned_rows,
    date_sql,
    decimal_sql,
    output_dir,
    survey_clean_select,
    survey_rows,
)
from scorecard.schema import RAW_COLUMNS, VALUE_TYPES
from scorecard.sources.tables import read_input, read_table, write_table

# Survey texts that mark star-rating and linear-score questions.
QUESTION_MARKERS = ["star rating", "linear mean"]
# Reasons a delivered row is held back, in the order the rules are applied.
UNKNOWN_MEASURE = "unknown measure"
BAD_PERIOD = "bad period"
# The merge key of a delivered survey row: hospital, measure and period.
MERGE_KEY = ["provider_id", "hospital_name", "measure_id", "measure_start_date", "measure_end_date"]
# How many leading parts of the merge key name the hospital, whose rows are shuffled together.
HOSPITAL_PARTS = 2


def survey_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed survey rows, one per raw row: sentinels to NULL, numbers, ZIPs and dates parsed."""
    return cleaned_rows(spark, data_dir)


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw text of the five value columns with the number it parses to."""
    raw = survey_rows(spark, data_dir)
    value_cols = list(VALUE_TYPES)
    long = raw.select(*value_cols).unpivot([], value_cols, "column_name", "raw_text")
    texts = long.distinct()
    return texts.select("column_name", "raw_text", parse_number("raw_text", "double").alias("value"))


def filter_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose response rate is present and is not a sentinel."""
    return survey_rows(spark, data_dir).filter(is_available("survey_response_rate_percent"))


def filter_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows with a positive linear score and a known response rate."""
    return positive_with_rate(cleaned_rows(spark, data_dir))


def filter_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct questions that are star ratings or linear mean scores."""
    return matching_questions(survey_rows(spark, data_dir), QUESTION_MARKERS)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct measure code and period tuples, exactly as delivered."""
    return distinct_tuples(survey_rows(spark, data_dir), ["measure_id", "measure_start_date", "measure_end_date"])


# --- validation ----------------------------------------------------------------


def with_rejection_reason(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Raw rows with ``reason``: the first validation rule they fail, else NULL.

    Rules, in order: the measure code must be an active catalog code (exact
    text); both period dates must parse and the end may not precede the
    start. The catalog is one row per code, so its broadcast is bounded.
    """
    codes = catalog.filter(F.col("active")).select(F.col("measure_id").alias("_code")).distinct()
    joined = raw.join(broadcast_if_small(codes), raw["measure_id"] == F.col("_code"), "left")
    clean = cleaned_rows_of(joined)
    start, end = F.col("_start"), F.col("_end")
    reason = (
        F.when(F.col("_code").isNull(), F.lit(UNKNOWN_MEASURE))
        .when(start.isNull() | end.isNull() | (end < start), F.lit(BAD_PERIOD))
    )
    return clean.withColumn("reason", reason).drop("_code", "_start", "_end")


def cleaned_rows_of(raw: DataFrame) -> DataFrame:
    """Attach the parsed period dates as ``_start``/``_end`` without touching the raw text."""
    from scorecard.functions.dates import parse_period_date

    return raw.withColumn("_start", parse_period_date("measure_start_date")).withColumn(
        "_end", parse_period_date("measure_end_date")
    )


def _validated(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_rejection_reason(survey_rows(spark, data_dir), read_input(spark, data_dir, "measure_catalog"))


def survey_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows failing validation, unchanged, with the first rule each fails."""
    tagged = _validated(spark, data_dir)
    return tagged.filter(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason")


def survey_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean and validate raw rows; write the cleaned table and the quarantine table.

    Each table is written by its own pass over the input (a second scan is
    cheaper than storing the tagged rows once more). The row counts are then
    checked from the written files: passed plus quarantined must equal the
    input. Returns the cleaned table as stored.
    """
    from scorecard.operators.clean import clean_survey

    target = output_dir(spark, "survey_ingest", out_dir)
    raw = survey_rows(spark, data_dir)
    tagged = _validated(spark, data_dir)
    passed_path = write_table(clean_survey(tagged.filter(F.col("reason").isNull()).select(*RAW_COLUMNS)), f"{target}/survey_clean")
    held_path = write_table(tagged.filter(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason"), f"{target}/survey_quarantine")
    passed, held = read_table(spark, passed_path), read_table(spark, held_path)
    n_in, n_passed, n_held = raw.count(), passed.count(), held.count()
    if n_passed + n_held != n_in:
        raise RuntimeError(f"ingest lost rows: {n_passed} passed + {n_held} held != {n_in} read")
    return passed


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows per reason and delivered file, to find broken deliveries."""
    held = survey_quarantine(spark, data_dir)
    return held.groupBy("reason", "source_file").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


# --- registry and redeliveries -------------------------------------------------


def registry_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest version of each provider in the registry."""
    return latest_per_key(read_input(spark, data_dir, "provider_registry"), ["provider_id"], "updated_at")


def registry_zip_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows whose missing ZIP is filled from the provider's current entry at the same address.

    Only rows without a ZIP take part in the join; the others pass straight
    through, so the shuffle is limited to the rows that need a lookup.
    """
    raw = survey_rows(spark, data_dir)
    current = registry_current(spark, data_dir).select(
        "provider_id", "address", F.col("zip_code").alias("_registry_zip")
    )
    # Padding keeps NULL as NULL, so the split can be made on the raw column,
    # where the scan skips row groups that hold no missing ZIP at all.
    present = clean_survey(raw.filter(F.col("zip_code").isNotNull()))
    missing = clean_survey(raw.filter(F.col("zip_code").isNull()))
    filled = update_from(missing, current, ["provider_id", "address"], "zip_code", "_registry_zip", when="null")
    return present.unionByName(filled)


def merge_key_columns() -> list:
    """The merge key as expressions: the hospital name without surrounding white space."""
    return [trim_whitespace("hospital_name") if c == "hospital_name" else F.col(c) for c in MERGE_KEY]


def survey_redelivery_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, measures: Sequence[str] | None = None
) -> DataFrame:
    """One current row per hospital, measure and period: the latest delivery wins.

    With ``measures`` only the rows of these measure codes are merged.

    The merge is an upsert into a stored current table (see
    :func:`scorecard.streaming.upsert.upsert_latest`), so running it again
    on the same input leaves the table unchanged.
    """
    from scorecard.streaming.upsert import read_current, upsert_latest

    target = f"{output_dir(spark, 'survey_redelivery_merge', out_dir)}/current"
    rows = cleaned_rows(spark, data_dir)
    if measures is not None:
        rows = rows.filter(F.col("measure_id").isin(list(measures)))
    upsert_latest(rows, target)
    return read_current(spark, target, merge_key_columns(), "received_at", rows.schema, HOSPITAL_PARTS)


def missing_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active measures that a hospital's delivered period lacks, to ask the sender for them.

    All deliveries of a hospital and period count together, and suppressed
    values count as delivered. Each period's delivered codes are gathered as a
    set, which can't outgrow the catalog of active measures.
    """
    active = read_input(spark, data_dir, "measure_catalog").filter("active").select("measure_id", "question")
    codes = [r.measure_id for r in active.select("measure_id").distinct().collect()]
    every = F.array(*map(F.lit, codes)).cast("array<string>")
    period = ["provider_id", "hospital_name", "measure_start_date", "measure_end_date"]
    rows = cleaned_rows(spark, data_dir).dropna(subset=period[2:])
    rows = rows.withColumn("hospital_name", trim_whitespace("hospital_name"))
    delivered = F.collect_set(F.when(F.col("measure_id").isin(codes), F.col("measure_id")))
    lacking = rows.groupBy(*period).agg(F.array_except(every, delivered).alias("codes"))
    return lacking.select(*period, F.explode("codes").alias("measure_id")).join(broadcast_if_small(active), "measure_id").select(
        *period, "measure_id", "question"
    )


def redelivery_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value columns that a later delivery changed, per hospital, measure and period.

    The rows are shuffled once by hospital, where they compress well, and sorted by merge key and receipt time; a key's
    first row then meets its last one. Keys whose earliest and latest rows came in
    different files are compared on the five value columns; each column that
    differs, NULL counting as a value, gives one row with both values.
    """
    clean = cleaned_rows(spark, data_dir)
    values = list(VALUE_TYPES)
    keys = [f"_k{i}" for i in range(len(MERGE_KEY))]
    keyed = clean.withColumns(dict(zip(keys, merge_key_columns()))).repartition(*keys[:HOSPITAL_PARTS])
    order = Window.partitionBy(*keys).orderBy("received_at", *[c for c in clean.columns if c != "received_at"])
    version = F.struct("source_file", *values)
    latest = F.last(version).over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    pairs = keyed.select(*keys, version.alias("_first"), latest.alias("_latest"), F.row_number().over(order).alias("_n")).filter("_n = 1")
    pairs = pairs.select(*[F.col(k).alias(c) for k, c in zip(keys, MERGE_KEY)], "_first", "_latest")
    redelivered = pairs.filter(~F.col("_first.source_file").eqNullSafe(F.col("_latest.source_file")))
    changes = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_first.{c}").cast("double").alias("first_value"),
                F.col(f"_latest.{c}").cast("double").alias("latest_value"),
            )
            for c in values
        ]
    )
    long = redelivered.select(
        *MERGE_KEY,
        F.col("_first.source_file").alias("first_file"),
        F.col("_latest.source_file").alias("latest_file"),
        F.inline(changes),
    )
    return long.filter(~F.col("first_value").eqNullSafe(F.col("latest_value"))).select(
        *MERGE_KEY, "column_name", "first_value", "latest_value", "first_file", "latest_file"
    )


# --- SQL statements of the results -----------------------------------------

SURVEY_CLEAN_SQL = f"WITH {CLEAN_ROWS_CTE}\nSELECT * FROM survey_clean"
SENTINEL_TO_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{c}' AS column_name, {c} AS raw_text, {decimal_sql(c)} AS value FROM survey_rows"
    for c in VALUE_TYPES
)
FILTER_AVAILABLE_SQL = """SELECT * FROM survey_rows
WHERE survey_response_rate_percent IS NOT NULL
  AND survey_response_rate_percent NOT IN ('Not Available', 'Not Applicable')"""
FILTER_PREDICATES_SQL = f"""WITH {CLEAN_ROWS_CTE}
SELECT * FROM survey_clean WHERE linear_mean_value > 0 AND survey_response_rate_percent IS NOT NULL"""
FILTER_LIKE_SQL = """SELECT DISTINCT question AS survey_question FROM survey_rows
WHERE contains(lower(question), 'star rating') OR contains(lower(question), 'linear mean')"""
DISTINCT_VALUES_SQL = "SELECT DISTINCT measure_id, measure_start_date, measure_end_date FROM survey_rows"
_REASON_SQL = f"""CASE WHEN measure_id IS NULL OR measure_id NOT IN (SELECT measure_id FROM measure_catalog WHERE active) THEN '{UNKNOWN_MEASURE}'
       WHEN {date_sql('measure_start_date')} IS NULL OR {date_sql('measure_end_date')} IS NULL
         OR {date_sql('measure_end_date')} < {date_sql('measure_start_date')} THEN '{BAD_PERIOD}' END"""
_TAGGED = f"(SELECT *, {_REASON_SQL} AS reason FROM survey_rows)"
SURVEY_QUARANTINE_SQL = f"SELECT * FROM {_TAGGED} WHERE reason IS NOT NULL"
SURVEY_INGEST_SQL = survey_clean_select(f"(SELECT * FROM {_TAGGED} WHERE reason IS NULL)")
REGISTRY_CURRENT_SQL = """SELECT DISTINCT * FROM provider_registry p
WHERE updated_at = (SELECT max(updated_at) FROM provider_registry q WHERE q.provider_id IS NOT DISTINCT FROM p.provider_id)"""
REGISTRY_ZIP_BACKFILL_SQL = f"""WITH {CLEAN_ROWS_CTE},
    cur AS ({REGISTRY_CURRENT_SQL})
SELECT c.* REPLACE (coalesce(c.zip_code, r.zip_code) AS zip_code)
FROM survey_clean c LEFT JOIN cur r ON c.zip_code IS NULL AND c.provider_id = r.provider_id AND c.address = r.address"""
_KEY_SQL = "provider_id, regexp_replace(hospital_name, '^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$', '', 'g'), measure_id, measure_start_date, measure_end_date"
SURVEY_REDELIVERY_MERGE_SQL = f"""WITH {CLEAN_ROWS_CTE},
    d AS (SELECT DISTINCT * FROM survey_clean),
    ranked AS (SELECT *, max(received_at) OVER (PARTITION BY {_KEY_SQL}) AS latest FROM d)
SELECT * EXCLUDE (latest) FROM ranked WHERE received_at = latest"""
_PERIOD_SQL = _KEY_SQL.replace(", measure_id", " AS hospital_name")
MISSING_MEASURES_SQL = f"""WITH {CLEAN_ROWS_CTE},
    delivered AS (SELECT {_PERIOD_SQL}, measure_id FROM survey_clean
                  WHERE measure_start_date IS NOT NULL AND measure_end_date IS NOT NULL),
    active AS (SELECT measure_id, question FROM measure_catalog WHERE active),
    due AS (SELECT DISTINCT d.* EXCLUDE (measure_id), a.measure_id FROM delivered d CROSS JOIN active a)
SELECT lacking.*, question FROM (SELECT * FROM due EXCEPT SELECT * FROM delivered) lacking JOIN active USING (measure_id)"""
QUARANTINE_SUMMARY_SQL = f"""SELECT reason, source_file, count(*) AS rows
FROM ({SURVEY_QUARANTINE_SQL}) GROUP BY reason, source_file"""
