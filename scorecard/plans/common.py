"""Inputs shared by the jobs, and the SQL that states them for checks.

The ``*_CTE`` texts are SQL ``WITH`` items over the input tables
``survey_rows``, ``provider_registry`` and ``measure_catalog``; the jobs'
check queries are built from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorecard.operators.clean import clean_survey
from scorecard.operators.star import StarSchema, build_star_schema
from scorecard.session import new_work_dir
from scorecard.sources.tables import read_input


def survey_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw survey rows, every value as delivered text."""
    return read_input(spark, data_dir, "survey_rows")


def cleaned_rows(spark: SparkSession, data_dir: str, on_invalid: str = "null") -> DataFrame:
    """Survey rows typed: sentinels to NULL, numbers parsed, ZIP padded, dates parsed."""
    return clean_survey(survey_rows(spark, data_dir), on_invalid)


def star_schema(spark: SparkSession, data_dir: str) -> StarSchema:
    """The four dimensions over all cleaned survey rows."""
    return build_star_schema(cleaned_rows(spark, data_dir))


def output_dir(spark: SparkSession, name: str, out_dir: str | None) -> str:
    """Where a job writes: the folder given, or a new one under the checkpoint folder."""
    return out_dir.rstrip("/") if out_dir else new_work_dir(spark, name)


# --- SQL statements of the shared inputs -------------------------------------

_WS = r"[ \t\n\r\f\x0B]"


def trimmed_sql(col: str) -> str:
    """SQL: ``col`` without leading and trailing white space."""
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


def decimal_sql(col: str) -> str:
    """SQL: ``col`` as a double when it is a plain decimal number, else NULL."""
    t = trimmed_sql(col)
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        f"THEN TRY_CAST({t} AS DOUBLE) END"
    )


def whole_sql(col: str, sql_type: str) -> str:
    """SQL: ``col`` as a whole number of ``sql_type``, else NULL."""
    t = trimmed_sql(col)
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.0*)?') "
        f"THEN TRY_CAST(regexp_replace({t}, '\\.0*$', '') AS {sql_type}) END"
    )


def date_sql(col: str) -> str:
    """SQL: ``MM/dd/yy`` (year 2000 + yy) or ``MM/dd/yyyy`` as a date, else NULL."""
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{2}}') "
        f"THEN CAST(try_strptime(substr({col}, 1, 6) || '20' || substr({col}, 7, 2), '%m/%d/%Y') AS DATE) "
        f"WHEN regexp_full_match({col}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({col}, '%m/%d/%Y') AS DATE) END"
    )


def rounded_ratio_sql(num: str, den: str, places: int = 2) -> str:
    """SQL: ``num / den`` rounded half away from zero, computed in whole numbers.

    Both sides are scaled to integers (six decimals kept) so no binary
    fraction decides a tie.
    """
    scale = 10**places
    n = f"CAST(({num}) * 1000000 AS HUGEINT)"
    d = f"CAST(({den}) * 1000000 AS HUGEINT)"
    units = f"((abs({n}) * {2 * scale} + abs({d})) // (2 * abs({d})))"
    return f"CASE WHEN ({den}) <> 0 THEN sign({n}) * sign({d}) * {units} / {float(scale)} END"


def survey_clean_select(source: str = "survey_rows", zero: bool = False) -> str:
    """SQL: the cleaned survey rows of ``source``; ``zero`` turns missing numbers into 0."""

    def z(e: str) -> str:
        return f"coalesce({e}, 0)" if zero else e

    return f"""SELECT provider_id, hospital_name, address, city, state,
      CASE WHEN length(zip_code) < 5 THEN lpad(zip_code, 5, '0') ELSE zip_code END AS zip_code,
      county_name, phone_number, measure_id, question, answer_description,
      {z(whole_sql('patient_survey_star_rating', 'INTEGER'))} AS patient_survey_star_rating,
      patient_survey_star_rating_footnote,
      {z(decimal_sql('answer_percent'))} AS answer_percent,
      answer_percent_footnote,
      {z(decimal_sql('linear_mean_value'))} AS linear_mean_value,
      {z(whole_sql('number_of_completed_surveys', 'BIGINT'))} AS number_of_completed_surveys,
      number_of_completed_surveys_footnote,
      {z(decimal_sql('survey_response_rate_percent'))} AS survey_response_rate_percent,
      survey_response_rate_percent_footnote,
      {date_sql('measure_start_date')} AS measure_start_date,
      {date_sql('measure_end_date')} AS measure_end_date,
      location, source_file, received_at
    FROM {source}"""


CLEAN_ROWS_CTE = f"survey_clean AS ({survey_clean_select()})"


def _nsf(a: str, b: str, cols: list[str]) -> str:
    return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in cols)


def _asc(cols: list[str]) -> str:
    return ", ".join(f"{c} ASC NULLS FIRST" for c in cols)


def dimension_ctes(clean: str = "survey_clean", suffix: str = "") -> str:
    """SQL: the four dimensions over the cleaned rows ``clean``, named ``dim_*<suffix>``."""
    s = suffix
    return f"""dim_geography{s} AS (
      SELECT CAST(row_number() OVER (ORDER BY {_asc(['state', 'city', 'zip_code'])}) AS BIGINT) AS country_id,
             'USA' AS country_name, state, city, zip_code
      FROM (SELECT DISTINCT state, city, zip_code FROM {clean})),
    hospital_sites{s} AS (
      SELECT DISTINCT c.provider_id, c.hospital_name, c.city, c.location, g.country_id
      FROM {clean} c JOIN dim_geography{s} g ON {_nsf('c', 'g', ['state', 'city', 'zip_code'])}),
    dim_hospital{s} AS (
      SELECT CAST(row_number() OVER (ORDER BY {_asc(['provider_id', 'hospital_name', 'city', 'location', 'country_id'])}) AS BIGINT) AS hospital_id,
             country_id, provider_id, hospital_name, city, location
      FROM hospital_sites{s}),
    dim_measure{s} AS (
      SELECT CAST(row_number() OVER (ORDER BY {_asc(['source_measure_id', 'measure_start_date', 'measure_end_date'])}) AS BIGINT) AS measure_id,
             source_measure_id, measure_start_date, measure_end_date
      FROM (SELECT DISTINCT measure_id AS source_measure_id, measure_start_date, measure_end_date FROM {clean})),
    dim_survey{s} AS (
      SELECT CAST(row_number() OVER (ORDER BY {_asc(['survey_question', 'answer_description', 'patient_survey_star_rating_footnote'])}) AS BIGINT) AS survey_id,
             survey_question, answer_description, patient_survey_star_rating_footnote
      FROM (SELECT DISTINCT question AS survey_question, answer_description, patient_survey_star_rating_footnote FROM {clean}))"""


STAR_SCHEMA_CTES = dimension_ctes()

FACT_SELECT_COLUMNS = """g.country_id, h.hospital_id, m.measure_id, s.survey_id,
      c.number_of_completed_surveys, c.survey_response_rate_percent, c.linear_mean_value,
      c.answer_percent, c.patient_survey_star_rating, c.number_of_completed_surveys_footnote,
      c.survey_response_rate_percent_footnote"""


def keyed_rows_sql(clean: str = "survey_clean", survey_on: str = "null_safe", suffix: str = "") -> str:
    """SQL FROM-clause: cleaned rows joined to their four dimension rows as c, g, h, m, s."""
    s = suffix
    if survey_on == "null_safe":
        survey_cond = _nsf("c2", "s", ["survey_question", "answer_description", "patient_survey_star_rating_footnote"])
    elif survey_on == "strict":
        survey_cond = (
            "c2.survey_question = s.survey_question AND c2.answer_description = s.answer_description "
            "AND c2.patient_survey_star_rating_footnote = s.patient_survey_star_rating_footnote"
        )
    else:
        survey_cond = _nsf("c2", "s", ["survey_question", "answer_description"])
    return f"""(SELECT *, question AS survey_question FROM {clean}) c
      JOIN dim_geography{s} g ON {_nsf('c', 'g', ['state', 'city', 'zip_code'])}
      JOIN dim_hospital{s} h ON c.provider_id IS NOT DISTINCT FROM h.provider_id
        AND c.hospital_name IS NOT DISTINCT FROM h.hospital_name AND c.city IS NOT DISTINCT FROM h.city
        AND c.location IS NOT DISTINCT FROM h.location AND g.country_id = h.country_id
      JOIN dim_measure{s} m ON c.measure_id IS NOT DISTINCT FROM m.source_measure_id
        AND c.measure_start_date IS NOT DISTINCT FROM m.measure_start_date
        AND c.measure_end_date IS NOT DISTINCT FROM m.measure_end_date
      JOIN (SELECT * FROM dim_survey{s}) s ON {survey_cond.replace('c2.', 'c.')}"""


FACT_CTE = f"fact_survey AS (SELECT {FACT_SELECT_COLUMNS} FROM {keyed_rows_sql()})"

STAR_JOIN_CTE = """star_join AS (
      SELECT f.hospital_id, h.provider_id, h.hospital_name, g.state, g.city, g.zip_code,
             m.source_measure_id, m.measure_start_date, m.measure_end_date,
             s.survey_question, s.answer_description, s.patient_survey_star_rating_footnote,
             f.number_of_completed_surveys, f.survey_response_rate_percent, f.linear_mean_value,
             f.answer_percent, f.patient_survey_star_rating
      FROM fact_survey f
      JOIN dim_hospital h ON f.hospital_id = h.hospital_id
      JOIN dim_geography g ON f.country_id = g.country_id
      JOIN dim_measure m ON f.measure_id = m.measure_id
      JOIN dim_survey s ON f.survey_id = s.survey_id)"""

# Everything up to the denormalized fact, as one WITH list.
STAR_CTES = ",\n    ".join([CLEAN_ROWS_CTE, STAR_SCHEMA_CTES, FACT_CTE, STAR_JOIN_CTE])


def with_star(body: str, more: str = "") -> str:
    """SQL: ``body`` preceded by the cleaned rows, dimensions, fact, star join and the ``WITH`` items ``more``."""
    return f"WITH {STAR_CTES}{more and f',{chr(10)}    {more}'}\n{body}"
