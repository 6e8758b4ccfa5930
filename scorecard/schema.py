"""Column lists, types and topics of the survey data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The 23 survey columns in delivered order.
SURVEY_COLUMNS = [
    "provider_id",
    "hospital_name",
    "address",
    "city",
    "state",
    "zip_code",
    "county_name",
    "phone_number",
    "measure_id",
    "question",
    "answer_description",
    "patient_survey_star_rating",
    "patient_survey_star_rating_footnote",
    "answer_percent",
    "answer_percent_footnote",
    "linear_mean_value",
    "number_of_completed_surveys",
    "number_of_completed_surveys_footnote",
    "survey_response_rate_percent",
    "survey_response_rate_percent_footnote",
    "measure_start_date",
    "measure_end_date",
    "location",
]

# Header names as survey files are delivered, in the same order.
DELIVERED_HEADERS = [
    "Provider ID",
    "Hospital Name",
    "Address",
    "City",
    "State",
    "ZIP Code",
    "County Name",
    "Phone Number",
    "Measure ID",
    "Question",
    "Answer Description",
    "Patient Survey Star Rating",
    "Patient Survey Star Rating Footnote",
    "Answer Percent",
    "Answer Percent Footnote",
    "Linear Mean Value",
    "Number of Completed Surveys",
    "Number of Completed Surveys Footnote",
    "Survey Response Rate Percent",
    "Survey Response Rate Percent Footnote",
    "Measure Start Date",
    "Measure End Date",
    "Location",
]

# Delivery bookkeeping carried next to the survey columns.
DELIVERY_COLUMNS = ["source_file", "received_at"]

RAW_COLUMNS = SURVEY_COLUMNS + DELIVERY_COLUMNS

# Value columns and the type each is cleaned to.
VALUE_TYPES = {
    "patient_survey_star_rating": "int",
    "answer_percent": "double",
    "linear_mean_value": "double",
    "number_of_completed_surveys": "bigint",
    "survey_response_rate_percent": "double",
}

DATE_COLUMNS = ["measure_start_date", "measure_end_date"]


def text_schema(columns: list[str]) -> T.StructType:
    """All-text schema, so nothing is inferred or converted on read."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def raw_schema() -> T.StructType:
    """Types of a delivered survey row: all text, plus the receipt time."""
    return T.StructType(
        [
            T.StructField(c, T.TimestampNTZType() if c == "received_at" else T.StringType(), True)
            for c in RAW_COLUMNS
        ]
    )


def clean_schema() -> T.StructType:
    """Types of a cleaned survey row."""
    fields = []
    for c in RAW_COLUMNS:
        if c in VALUE_TYPES:
            t = {"int": T.IntegerType(), "double": T.DoubleType(), "bigint": T.LongType()}[VALUE_TYPES[c]]
        elif c in DATE_COLUMNS:
            t = T.DateType()
        elif c == "received_at":
            t = T.TimestampNTZType()
        else:
            t = T.StringType()
        fields.append(T.StructField(c, t, True))
    return T.StructType(fields)


# Fact table columns in stored order.
FACT_COLUMNS = [
    "country_id",
    "hospital_id",
    "measure_id",
    "survey_id",
    "number_of_completed_surveys",
    "survey_response_rate_percent",
    "linear_mean_value",
    "answer_percent",
    "patient_survey_star_rating",
    "number_of_completed_surveys_footnote",
    "survey_response_rate_percent_footnote",
]

FACT_SCHEMA = T.StructType(
    [
        T.StructField("country_id", T.LongType(), True),
        T.StructField("hospital_id", T.LongType(), True),
        T.StructField("measure_id", T.LongType(), True),
        T.StructField("survey_id", T.LongType(), True),
        T.StructField("number_of_completed_surveys", T.LongType(), True),
        T.StructField("survey_response_rate_percent", T.DoubleType(), True),
        T.StructField("linear_mean_value", T.DoubleType(), True),
        T.StructField("answer_percent", T.DoubleType(), True),
        T.StructField("patient_survey_star_rating", T.IntegerType(), True),
        T.StructField("number_of_completed_surveys_footnote", T.StringType(), True),
        T.StructField("survey_response_rate_percent_footnote", T.StringType(), True),
    ]
)

# Dimension grains, in the order that numbers their rows.
GEOGRAPHY_GRAIN = ["state", "city", "zip_code"]
HOSPITAL_GRAIN = ["provider_id", "hospital_name", "city", "location", "country_id"]
MEASURE_GRAIN = ["source_measure_id", "measure_start_date", "measure_end_date"]
SURVEY_GRAIN = ["survey_question", "answer_description", "patient_survey_star_rating_footnote"]

COUNTRY_NAME = "USA"

# Report topics: the label searched for in a question, and the score column.
# A linear-score question belongs to a topic when it contains
# "<label> - linear mean score", ignoring ASCII case.
TOPICS = [
    ("Nurse communication", "nurse_score"),
    ("Cleanliness", "clean_score"),
    ("Doctor communication", "doctor_score"),
    ("Staff responsiveness", "staff_score"),
    ("Quietness", "quiet_score"),
    ("Communication about medicines", "med_communication_score"),
    ("Discharge information", "discharge_score"),
    ("Care transition", "care_transition_score"),
    ("Overall hospital rating", "overall_score"),
    ("Recommend hospital", "recommend_score"),
]

LINEAR_SUFFIX = " - linear mean score"

SCORE_COLUMNS = [c for _, c in TOPICS]

# The six topics of the state reports.
STATE_SCORE_COLUMNS = [
    "nurse_score",
    "clean_score",
    "doctor_score",
    "staff_score",
    "quiet_score",
    "overall_score",
]

# The model: five topic scores predict the overall score.
MODEL_FEATURES = ["nurse_score", "doctor_score", "staff_score", "clean_score", "quiet_score"]
MODEL_TARGET = "overall_score"

# Minimum completed surveys for a group to be reported.
MIN_SURVEYS = 100


def topic_pattern(label: str) -> str:
    """The text a question must contain to count towards a topic."""
    return label + LINEAR_SUFFIX
