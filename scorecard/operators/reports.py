"""Score reports: topic means per group, the survey-volume gate, top-k lists.

Reports aggregate in two steps. The first groups by the report's groups and
the gate's entities (hospital and reporting period), which Spark combines
map-side before anything is shuffled; the second, much smaller, groups by the
report's groups alone. Means are exact: values are summed as decimals and the
ratio is rounded half up in whole hundredths.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorecard.functions.numbers import (
    WEIGHT_DECIMAL,
    as_value_decimal,
    ratio_rounded_units,
    units_to_value,
    value_to_units,
)
from scorecard.functions.text import contains_ignoring_ascii_case
from scorecard.operators.joins import null_safe_join
from scorecard.schema import MIN_SURVEYS, TOPICS, topic_pattern

# The entities whose survey counts a gate adds up: one hospital in one period.
GATE_ENTITY = ["hospital_id", "measure_start_date", "measure_end_date"]
VOLUME = "number_of_completed_surveys"
GATES = ("per_entity", "row_sum")


def topic_flag(label: str) -> str:
    return f"_is_{label.lower().replace(' ', '_')}"


def topic_flags(question: Column | str, topics: Sequence[tuple[str, str]] = TOPICS) -> dict[str, Column]:
    """A boolean per topic: does the question contain ``<label> - linear mean score``."""
    return {topic_flag(label): contains_ignoring_ascii_case(question, topic_pattern(label)) for label, _ in topics}


def tag_topics(survey: DataFrame, topics: Sequence[tuple[str, str]] = TOPICS) -> DataFrame:
    """Add topic flags to the survey dimension, so each question is matched once."""
    return survey.withColumns(topic_flags("survey_question", topics))


def _gate_volume(gate: str) -> Column:
    if gate == "per_entity":
        return F.max(VOLUME)
    if gate == "row_sum":
        return F.sum(VOLUME)
    raise ValueError(f"gate must be one of {GATES}")


def volume_gate(
    rows: DataFrame,
    group_cols: Sequence[str],
    minimum: int = MIN_SURVEYS,
    gate: str = "per_entity",
    flag: bool = True,
) -> DataFrame:
    """Completed-survey volume per group, and whether it reaches ``minimum``.

    ``gate="per_entity"`` counts each hospital and period once, with the
    largest count on its rows (the count repeats on all of them);
    ``"row_sum"`` adds the count of every row. The volume is NULL when no
    row has a count. With ``flag`` a ``passes`` column is added; otherwise
    groups below the minimum are dropped.
    """
    entity = [c for c in GATE_ENTITY if c not in group_cols]
    per_entity = rows.groupBy(*group_cols, *entity).agg(_gate_volume(gate).alias("_volume"))
    volume = per_entity.groupBy(*group_cols).agg(F.sum("_volume").cast("bigint").alias("completed_surveys"))
    passes = F.coalesce(F.col("completed_surveys") >= minimum, F.lit(False))
    if flag:
        return volume.withColumn("passes", passes)
    return volume.filter(passes)


def topic_scores(
    rows: DataFrame,
    group_cols: Sequence[str],
    topics: Sequence[tuple[str, str]] = TOPICS,
    value: str = "linear_mean_value",
    weight: str | None = None,
    minimum: int = MIN_SURVEYS,
    gate: str = "per_entity",
) -> DataFrame:
    """Mean ``value`` per group and topic, rounded half up to two places.

    ``rows`` are the qualifying rows and carry the flag column of each topic
    (see ``tag_topics``). A group is reported when its survey volume over
    these rows passes the gate. With ``weight`` each score is
    ``sum(value * weight) / sum(weight)`` over rows where both are present,
    NULL when the weights add up to zero.
    """
    v = as_value_decimal(value)
    parts = []
    for label, out in topics:
        flag = F.col(topic_flag(label))
        if weight is None:
            num = F.sum(F.when(flag, v))
            den = F.count(F.when(flag, v))
        else:
            both = flag & v.isNotNull() & F.col(weight).isNotNull()
            w = F.col(weight).cast(WEIGHT_DECIMAL)
            num = F.sum(F.when(both, v * w))
            den = F.sum(F.when(both, w))
        parts.append((out, num, den))
    entity = [c for c in GATE_ENTITY if c not in group_cols]
    first = rows.groupBy(*group_cols, *entity).agg(
        *[num.alias(f"_n_{o}") for o, num, _ in parts],
        *[den.alias(f"_d_{o}") for o, _, den in parts],
        _gate_volume(gate).alias("_volume"),
    )
    second = first.groupBy(*group_cols).agg(
        *[F.sum(f"_n_{o}").alias(f"_n_{o}") for o, _, _ in parts],
        *[F.sum(f"_d_{o}").alias(f"_d_{o}") for o, _, _ in parts],
        F.sum("_volume").alias("_volume"),
    )
    passed = second.filter(F.col("_volume") >= minimum)
    scores = [units_to_value(ratio_rounded_units(F.col(f"_n_{o}"), F.col(f"_d_{o}"))).alias(o) for o, _, _ in parts]
    return passed.select(*group_cols, *scores)


def weighted_mean(
    rows: DataFrame,
    group_cols: Sequence[str],
    value: str,
    weight: str,
    out: str = "weighted_mean",
) -> DataFrame:
    """``sum(value * weight) / sum(weight)`` per group, rounded half up to two places.

    Only rows where both are present count; groups without such rows are
    absent, and a zero weight sum gives NULL.
    """
    both = rows.filter(as_value_decimal(value).isNotNull() & F.col(weight).isNotNull())
    w = F.col(weight).cast(WEIGHT_DECIMAL)
    agg = both.groupBy(*group_cols).agg(
        F.sum(as_value_decimal(value) * w).alias("_n"), F.sum(w).alias("_d")
    )
    return agg.select(*group_cols, units_to_value(ratio_rounded_units(F.col("_n"), F.col("_d"))).alias(out))


def plain_mean(rows: DataFrame, group_cols: Sequence[str], value: str, out: str = "mean") -> DataFrame:
    """Mean of non-null ``value`` per group, rounded half up to two places."""
    v = as_value_decimal(value)
    agg = rows.filter(v.isNotNull()).groupBy(*group_cols).agg(F.sum(v).alias("_n"), F.count(v).alias("_d"))
    return agg.select(*group_cols, units_to_value(ratio_rounded_units(F.col("_n"), F.col("_d"))).alias(out))


def top_k(df: DataFrame, value: str, k: int, tiebreak: Sequence[str], ascending: bool = False) -> DataFrame:
    """The ``k`` rows with the highest (or lowest) ``value``, ties by ``tiebreak`` ascending.

    Spark keeps the best ``k`` of each partition and merges them, so no full
    sort happens.
    """
    first = F.col(value).asc_nulls_last() if ascending else F.col(value).desc_nulls_last()
    return df.orderBy(first, *[F.col(c).asc_nulls_first() for c in tiebreak]).limit(k)


def with_rank(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number the rows of a small result (a top-k list) 1..n in ``order``."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def top_k_with_overall(
    per_group: DataFrame,
    group_col: str,
    value: str,
    k: int = 3,
    label: str = "All States Average",
) -> DataFrame:
    """The top ``k`` groups, then a row ``label`` with the mean of all groups' values.

    ``value`` holds numbers already rounded to two places; the overall row is
    their plain mean (not a pooled mean of the underlying rows), rounded half
    up to two places. Groups whose value is NULL are left out of both.
    """
    known = per_group.filter(F.col(value).isNotNull())
    top = top_k(known, value, k, [group_col]).select(group_col, value)
    overall = known.agg(
        units_to_value(
            ratio_rounded_units(F.sum(value_to_units(value)).cast("decimal(38,0)"), F.count(F.lit(1)), places=0)
        ).alias(value)
    ).select(F.lit(label).alias(group_col), value)
    return top.unionByName(overall)


def with_standing(rows: DataFrame, group_cols: Sequence[str], score: str, names: tuple[str, str, str]) -> DataFrame:
    """Add each row's group size, mean score and rank (1 is the highest; ties share it), under ``names``.

    NULL is a group value like any other. Scores have two places, so a group has
    few distinct ones however many rows it holds; these are counted first, and
    only the counts are put in order.
    """
    counted = rows.groupBy(*group_cols, score).agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*group_cols)
    higher = F.sum("_n").over(group.orderBy(F.desc(score)).rowsBetween(Window.unboundedPreceding, -1))
    total = F.sum(value_to_units(score) * F.col("_n")).over(group)
    size = F.sum("_n").over(group)
    count_name, mean_name, rank_name = names
    standing = counted.select(
        *group_cols,
        score,
        size.alias(count_name),
        units_to_value(ratio_rounded_units(total, size, places=0)).alias(mean_name),
        (F.coalesce(higher, F.lit(0)) + 1).alias(rank_name),
    )
    return null_safe_join(rows, standing, [*group_cols, score], broadcast_right=False)
