"""Probabilistic record linkage of timesheets without a valid employee id to the roster (Fellegi and Sunter, 1969).

Timesheets and roster records are compared on five fields. A field's match weight depends on its agreement rate among
true matches (m-probability) and among random pairs (u-probability), both estimated from the data.

Candidate pairs are never materialized. Instead, the roster is aggregated on a blocking key for each of the 31 field
combinations, and each timesheet looks up every combination. The highest-weight hit is exactly its best match,
regardless of how many people share a name or workplace.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)

from tallyproof.operators.frames import union_all
from tallyproof.operators.skew import size_aware_join
from tallyproof.sources.scratch import checkpoint_dataframe, snapshot

MATCH_FIELDS = ("id_digits", "given_name", "family_name", "workplace", "supervisor")

_REPORTED_COLUMNS = [
    "employee_id",
    "employee_name",
    "campus",
    "department",
    "supervisor_id",
]
_MIN_WEIGHT = 0.01


@dataclass(frozen=True)
class Evidence:
    """A match field's log-likelihood ratio on disagreement, and the weight added to it on agreement."""

    if_different: float
    weight: float

    @classmethod
    def from_rates(cls, m_probability: float, u_probability: float) -> "Evidence":
        """Compute the weights from the field's agreement rates among true matches (m) and random pairs (u)."""
        disagreement_weight = min(
            math.log((1 - m_probability) / (1 - u_probability)), 0.0
        )
        return cls(
            disagreement_weight,
            max(
                math.log(m_probability / u_probability) - disagreement_weight,
                _MIN_WEIGHT,
            ),
        )


def match_employees(timesheets_df: DataFrame, employees_df: DataFrame) -> DataFrame:
    """Return the timesheets whose employee id is not on the roster, each with its most likely employee.

    Adds ``matched_employee_id``, the matching fields (``agrees_on``), the number of tied candidates
    (``equally_likely``, of which the lowest id is chosen) and ``match_probability``, which accounts for the
    possibility that the person is not on the roster.
    """
    roster_df = checkpoint_dataframe(
        _with_match_fields(employees_df).select("employee_id", *MATCH_FIELDS).distinct()
    )
    known_ids = snapshot(
        roster_df.selectExpr("employee_id", "true AS is_known").distinct()
    )
    reported_df = timesheets_df.groupBy(*_REPORTED_COLUMNS).agg(
        expr("count(*) AS row_count")
    )
    profiles_df = checkpoint_dataframe(
        _with_match_fields(
            size_aware_join(reported_df, known_ids, ["employee_id"])
        ).fillna(False, ["is_known"])
    )
    match_weights = _fit_match_weights(profiles_df, roster_df)
    best_matches_df = _best_matches(
        profiles_df.filter("NOT is_known"), roster_df, match_weights
    )

    baseline_sql = " + ".join(
        f"if({field} IS NULL, 0, {match_weights[field].if_different}D)"
        for field in MATCH_FIELDS
    )
    agreements_sql = ", ".join(
        f"if(getbit(pattern, {bit}) = 1, '{field}', NULL)"
        for bit, field in enumerate(MATCH_FIELDS)
    )
    matches_df = best_matches_df.selectExpr(
        *_REPORTED_COLUMNS,
        "matched_employee_id",
        f"concat_ws(',', {agreements_sql}) AS agrees_on",
        "coalesce(equally_likely, 0) AS equally_likely",
        f"coalesce(1 / (equally_likely + {known_ids.row_count} * exp(-weight - ({baseline_sql}))), 0) AS match_probability",
    )
    return size_aware_join(
        timesheets_df, matches_df, _REPORTED_COLUMNS, "inner", nulls_match=True
    )


def _with_match_fields(df: DataFrame) -> DataFrame:
    """Add the match fields, normalized for common data entry variations. Missing fields are null."""
    cleaned_name = regexp_replace(lower("employee_name"), r'\([^()]*\)|"[^"]*"', " ")
    given_name_first = regexp_replace(cleaned_name, r"(?s)\A([^,]*),(.*)", "$2 $1")
    name_tokens = regexp_extract_all(given_name_first, lit(r"[\p{L}\p{M}]+"), 0)
    match_columns = {
        "id_digits": expr("nullif(regexp_extract(employee_id, '0*([0-9]+)', 1), '')"),
        "given_name": expr("get(words, 0)"),
        "family_name": expr("try_element_at(words, -1)"),
        "workplace": concat(
            _normalize_column("campus"), lit("/"), _normalize_column("department")
        ),
        "supervisor": _normalize_column("supervisor_id"),
    }
    return df.withColumn("words", name_tokens).withColumns(match_columns).drop("words")


def _normalize_column(column: str) -> Column:
    return expr(f"nullif(lower(trim({column})), '')")


def _fit_match_weights(
    profiles_df: DataFrame, roster_df: DataFrame
) -> dict[str, Evidence]:
    """Estimate each field's match weights, treating timesheets with a valid id as true matches.

    Those cannot show how often an *invalid* id still has the correct digits, so that rate is estimated as the
    fraction of invalid ids whose digits appear on the roster.
    """

    def unpivot_fields(df: DataFrame, *extra_columns: str) -> DataFrame:
        long_df = df.unpivot(
            ["employee_id", *extra_columns], list(MATCH_FIELDS), "trait", "value"
        ).filter("value IS NOT NULL")
        return long_df.withColumn(
            "owner", expr("if(trait = 'id_digits', '', employee_id)")
        )

    reported_values_df = unpivot_fields(profiles_df, "is_known", "row_count").filter(
        "is_known <> (trait = 'id_digits')"
    )
    roster_values_df = unpivot_fields(roster_df).withColumn("on_roster", lit(True))
    m_probabilities_df = (
        union_all([reported_values_df, roster_values_df])
        .groupBy("trait", "owner", "value")
        .agg(
            expr("coalesce(sum(row_count), 0) AS claims"),
            expr("count(on_roster) > 0 AS agrees"),
        )
        .groupBy("trait")
        .agg(expr("(sum(if(agrees, claims, 0)) + 1) / (sum(claims) + 2) AS among_true"))
    )
    u_probabilities_df = (
        roster_values_df.groupBy("trait", "value")
        .agg(expr("count(*) AS entries"))
        .groupBy("trait")
        .agg(expr("sum(pow(entries, 2)) / pow(sum(entries) + 1, 2) AS among_random"))
    )
    match_weights = {
        field: Evidence.from_rates(*rates)
        for field, *rates in m_probabilities_df.join(
            u_probabilities_df, "trait"
        ).collect()
    }
    return {
        field: match_weights.get(field, Evidence(0.0, _MIN_WEIGHT))
        for field in MATCH_FIELDS
    }


def _best_matches(
    profiles_df: DataFrame, roster_df: DataFrame, match_weights: dict[str, Evidence]
) -> DataFrame:
    """Return each profile with its highest-weight agreement ``pattern`` and the matching employee."""
    profile_keys_df = _build_blocking_keys(profiles_df)
    candidates_df = (
        size_aware_join(
            _build_blocking_keys(roster_df),
            profile_keys_df.select("key").distinct(),
            ["key"],
            "semi",
        )
        .select("key", "employee_id")
        .distinct()
        .groupBy("key")
        .agg(
            expr("min(employee_id) AS matched_employee_id"),
            expr("count(*) AS equally_likely"),
        )
    )
    weight_sql = " + ".join(
        f"getbit(pattern, {bit}) * {match_weights[field].weight}D"
        for bit, field in enumerate(MATCH_FIELDS)
    )
    match_sql = (
        f"struct({weight_sql} AS weight, pattern, matched_employee_id, equally_likely)"
    )
    return (
        size_aware_join(profile_keys_df, candidates_df, ["key"])
        .filter("pattern = 0 OR matched_employee_id IS NOT NULL")
        .groupBy(*_REPORTED_COLUMNS, *MATCH_FIELDS)
        .agg(expr(f"max({match_sql}) AS best"))
        .select(*_REPORTED_COLUMNS, *MATCH_FIELDS, "best.*")
    )


def _build_blocking_keys(df: DataFrame) -> DataFrame:
    """Explode to one row per combination of non-null match fields, with a ``pattern`` bitmask and hashed ``key``.

    The empty combination has a null key and keeps unmatched records in the result.
    """
    non_null_mask_sql = " + ".join(
        f"if({field} IS NULL, 0, {1 << bit})" for bit, field in enumerate(MATCH_FIELDS)
    )
    key_fields_sql = ", ".join(
        f"if(getbit(pattern, {bit}) = 1, {field}, NULL)"
        for bit, field in enumerate(MATCH_FIELDS)
    )
    return (
        df.selectExpr(
            "*", f"explode(sequence(0, {2 ** len(MATCH_FIELDS) - 1})) AS pattern"
        )
        .filter(f"(pattern & ({non_null_mask_sql})) = pattern")
        .withColumn(
            "key", expr(f"if(pattern = 0, NULL, xxhash64(pattern, {key_fields_sql}))")
        )
    )
