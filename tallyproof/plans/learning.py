"""Jobs that train on historical timesheets. Jobs with a ``cutoff`` train only on pay periods before that date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit, when

from tallyproof.models.identity import match_employees
from tallyproof.models.rates import RateModel, has_plausible_rate
from tallyproof.models.rejection import RejectionModel
from tallyproof.models.unusual import find_anomalies
from tallyproof.operators.frames import unpivot_finite_values, replace_nan_with_null
from tallyproof.operators.ordered import running_totals
from tallyproof.operators.profile import estimate_quantiles
from tallyproof.operators.skew import size_aware_join
from tallyproof.operators.validation import meets_tolerance, route_rows
from tallyproof.sources.store import TableStore
from tallyproof.timesheets import rules
from tallyproof.timesheets.tables import (
    MEASURES,
    read_campuses,
    read_table,
    read_timesheets,
)

DEFAULT_CUTOFF = "2026-04-01"
# Quantiles of the training values used as the lower and upper bounds.
BOUND_QUANTILES = (0.01, 0.99)
MIN_TRAINING_VALUES = 100
# Minimum score, in standard deviations, at which a timesheet is an anomaly.
ANOMALY_SCORE_THRESHOLD = 4.0


def learn_expectation_bounds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Learn per-department bounds for hours, rate and pay, then validate the timesheets on or after the cutoff.

    Each range requires at least 100 training values. The bounds are written to ``learned_rules`` for use with
    :func:`validate_against_bounds`.
    """
    timesheets = read_timesheets(spark, data_dir).filter("department IS NOT NULL")
    train_df, test_df = _split(timesheets, cutoff)
    bounds = (
        estimate_quantiles(train_df, ["department"], MEASURES, BOUND_QUANTILES)
        .filter(f"value_count >= {MIN_TRAINING_VALUES}")
        .selectExpr(
            "department",
            "measure",
            "value_count AS train_count",
            "estimates[0] AS min_value",
            "estimates[1] AS max_value",
            f"{rules.QUALITY_THRESHOLD}D AS mostly",
        )
    )
    return validate_against_bounds(
        test_df, TableStore(spark, output_dir).replace("learned_rules", bounds)
    )


def validate_against_bounds(
    timesheets: DataFrame, learned_rules: DataFrame
) -> DataFrame:
    """Evaluate each learned rule against the finite values for its department and measure."""
    keys = ["department", "measure"]
    counts = (
        size_aware_join(
            unpivot_finite_values(timesheets, ["department"], MEASURES),
            learned_rules,
            keys,
            "inner",
        )
        .groupBy(*keys)
        .agg(
            expr("count(*) AS later_count"),
            expr(
                "count_if(value NOT BETWEEN min_value AND max_value) AS unexpected_count"
            ),
        )
    )
    success = meets_tolerance(
        col("later_count"), col("unexpected_count"), col("mostly")
    )
    return (
        learned_rules.join(counts, keys, "left")
        .fillna(0, ["later_count", "unexpected_count"])
        .withColumn("success", success)
        .select(
            *keys,
            "train_count",
            "later_count",
            "min_value",
            "max_value",
            "unexpected_count",
            "success",
        )
    )


def predict_rejection(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the rejection probability of each timesheet on or after the cutoff to help prioritize review."""
    train_df, test_df = _split(read_timesheets(spark, data_dir), cutoff)
    return (
        RejectionModel.fit(train_df)
        .score(test_df)
        .select("row_id", "pay_status", "risk")
    )


def impute_missing_rates(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict an hourly rate for each timesheet that lacks one (role ``missing``).

    Timesheets on or after the cutoff with a plausible rate also get a prediction (role ``test``) for model evaluation.
    """
    timesheets = replace_nan_with_null(read_timesheets(spark, data_dir))
    is_missing = col("hourly_rate").isNull()
    is_test = has_plausible_rate() & (rules.pay_day() >= cutoff)
    return (
        RateModel.fit(timesheets, before=cutoff)
        .predict(timesheets.filter(is_missing | is_test))
        .withColumn("row_role", when(is_missing, "missing").otherwise("test"))
        .select("row_id", "row_role", "hourly_rate", "predicted_rate")
    )


def score_unusual_timesheets(
    spark: SparkSession, data_dir: str, min_score: float = ANOMALY_SCORE_THRESHOLD
) -> DataFrame:
    """Rank timesheets that pass every rule but are anomalous for their job and department.

    ``reason`` identifies the most anomalous feature: hours, rate or submission lag.
    """
    timesheets = rules.with_rule_flags(read_timesheets(spark, data_dir))
    clean = route_rows(
        timesheets, rules.full_suite(read_campuses(spark, data_dir))
    ).filter("route = 'clean'")
    anomalies = find_anomalies(clean, min_score, keep=["record_id"])
    ranked = running_totals(
        anomalies, [], [desc("score"), "row_id"], {"rank_no": lit(1)}
    )
    return ranked.select("rank_no", *anomalies.columns)


def match_unknown_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each timesheet with a missing or unknown employee id to the most likely record in ``employees``."""
    return match_employees(
        read_timesheets(spark, data_dir), read_table(spark, data_dir, "employees")
    ).select(
        "row_id",
        "record_id",
        "employee_id",
        "employee_name",
        "matched_employee_id",
        "match_probability",
        "equally_likely",
        "agrees_on",
    )


def _split(timesheets: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Split timesheets into train (before the cutoff) and test sets, dropping rows without a valid pay period."""
    return timesheets.filter(rules.pay_day() < cutoff), timesheets.filter(
        rules.pay_day() >= cutoff
    )
